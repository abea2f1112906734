"""End-to-end tables and reports composed from the operators."""
