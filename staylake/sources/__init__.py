"""Declared schemas and readers for the feeds, reference lists and landed payloads."""
