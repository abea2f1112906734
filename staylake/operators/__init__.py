"""DataFrame -> DataFrame building blocks: newest versions, stay expansion,
ledger lines, name classification, lookups and keyed merges."""
