"""Column expressions for text normalization, identifiers and filter conditions."""
