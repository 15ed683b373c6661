"""Column expressions for change cells, JSON, CSV records, text, timestamps and random sampling."""
