"""Column expressions for scores, prices, text, timestamps and per-slot columns."""
