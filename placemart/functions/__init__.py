"""Column expressions for text, time, JSON, CSV and paths."""
