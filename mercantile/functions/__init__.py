"""Column expressions and shared scoring operators."""
