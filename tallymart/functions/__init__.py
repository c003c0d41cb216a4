"""Column expressions for place names, cells, dates and delimited lines."""
