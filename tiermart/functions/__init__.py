"""Column expressions for dates, monetary amounts and string parsing."""
