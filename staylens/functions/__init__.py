"""Column expressions that parse and score single values."""
