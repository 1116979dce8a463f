"""Column expressions over schedule texts."""
