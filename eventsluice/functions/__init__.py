"""Column expressions for timestamps, JSON text, record hashing and directory names."""
