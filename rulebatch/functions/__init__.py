"""Column expressions: every derived value is a native Spark expression."""
