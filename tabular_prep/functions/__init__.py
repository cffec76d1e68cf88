"""Column expressions that stay inside Spark's generated code, and small statistics."""
