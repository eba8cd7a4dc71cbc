"""Column expressions that take and return Columns, for both batch and streaming queries."""
