"""Column expressions for time arithmetic, strict JSON parsing and string formatting."""
