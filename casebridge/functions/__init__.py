"""Column expressions for reported values. All are native, and none fails on malformed input."""
