"""Column expressions for timestamp arithmetic and per-trip metrics."""
