"""Column-level building blocks: every function takes and returns ``Column``s
and compiles to native Spark expressions (no Python per row)."""
