"""Column expressions used by the parsers and merges (all JVM-side)."""
