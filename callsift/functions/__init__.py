"""Column expressions and per-clip audio helpers."""
