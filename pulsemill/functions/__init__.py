"""Column expressions and the small per-value parsers that some of them use."""
