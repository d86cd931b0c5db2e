"""Column expressions: cell parsing, text, names, rounding and probability distributions."""
