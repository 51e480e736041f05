"""Column expressions: Unicode trimming and folding, list-cell decoding, display text."""
