"""Column expressions: tokens, term matching, polarity scoring, payload parsing."""
