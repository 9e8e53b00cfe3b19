"""Column-level building blocks: header extraction, text cleaning, tokenizing and rounding."""
