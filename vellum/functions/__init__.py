"""Column expressions: parsing, money arithmetic, text patterns and stemmers."""
