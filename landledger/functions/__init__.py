"""Column expressions: text cleaning, address parsing and geometry."""
