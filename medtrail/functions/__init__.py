"""Column expressions: text matching and splitting, amounts and cents."""
