"""Column functions: text and number parsing, rounding rules, geometry."""
