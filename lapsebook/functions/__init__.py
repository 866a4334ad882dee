"""Column expressions for string parsing, date arithmetic, amounts, estimates and keys."""
