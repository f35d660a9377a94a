"""Column expressions, lexicons and small statistics shared by the operators."""
