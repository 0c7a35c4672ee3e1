"""Column expressions and rule compilation shared by the operators."""
