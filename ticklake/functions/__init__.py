"""Column expressions shared by the operators: JSON kinds, numbers, times."""
