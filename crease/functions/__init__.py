"""Column expressions shared by operators: cricket metrics and ranking."""
