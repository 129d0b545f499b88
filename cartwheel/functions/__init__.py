"""Column expressions shared by the operators: time, JSON, keys."""
