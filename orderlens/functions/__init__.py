"""Column expressions shared by the operators: text, time, money and email helpers."""
