"""Column expressions shared by every step."""
