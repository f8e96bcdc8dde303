"""Column expressions shared by the operators: grid geometry, parsing and time."""
