"""Column expressions shared by the operators: field splitting, validation and text rules."""
