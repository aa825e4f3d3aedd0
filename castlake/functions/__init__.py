"""Column expressions shared by the operators: seeded draws, word lists, date cutoffs."""
