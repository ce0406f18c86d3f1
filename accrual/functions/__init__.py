"""Column expressions shared by the operators: parsing, predicates and money types."""
