"""Column expressions: markup parsing, ordering, namespaces and text keys."""
