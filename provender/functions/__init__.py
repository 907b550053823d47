"""Column-level functions: documents, calendar parts and money."""
