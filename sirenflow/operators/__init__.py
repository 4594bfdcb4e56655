"""General operators: validation, merges, audits, graph grouping."""
