"""Column-level helpers: domain matching, the assignment matrix, exact percentages."""
