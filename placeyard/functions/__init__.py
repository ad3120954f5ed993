"""Column-level transformations used by the operators."""
