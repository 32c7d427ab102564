"""Domain-independent relational utilities for large, skewed tables."""
