"""Column-level expressions: cleaning, keys and calendar attributes."""
