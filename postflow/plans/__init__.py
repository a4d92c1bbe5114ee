"""Shared query plan patterns that keep operators fast on large or skewed input."""
