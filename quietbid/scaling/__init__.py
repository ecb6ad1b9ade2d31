"""Exact distributed primitives for groups that may be far too large for a single task."""
