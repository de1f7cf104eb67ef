"""Reusable DataFrame transformations that are robust to data skew from a single very large group."""
