"""Find, score and price the best item sets across many markets with Spark."""

__version__ = "0.1.0"
