"""Structured Streaming jobs. Results are independent of input order and micro-batch boundaries."""
