"""Structured Streaming versions of the fact load and the revenue totals."""
