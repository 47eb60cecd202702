"""Reusable Spark operators."""
