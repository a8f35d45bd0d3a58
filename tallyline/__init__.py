"""Batch and streaming PySpark jobs for taxi feeds, book orders, text and versioned cell tables."""

__version__ = "0.1.0"
