"""Helpers that control Spark execution: lineage truncation, caching and partitioning."""
