"""Batch and streaming word count jobs."""
