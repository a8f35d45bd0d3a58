"""Streaming jobs over the live ride and fare feeds."""
