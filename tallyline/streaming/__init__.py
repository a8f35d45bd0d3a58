"""Structured Streaming building blocks: runs, event-time clocks, windows and keyed state."""
