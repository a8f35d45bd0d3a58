"""Jobs for the book sales topic: publishing, ingestion and sliding-window title leaderboards."""
