"""Structured Streaming jobs over landing folders of raw chart pages and responses."""
