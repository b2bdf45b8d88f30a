"""Structured Streaming jobs over landing folders of order-file lines."""
