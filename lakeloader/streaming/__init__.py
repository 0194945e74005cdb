"""Structured Streaming loads of landed files and arrival tracking."""
