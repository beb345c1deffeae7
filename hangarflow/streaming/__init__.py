"""Structured Streaming jobs over stock movements."""
