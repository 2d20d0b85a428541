"""Streaming jobs over a growing folder of feed files (Structured Streaming)."""
