"""Structured Streaming jobs over the landing stream of invoice lines."""
