"""Structured Streaming jobs over the live ball feed and landing folders."""
