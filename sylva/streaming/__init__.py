"""Structured Streaming jobs over newly arriving surveys."""
