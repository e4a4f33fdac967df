"""Structured Streaming jobs over incoming result pages."""
