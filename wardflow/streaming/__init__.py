"""Structured Streaming forms of the reactive rules."""
