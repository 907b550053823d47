"""Structured Streaming forms of the warehouse loads."""
