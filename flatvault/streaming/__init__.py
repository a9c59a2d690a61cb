"""Structured Streaming form of the satellite load."""
