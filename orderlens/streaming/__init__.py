"""Structured Streaming views of the order feeds and their changelog sink."""
