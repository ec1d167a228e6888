"""Structured Streaming over landed feed pages."""
