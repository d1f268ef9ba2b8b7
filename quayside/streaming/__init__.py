"""Structured Streaming jobs over the container event topic."""
