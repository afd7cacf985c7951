"""Structured Streaming jobs over the feedback topic."""
