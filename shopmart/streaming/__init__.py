"""Structured Streaming jobs that apply arriving files to stored tables."""
