"""Structured Streaming jobs that process the rating event feed."""
