"""Structured Streaming over arriving laps and scores."""
