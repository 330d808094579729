"""Structured Streaming jobs that keep staging and the star current as extracts arrive."""
