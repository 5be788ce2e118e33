"""Structured Streaming jobs over the attempt feed."""
