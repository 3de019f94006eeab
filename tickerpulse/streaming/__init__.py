"""Structured Streaming jobs over arriving headlines and reviews."""
