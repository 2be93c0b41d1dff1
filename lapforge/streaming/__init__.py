"""Structured Streaming versions of the landing and monitoring jobs."""
