"""Structured Streaming versions of the sampling and loading jobs."""
