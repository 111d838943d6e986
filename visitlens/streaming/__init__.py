"""Structured Streaming versions of the audience, user-count, quarantine and hourly-count jobs."""
