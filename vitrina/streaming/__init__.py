"""Structured Streaming versions of the search, session and order-statistics jobs."""
