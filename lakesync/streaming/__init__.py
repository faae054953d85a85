"""Structured Streaming forms of the routers and table jobs."""
