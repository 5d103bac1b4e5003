"""Incrementally update warehouse tables from a continuous event feed with Structured Streaming."""
