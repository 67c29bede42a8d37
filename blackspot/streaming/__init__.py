"""Structured Streaming jobs for incoming CSV exports and the live accident feed."""
