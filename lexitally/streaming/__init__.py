"""Streaming and incremental word counts."""
