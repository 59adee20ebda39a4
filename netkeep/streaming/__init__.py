"""Incremental maintenance of the marts as activity lands (Structured Streaming)."""
