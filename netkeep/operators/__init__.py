"""Relational operators of the revenue pipeline, one module per layer."""
