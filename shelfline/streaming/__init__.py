"""Structured Streaming versions of the change rules and desk counters."""
