"""Reusable column expressions and skew-safe ordering helpers."""
