"""Typed table scans and snapshot writing."""
