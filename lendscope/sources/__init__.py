"""Typed scans of the input tables, document imports and snapshot writers."""
