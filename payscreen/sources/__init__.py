"""Declared schemas and readers of the input tables."""
