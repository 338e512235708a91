"""Structured Streaming queries: keyed state, windowed metrics, idempotent sinks."""
