"""Structured Streaming jobs, keyed state and replay-safe sinks."""
