"""Structured Streaming sources and restart-safe sinks."""
