"""Structured Streaming jobs, stateful operators and sinks."""
