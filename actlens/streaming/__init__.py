"""Structured Streaming jobs: running counts, top lists, windows and sinks."""
