"""Structured Streaming jobs over landing folders, with restart-safe table sinks."""
