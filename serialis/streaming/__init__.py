"""Structured Streaming jobs that incrementally update stores."""
