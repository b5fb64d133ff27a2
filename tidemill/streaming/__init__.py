"""Stateful operators and resumable Structured Streaming jobs that can run to completion."""
