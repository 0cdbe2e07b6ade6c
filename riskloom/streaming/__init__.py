"""Structured Streaming jobs that incrementally update vectors, scores and monitoring metrics."""
