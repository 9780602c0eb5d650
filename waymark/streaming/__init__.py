"""Structured Streaming jobs that incrementally update tables as logs, points and labels arrive."""
