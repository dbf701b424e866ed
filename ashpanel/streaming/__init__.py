"""Structured Streaming jobs that keep tables current as records arrive."""
