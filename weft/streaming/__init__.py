"""Structured Streaming jobs over status updates and arriving lines."""
