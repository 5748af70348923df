"""Structured Streaming jobs over the payment queue."""
