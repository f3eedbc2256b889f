"""Structured Streaming jobs that keep preferences, matrices and rankings current."""
