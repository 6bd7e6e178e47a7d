"""Structured Streaming jobs that keep the bar and analysis tables current."""
