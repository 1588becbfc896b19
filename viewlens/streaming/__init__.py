"""Structured Streaming jobs that keep the batch results up to date as drops arrive."""
