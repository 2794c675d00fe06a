"""Structured Streaming jobs that keep counts, graphs and rankings current as files land."""
