"""Structured Streaming forms of the jobs: sources, watermarked aggregates and keyed state."""
