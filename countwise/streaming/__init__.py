"""Structured Streaming jobs: windowed means, running text statistics, topic folders."""
