"""Structured Streaming jobs: the live indexer, queue consumers and continuous monitors."""
