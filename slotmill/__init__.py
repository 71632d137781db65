"""Slotmill turns raw blockchain transaction logs into a deduplicated, queryable table of events on Spark."""

__version__ = "0.1.0"
