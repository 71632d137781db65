"""Idempotent sinks: the event store, documents, topics, databases and quarantine tables."""
