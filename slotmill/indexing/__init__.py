"""Indexing of transaction logs into stored events: extraction, ordinal assignment, backfill and store maintenance."""
