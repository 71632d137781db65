"""The sink interface that indexers write to."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from slotmill.sinks.database import Database, is_database_url
from slotmill.sinks.documents import DocumentStore
from slotmill.sinks.store import EventStore
from slotmill.sinks.table import Transform

DOCUMENTS_SCHEME = "documents:"


class EventTarget(Protocol):
    """Implement this protocol to index events into a custom backend."""

    keys: Sequence[str]

    def insert(self, rows: DataFrame, transform: Transform) -> int:
        """Insert ``transform(rows)``, skipping rows whose ``keys`` already exist, and return the number inserted."""


def open_target(spark: SparkSession, location: str) -> EventTarget:
    """Open or create the target at ``location``: a database URL, ``documents:<folder>``, or an event store path."""
    if is_database_url(location):
        return Database(location).create()
    if location.startswith(DOCUMENTS_SCHEME):
        return DocumentStore(spark, location.removeprefix(DOCUMENTS_SCHEME)).create()
    return EventStore(spark, location).create()
