"""External database backends for the event sink. Client libraries are imported lazily.

A backend writes rows, with values in ``COLUMNS`` order, to a table or collection named ``events``, and relies on
the database to skip existing ids.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from contextlib import closing
from datetime import datetime
from pathlib import Path

from slotmill.functions.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# Columns of the events table, and the subset to index.
COLUMNS = ("id", "slot", "signature", "program_id", "event_name", "data", "timestamp")
INDEXED_COLUMNS = ("slot", "signature", "program_id", "event_name", "timestamp")


class Backend(ABC):
    """Base class for database backends. ``writers`` is the default limit on concurrent write connections."""

    writers = 16
    stores_nul_characters = True
    parses_json = True

    def __init__(self, url: str):
        self.url = url

    @abstractmethod
    def connect(self):
        """Open a connection. The returned object must have a ``close`` method."""

    @abstractmethod
    def migrate(self, connection) -> None:
        """Create the table and its indexes if they do not exist."""

    @abstractmethod
    def insert(self, connection, rows: list[tuple]) -> int:
        """Insert rows, skipping existing ids, and return the number inserted."""

    def commit(self, connection) -> None:
        """Commit the current transaction."""
        connection.commit()


class _SqlBackend(Backend):
    column_types: tuple[str, ...]
    placeholders: str

    def migrate(self, connection) -> None:
        columns_ddl = ", ".join(
            f"{name} {sql_type}" for name, sql_type in zip(COLUMNS, self.column_types)
        )
        connection.execute(
            f"CREATE TABLE IF NOT EXISTS events ({columns_ddl}, PRIMARY KEY (id))"
        )
        # Tables created by older indexers have no program_id column.
        existing_columns = [
            column[0]
            for column in connection.execute("SELECT * FROM events LIMIT 0").description
        ]
        if "program_id" not in existing_columns:
            connection.execute("ALTER TABLE events ADD COLUMN program_id TEXT")
        for column in INDEXED_COLUMNS:
            connection.execute(
                f"CREATE INDEX IF NOT EXISTS idx_{column} ON events ({column})"
            )

    def insert(self, connection, rows: list[tuple]) -> int:
        statement = f"INSERT INTO events ({', '.join(COLUMNS)}) VALUES ({self.placeholders}) ON CONFLICT DO NOTHING"
        with closing(connection.cursor()) as cursor:
            cursor.executemany(
                statement, [(bytes.fromhex(row[0]), *row[1:]) for row in rows]
            )
            return cursor.rowcount


class Sqlite(_SqlBackend):
    """Backend for ``sqlite:<file>``. Writes are serialized, and the file must be on a disk shared by all executors."""

    writers = 4
    parses_json = False
    column_types = ("BLOB", "INTEGER", "TEXT", "TEXT", "TEXT", "TEXT", "TEXT")
    placeholders = "?, ?, ?, ?, ?, ?, ?"

    def connect(self):
        import sqlite3

        path = self.url.removeprefix("sqlite:").removeprefix("//").partition("?")[0]
        Path(path).parent.mkdir(parents=True, exist_ok=True)
        connection = sqlite3.connect(path, timeout=6 * 3600)
        # Random ids and signatures scatter inserts across index pages; a 512 MB cache keeps those pages in memory.
        connection.execute("PRAGMA cache_size = -524288")
        return connection


class Postgres(_SqlBackend):
    """Backend for ``postgres://...`` or ``postgresql://...``, using ``psycopg``. Adds a GIN index on the payload."""

    stores_nul_characters = False
    column_types = ("BYTEA", "BIGINT", "TEXT", "TEXT", "TEXT", "JSONB", "TIMESTAMPTZ")
    placeholders = "%s, %s, %s, %s, %s, %s::jsonb, %s::timestamptz"

    def connect(self):
        import psycopg

        return psycopg.connect(self.url)

    def migrate(self, connection) -> None:
        super().migrate(connection)
        connection.execute(
            "CREATE INDEX IF NOT EXISTS idx_data_gin ON events USING GIN (data)"
        )


class Mongo(Backend):
    """Backend for ``mongodb://...`` or ``mongodb+srv://...``, using ``pymongo``.

    The payload is stored as a nested document and the event id as ``_id``.
    """

    def connect(self):
        import pymongo

        return pymongo.MongoClient(self.url)

    def migrate(self, connection) -> None:
        """Create only the missing indexes, since older indexers made the ``signature`` index unique."""
        collection = self._events(connection)
        indexed_fields = {
            index["key"][0][0] for index in collection.index_information().values()
        }
        for column in INDEXED_COLUMNS:
            if column not in indexed_fields:
                collection.create_index(column)

    def insert(self, connection, rows: list[tuple]) -> int:
        from pymongo import UpdateOne

        upserts = []
        for event_id, *scalar_values, data, time_text in rows:
            document = dict(
                zip(
                    COLUMNS[1:],
                    (
                        *scalar_values,
                        json.loads(data),
                        datetime.fromisoformat(time_text),
                    ),
                )
            )
            upserts.append(
                UpdateOne({"_id": event_id}, {"$setOnInsert": document}, upsert=True)
            )
        return (
            self._events(connection).bulk_write(upserts, ordered=False).upserted_count
        )

    def commit(self, connection) -> None:
        """Do nothing: bulk writes are durable without an explicit commit."""

    def _events(self, connection):
        return connection.get_default_database("slotmill")["events"]


BACKENDS_BY_SCHEME: dict[str, type[Backend]] = {
    "sqlite": Sqlite,
    "postgres": Postgres,
    "postgresql": Postgres,
    "mongodb": Mongo,
    "mongodb+srv": Mongo,
}
