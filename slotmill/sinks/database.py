"""Write events to an external database selected by URL: SQLite, PostgreSQL or MongoDB.

Tasks write in parallel, partitioned by event id. The database skips existing ids, so task retries and reruns
are idempotent.
"""

from __future__ import annotations

import logging
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import batched
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.json_values import with_json
from slotmill.functions.shipping import pickle_module_by_value
from slotmill.functions.times import to_rfc3339
from slotmill.operators.evaluation import materialize
from slotmill.sinks.backends import BACKENDS_BY_SCHEME, Backend
from slotmill.sinks.table import Transform, unchanged

pickle_module_by_value(__name__)
log = logging.getLogger(__name__)

ROWS_PER_TRANSACTION = 50_000


def is_database_url(location: str) -> bool:
    """Return whether a location is a supported database URL rather than a folder path."""
    scheme, colon, _ = location.partition(":")
    return bool(colon) and scheme in BACKENDS_BY_SCHEME


class Database:
    """Sink for the ``events`` table or collection at a URL, using up to ``max_connections`` concurrent connections."""

    keys = ("event_id",)

    def __init__(self, url: str, max_connections: int | None = None):
        if not is_database_url(url):
            raise ValueError(
                f"A database URL starts with one of: {', '.join(BACKENDS_BY_SCHEME)}"
            )
        self.backend = BACKENDS_BY_SCHEME[url.partition(":")[0]](url)
        self.connections = max_connections or self.backend.writers

    def create(self) -> Self:
        """Create the table and its indexes if they do not exist."""
        with closing(self.backend.connect()) as connection:
            self.backend.migrate(connection)
            self.backend.commit(connection)
        return self

    def deliver(self, events: DataFrame) -> DataFrame:
        """Write events eagerly, and return ``inserted``, ``already_there`` and ``refused`` counts per event name.

        A row is rejected if its id is not hex or its payload is not a JSON object the database can store, since it
        would abort the whole transaction. Rows committed by a failed task attempt count as ``already_there``.
        """
        return materialize(self._delivery(events))

    def insert(self, events: DataFrame, transform: Transform = unchanged) -> int:
        """Write events and return the number inserted. This lets an indexer use the database as its store."""
        inserted, rejected = (
            self._delivery(transform(events))
            .agg(F.sum("inserted"), F.sum("refused"))
            .collect()[0]
        )
        if rejected:
            log.warning(
                "%d events were refused: the database cannot hold their id or data",
                rejected,
            )
        return inserted or 0

    def _delivery(self, events: DataFrame) -> DataFrame:
        is_valid_expr = (
            r"doc IS NOT NULL AND event_id RLIKE r'^(?:[0123456789abcdef]{2})++\z'"
        )
        if not self.backend.stores_nul_characters:
            is_valid_expr += r" AND NOT contains(replace(event_data, r'\\'), r'\u0000')"
        if self.backend.parses_json:
            # JSON that exceeds Spark's parser limits on depth or length is likely to exceed the database's too.
            is_valid_expr += " AND get_json_object(event_data, '$') IS NOT NULL"
        rows = with_json(events, "event_data", "struct<>").select(
            F.expr("event_name AS counted_under"),
            F.expr(f"{is_valid_expr} AS is_sound"),
            *(
                "event_id",
                "slot",
                "signature",
                "program_id",
                "event_name",
                "event_data",
            ),
            to_rfc3339("event_time").alias("time_text"),
        )
        # Sort by signature so that each transaction touches few pages of the database's largest index.
        partitioned = rows.repartition(
            self.connections, "event_id"
        ).sortWithinPartitions("signature")
        counts = partitioned.mapInArrow(
            partial(_write, self.backend),
            "event_name string, offered bigint, sound bigint, inserted bigint",
        )
        return counts.groupBy("event_name").agg(
            F.expr("sum(offered) AS offered"),
            F.expr("sum(inserted) AS inserted"),
            F.expr("sum(sound - inserted) AS already_there"),
            F.expr("sum(offered - sound) AS refused"),
        )


def _write(
    backend: Backend, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one partition, buffering each transaction's rows first so that locks are held only while writing."""
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    with closing(backend.connect()) as connection:
        for transaction_rows in batched(rows, ROWS_PER_TRANSACTION):
            input_counts, valid_rows = Counter(), defaultdict(list)
            for name, is_valid, *values in transaction_rows:
                input_counts[name] += 1
                if is_valid:
                    valid_rows[name].append(values)
            insert_counts = Counter(
                {
                    name: backend.insert(connection, values)
                    for name, values in valid_rows.items()
                }
            )
            backend.commit(connection)
            counts = [
                (name, count, len(valid_rows[name]), insert_counts[name])
                for name, count in input_counts.items()
            ]
            yield pa.record_batch(
                list(zip(*counts)), ["event_name", "offered", "sound", "inserted"]
            )
