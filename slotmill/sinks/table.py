"""A Parquet table that stores each key only once, which makes writes idempotent.

A write saves its rows to a staging folder and their keys to the key index. It then *commits* by appending the next
version to the table's commit log. Only after that are the files moved into place, by the next writer if necessary.
Writes are therefore atomic across crashes, and a stalled writer's commit fails because its version already exists.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial, wraps
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotmill import files
from slotmill.journal import Journal
from slotmill.operators.evaluation import cached, materialize, run_concurrently
from slotmill.sinks.key_table import KeyTable
from slotmill.sinks.lease import Lease, LeaseLost
from slotmill.sinks.writing import build_append_writer, rebalance_for_write

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """Return ``rows`` as is. This is the identity transform for rows that already have all columns."""
    return rows


def in_turn(job: Callable) -> Callable:
    """Decorate a read-modify-write job so that it holds the write lease of the table passed as its first argument."""

    @wraps(job)
    def wrapper(table: Table, *args, **kwargs):
        with table.turn():
            return job(table, *args, **kwargs)

    return wrapper


def insert_concurrently(*inserts: tuple[Table, DataFrame]) -> list[int]:
    """Insert rows into several tables concurrently, such as a landing table and its quarantine table."""
    return run_concurrently(
        inserts[0][0].spark, [partial(table.insert, rows) for table, rows in inserts]
    )


class Table:
    """An append-only table with a declared schema.

    Reads are allowed at any time. Writers, such as a running stream and a backfill, are serialized by a lease, whether
    they run in one application or in several.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.partition_by = list(partition_by)
        self.lease = Lease.of(spark, self.path)
        self.commits = Journal(spark, f"{self.path}/_commits")
        self._writer: str | None = None
        self._works_ahead = False

    def create(self) -> Self:
        """Create the table if it does not exist. Existing rows are preserved."""
        files.make_folder(self.spark, self.path)
        return self

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame with the declared schema for a newly created table."""
        return self._read(self.path)

    def insert(self, rows: DataFrame, transform: Transform = unchanged) -> int:
        """Insert rows with new keys, and return the number inserted. ``rows`` must not contain duplicate keys.

        ``transform`` adds the remaining columns to new rows only, which avoids expensive work on existing ones.
        """
        if self._works_ahead:
            return self._complete_and_insert(rows, transform)
        with self._changing() as state:
            return self._add_absent(rows, transform, state)

    def append_batch(self, rows: DataFrame, batch_id: int) -> int:
        """Append a micro-batch whose keys appear in no other batch. Only replays are deduplicated against the table."""
        marker = f"{self.path}/_batches/{batch_id}"
        if files.exists(self.spark, marker):
            return self.insert(rows)
        files.publish_bytes(self.spark, marker, b"")
        return self.append(rows)

    def append(self, rows: DataFrame) -> int:
        """Append rows whose keys are known to be new, and return the row count."""
        with self._changing() as state:
            return self._add(rows, state)

    def counting_as(self, writer_id: str) -> Self:
        """Return a handle to this table that counts inserted rows under ``writer_id``.

        The count is part of each commit, so it stays exact across replays and crashes.
        """
        table = copy.copy(self)
        table._writer = writer_id
        return table

    def working_ahead(self) -> Self:
        """Return a handle to this table whose inserts transform and materialize rows before acquiring the lease.

        A slow insert then blocks other writers only while it writes, at the cost of a temporary copy of its rows.
        """
        table = copy.copy(self)
        table._works_ahead = True
        return table

    def added_by(self, writer_id: str) -> int:
        """Return the number of rows inserted by ``writer_id``, as tracked by :meth:`counting_as`."""
        return self.commits.latest().get("added", {}).get(writer_id, 0)

    def key_table(self, state: dict) -> KeyTable:
        """Return the key index for the given commit state."""
        return KeyTable(
            self.spark, f"{self.path}/_keys", self.keys, state.setdefault("keys", {})
        )

    @in_turn
    def superseded_folders(self) -> list[str]:
        """Return folders that no new reader will open. They are safe to delete once running queries have finished."""
        orphaned = [
            f"{self.path}/_staging/{name}"
            for name in files.list_subfolders(self.spark, f"{self.path}/_staging")
        ]
        return orphaned + self.key_table(self.commits.latest()).superseded_folders()

    @contextmanager
    def turn(self) -> Iterator[int]:
        """Acquire the lease, finish publishing the last commit if needed, and yield the next commit version."""
        with self.lease.held():
            if not len(self.commits) and files.has_data(self.spark, self.path):
                with self._commit(0) as state:
                    self._take_over(state)
            next_version = len(self.commits)
            self._publish(self.commits.read(next_version - 1))
            yield next_version

    @contextmanager
    def _changing(self) -> Iterator[dict]:
        with self.turn() as version, self._commit(version) as state:
            yield state

    @contextmanager
    def _commit(self, version: int) -> Iterator[dict]:
        """Yield the previous commit's state for the caller to modify, and commit it as ``version`` if it changed."""
        with files.folder_until_done(self.spark, f"{self.path}/_staging") as staging:
            state = (
                {"keys": {"recent": {}, "segments": {}}}
                | self.commits.read(version - 1)
                | {"staging": staging}
            )
            initial_state = copy.deepcopy(state)
            yield state
            if state != initial_state:
                self.lease.confirm()
                try:
                    self.commits.add(version, state)
                except FileExistsError as error:
                    raise LeaseLost(
                        f"Another writer has changed {self.path} meanwhile."
                    ) from error
                self._publish(state)

    def _publish(self, state: dict) -> None:
        if state:
            files.move_data(self.spark, self._staging(state), self.path)

    def _staging(self, state: dict) -> str:
        return f"{self.path}/_staging/{state['staging']}"

    def _take_over(self, state: dict) -> None:
        """Index any rows that predate the first commit."""
        self._account_for(self.read(), state)

    def _complete_and_insert(self, rows: DataFrame, transform: Transform) -> int:
        with files.temporary_folder(self.spark, "ahead") as folder, cached(rows):
            # Populate the cache first: the later the key lookup, the fewer duplicates are needlessly transformed.
            rows.count()
            index_snapshot = self.key_table(self.commits.latest())
            with index_snapshot.absent(rows) as new_rows:
                prepared_rows = materialize(transform(new_rows), folder)
            with self._changing() as state:
                # Keys that were skipped as duplicates may have been deleted since the snapshot.
                if self.key_table(state).removals != index_snapshot.removals:
                    return self._add_absent(rows, transform, state)
                return self._add_absent(prepared_rows, unchanged, state)

    def _add_absent(self, rows: DataFrame, transform: Transform, state: dict) -> int:
        with self.key_table(state).absent(rows) as new_rows:
            return self._add(transform(new_rows), state)

    def _add(self, rows: DataFrame, state: dict) -> int:
        observation = Observation()
        rebalanced = rebalance_for_write(
            self._stored_form(rows, state), self.partition_by
        )
        self._write(
            rebalanced.observe(observation, F.expr("count(*) AS rows")),
            self._staging(state),
        )
        if row_count := observation.get["rows"]:
            self._account_for(self._read(self._staging(state)), state)
            if self._writer:
                counts_by_writer = state.setdefault("added", {})
                counts_by_writer[self._writer] = (
                    counts_by_writer.get(self._writer, 0) + row_count
                )
        return row_count

    def _account_for(self, written_rows: DataFrame, state: dict) -> None:
        self.key_table(state).add(written_rows)

    def _stored_form(self, rows: DataFrame, state: dict) -> DataFrame:
        return rows.select(*self.schema.names)

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)

    def _write(self, rows: DataFrame, folder: str) -> None:
        build_append_writer(rows, self.partition_by).parquet(folder)
