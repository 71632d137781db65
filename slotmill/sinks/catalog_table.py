"""Expose an event store as an external table in Spark's catalog, with each partition at its current revision."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from slotmill import files
from slotmill.functions.sql_text import literal
from slotmill.sinks.days import NULL_DATE_PARTITION, DayPartition

_STORE = "slotmill.store"
_COMMIT = "slotmill.commit"


@dataclass(frozen=True)
class CatalogTable:
    """External table ``name`` backed by the store at ``path``. Dropping the table does not affect the store."""

    spark: SparkSession
    name: str
    path: str

    def declare(self, columns_ddl: str) -> None:
        """Create the table if it does not exist. Raise ``ValueError`` if an unrelated table has the same name."""
        store_path = files.qualify_path(self.spark, self.path)
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}) USING parquet PARTITIONED BY (event_date)
            LOCATION {literal(f"{store_path}/_catalog/table")} TBLPROPERTIES ('{_STORE}' = {literal(store_path)})"""
        )
        if self._commit_seen() is None:
            raise ValueError(
                f"The catalog already has another table named {self.name}."
            )

    def follow(
        self, commit: int, get_partitions: Callable[[int], Iterable[DayPartition]]
    ) -> None:
        """Sync the table to a commit, updating only partitions added or rewritten since the last sync."""
        if (synced_commit := self._commit_seen()) in (None, commit):
            return
        synced_revisions = {
            day.date: day.revision for day in get_partitions(synced_commit)
        }
        add_clauses = []
        for day in get_partitions(commit):
            if day.revision != synced_revisions.get(day.date):
                files.make_folder(
                    self.spark,
                    folder := files.qualify_path(
                        self.spark, f"{self.path}/{day.folder}"
                    ),
                )
                partition_spec = f"PARTITION (event_date = {'NULL' if day.date == NULL_DATE_PARTITION else literal(day.date)})"
                add_clauses.append(f"{partition_spec} LOCATION {literal(folder)}")
                if day.date in synced_revisions:
                    self.spark.sql(
                        f"ALTER TABLE {self.name} {partition_spec} SET LOCATION {literal(folder)}"
                    )
        if add_clauses:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {' '.join(add_clauses)}"
            )
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{_COMMIT}' = '{commit}')"
        )
        self.spark.catalog.refreshTable(self.name)

    def _commit_seen(self) -> int | None:
        """Return the last synced commit, -1 if never synced, or None if the table is not registered for this store."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        matches_store = properties.get(_STORE) == files.qualify_path(
            self.spark, self.path
        )
        return int(properties.get(_COMMIT, -1)) if matches_store else None
