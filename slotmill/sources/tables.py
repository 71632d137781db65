"""Batch and streaming readers for landing tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from slotmill.catalog.registry import Catalog
from slotmill.sources import schemas
from slotmill.sources.idl_folder import read_idl_files

# A backlog is processed in micro-batches of about this size; no data is skipped.
BYTES_PER_BATCH = 64 << 30


def infer_table_format(path: str) -> str:
    """Infer a table's file format from its path extension."""
    return "json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet"


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file or folder as JSON Lines if its name ends in ``.json`` or ``.jsonl``, otherwise as Parquet."""
    return spark.read.load(path, infer_table_format(path), schema, mode="FAILFAST")


def stream_table(
    spark: SparkSession, path: str, schema: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Like :func:`read_table`, but return a stream that processes files in the order they were written.

    Each micro-batch reads all new files, or whole files up to ``bytes_per_batch``, deferring the rest to later batches.
    """
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    glob_pattern = f"{parent}{separator}{{{name}}}"
    rate_limit_options = (
        {"maxBytesPerTrigger": bytes_per_batch} if bytes_per_batch else {}
    )
    return spark.readStream.load(
        glob_pattern,
        infer_table_format(path),
        schema,
        recursiveFileLookup=True,
        mode="FAILFAST",
        **rate_limit_options,
    )


@dataclass(frozen=True)
class Dataset:
    """A folder that holds each input as ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path(table), schemas.SCHEMAS_BY_TABLE[table])

    def stream(self, table: str) -> DataFrame:
        """Read the table as a stream, with no ordering guarantee."""
        return stream_table(
            self.spark,
            self.path(table),
            schemas.SCHEMAS_BY_TABLE[table],
            BYTES_PER_BATCH,
        )

    def idl_files(self) -> DataFrame:
        return read_idl_files(self.spark, self.path("idl_files"))

    def catalog(self, with_prefixes: bool = True) -> Catalog:
        """Load the catalog of active IDLs. Jobs that do not need event names can skip the prefix settings."""
        return Catalog.load(
            self.idl_files(), self.read("prefix_settings") if with_prefixes else ""
        )
