"""Read a folder of IDL files into a DataFrame with one row per file."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from slotmill import files
from slotmill.catalog.idl import IDL_SUFFIX
from slotmill.operators.evaluation import create_local_dataframe
from slotmill.sources.schemas import IDL_FILES

log = logging.getLogger(__name__)


def read_idl_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file_name, file_text)`` for every file in a folder, or no rows if the folder is missing.

    A path ending in ``.parquet`` is read as a table with that schema. Content that is not valid UTF-8 becomes
    null, which marks the file as invalid.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(IDL_FILES).parquet(path)
    file_sizes = files.get_file_sizes(spark, path)
    if not file_sizes:
        log.warning("No IDL files in %s; nothing will be decoded", path)
    # Spark's file sources skip empty files and names that start with a dot or an underscore.
    skipped_files = [
        (
            name,
            (
                files.read_bytes(spark, f"{path}/{name}")
                if name.endswith(IDL_SUFFIX)
                else b""
            ),
        )
        for name, size in file_sizes.items()
        if size == 0 or name.startswith((".", "_"))
    ]
    contents_df = create_local_dataframe(
        spark, skipped_files, "file_name string, content binary"
    )
    if len(file_sizes) > len(skipped_files):
        scanned_df = spark.read.format("binaryFile").load(path).filter("length > 0")
        contents_df = contents_df.union(
            scanned_df.selectExpr("substring_index(path, '/', -1)", "content")
        )
    return contents_df.selectExpr(
        "file_name", "try_validate_utf8(cast(content AS string)) AS file_text"
    )
