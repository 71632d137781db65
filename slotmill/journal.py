"""An append-only log stored as a folder of small, immutable JSON records, numbered consecutively from 0."""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from slotmill import files


class Journal:
    """Append-only log. Only one concurrent writer can claim a sequence number, so an append can serve as a commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._seen = 0

    def __len__(self) -> int:
        """Count the records using exponential search, since a journal can grow too large to list."""
        step = 1
        while self._has(self._seen + step - 1):
            self._seen, step = self._seen + step, 2 * step
        self._seen += bisect_left(
            range(self._seen, self._seen + step - 1),
            True,
            key=lambda n: not self._has(n),
        )
        return self._seen

    def read(self, seq_num: int) -> dict:
        """Return the record at ``seq_num``, or an empty dict for -1 (the state before the first record)."""
        return (
            json.loads(files.read_bytes(self.spark, self.path(seq_num)))
            if seq_num >= 0
            else {}
        )

    def latest(self) -> dict:
        return self.read(len(self) - 1)

    def add(self, seq_num: int, record: dict) -> None:
        """Append a record, or raise ``FileExistsError`` if another writer has already claimed ``seq_num``."""
        files.publish_bytes(
            self.spark, self.path(seq_num), json.dumps(record, sort_keys=True).encode()
        )

    def path(self, seq_num: int) -> str:
        return f"{self.folder}/{seq_num}.json"

    def _has(self, seq_num: int) -> bool:
        return files.exists(self.spark, self.path(seq_num))
