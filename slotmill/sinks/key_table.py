"""A key index stored as a bucketed Spark table, so that inserts neither scan nor shuffle the existing rows.

Each key is stored as 16 bytes of its SHA-256 digest. Small batches look up their keys with literal filters, which
prune buckets and pages within the sorted files. Larger batches are shuffled to match the buckets and joined in one job.

Writing every batch to all buckets would create many small files. Instead, *recent* keys are buffered in a few
unbucketed files, small enough to broadcast, and later flushed to a *segment*, one partition of the bucketed table. A
new segment is merged with existing ones that are not much larger, which keeps both the segment count and write
amplification logarithmic.

Every write goes to a new folder, and ``state`` alone determines which folders are active. The owning table commits
that state together with its rows, so the index never needs rebuilding after a crash.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property
from itertools import batched

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slotmill import files
from slotmill.functions.sql_text import is_in_sql, literal
from slotmill.operators.evaluation import cached
from slotmill.operators.joins import exclude_existing_keys
from slotmill.session import bind_to_session, clone_session

RECENT_KEYS, RECENT_WRITES = 250_000, 32
KEYS_PER_BUCKET = 16_000_000
# Maximum keys per batch for bucket pruning, and maximum batch keys per bucket for a shuffle hash join.
PRUNING_KEYS, HASHED_KEYS = 4096, 1_000_000

_MAX_IN_LIST_KEYS = 64
_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    # Parquet prunes pages by each value of a short IN list, but only by the min/max range of a longer one.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_MAX_IN_LIST_KEYS),
}


class KeyTable:
    """An index on the ``keys`` columns, stored in ``folder``. Changes update ``state``, which the caller commits."""

    def __init__(
        self, spark: SparkSession, folder: str, keys: Sequence[str], state: dict
    ):
        self.spark = spark
        self.folder = folder
        self.keys = keys
        self.state = state
        self.recent: dict[str, int] = state.setdefault("recent", {})
        self.segments: dict[str, int] = state.setdefault("segments", {})

    @property
    def removals(self) -> int:
        """The number of :meth:`remove` calls so far. If it is unchanged, previously indexed keys are still present."""
        return self.state.get("removals", 0)

    @contextmanager
    def absent(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield the rows whose keys are not in the index."""
        new_rows = rows.withColumn("_digest", self._digest())
        if self.recent:
            new_rows = exclude_existing_keys(
                new_rows, F.broadcast(self._recent()), ["_digest"]
            )
        if not self.segments:
            yield new_rows.drop("_digest")
            return
        with cached(rows):
            yield exclude_existing_keys(
                new_rows, self.found_in_buckets(rows), ["_digest"]
            ).drop("_digest")

    def found_in_buckets(self, rows: DataFrame) -> DataFrame:
        """Return the key digests of ``rows`` that exist in a segment. ``rows`` should be cached."""
        lookup_digests = self._digests(rows)
        stored = self._bucketed(self.segments)
        if (key_count := lookup_digests.count()) > PRUNING_KEYS:
            strategy = (
                "shuffle_hash"
                if key_count <= HASHED_KEYS * self.state["buckets"]
                else "merge"
            )
            return stored.select("_digest").join(
                lookup_digests.hint(strategy), "_digest", "left_semi"
            )
        lookup_keys = lookup_digests.select(F.hex("_digest"), self._place()).collect()
        digest_literals = (
            ", ".join(f"X'{digest}'" for digest, _ in lookup_keys) or "NULL"
        )
        page_filters = [
            f"place IN ({', '.join(f'{sort_key}L' for _, sort_key in chunk)})"
            for chunk in batched(lookup_keys, _MAX_IN_LIST_KEYS)
        ]
        return F.broadcast(
            stored.filter(
                f"_digest IN ({digest_literals}) AND ({' OR '.join(page_filters) or 'false'})"
            ).drop("place")
        )

    def add(self, rows: DataFrame) -> None:
        """Add the keys of ``rows`` to the index. The keys must not already be present."""
        self._add_recent(self._digests(rows))
        key_count = sum(self.recent.values())
        if key_count <= RECENT_KEYS and len(self.recent) <= RECENT_WRITES:
            return
        num_buckets = self._buckets_for(key_count + sum(self.segments.values()))
        to_merge = []
        for name in sorted(self.segments, key=self.segments.get):
            if (
                self.segments[name] <= 2 * key_count
                or num_buckets != self.state["buckets"]
            ):
                to_merge = [*to_merge, name]
                key_count = key_count + self.segments[name]
        buffered = self._recent().repartition(num_buckets, "_digest")
        self.recent.clear()
        self._replace(
            to_merge,
            (
                buffered.union(self._bucketed(to_merge).drop("place"))
                if to_merge
                else buffered
            ),
            num_buckets,
        )

    def remove(self, rows: DataFrame) -> None:
        """Delete the keys of ``rows`` by rewriting all other keys within their buckets.

        ``rows`` is evaluated more than once.
        """
        removed_digests = self._digests(rows)
        self.state["removals"] = self.removals + 1
        if self.recent:
            remaining = self._recent().join(removed_digests, "_digest", "left_anti")
            self.recent.clear()
            self._add_recent(remaining)
        if self.segments:
            remaining = (
                self._bucketed(self.segments)
                .drop("place")
                .join(removed_digests, "_digest", "left_anti")
            )
            self._replace(list(self.segments), remaining, self.state["buckets"])

    def superseded_folders(self) -> list[str]:
        """Return the folders that ``state`` does not reference."""
        active = {f"recent/{name}" for name in self.recent}
        active |= {f"{self.state['buckets']}/segment={name}" for name in self.segments}
        parents = files.list_subfolders(self.spark, self.folder)
        existing = [
            f"{parent}/{name}"
            for parent in parents
            for name in files.list_subfolders(self.spark, f"{self.folder}/{parent}")
        ]
        return [
            f"{self.folder}/{subfolder}"
            for subfolder in existing
            if subfolder not in active
        ]

    def _buckets_for(self, keys: int) -> int:
        """Return the bucket count needed for the given number of keys.

        The count only grows by doubling, so each bucket splits independently and stored keys are never shuffled.
        """
        num_buckets = self.state.get("buckets") or int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        while keys > num_buckets * KEYS_PER_BUCKET:
            num_buckets *= 2
        return num_buckets

    def _add_recent(self, digests: DataFrame) -> None:
        name = uuid.uuid4().hex
        observation = Observation()
        digests.observe(observation, F.expr("count(*) AS keys")).write.parquet(
            f"{self.folder}/recent/{name}"
        )
        self.recent[name] = observation.get["keys"]

    def _replace(
        self, segments: Collection[str], digests: DataFrame, num_buckets: int
    ) -> None:
        self.state["buckets"] = num_buckets
        name = uuid.uuid4().hex
        observation = Observation()
        entries = bind_to_session(self._session, digests).select(
            "_digest", self._place(), F.lit(name)
        )
        entries.observe(observation, F.expr("count(*) AS keys")).write.insertInto(
            self._table()
        )
        for old_segment in segments:
            del self.segments[old_segment]
        self.segments[name] = observation.get["keys"]

    def _recent(self) -> DataFrame:
        folders = [f"{self.folder}/recent/{name}" for name in self.recent]
        return self.spark.read.schema("_digest binary").parquet(*folders)

    def _bucketed(self, segments: Collection[str]) -> DataFrame:
        """Read the given segments, first registering any partitions missing from this application's catalog."""
        table = self._table()
        partitions = " ".join(f"PARTITION (segment = '{name}')" for name in segments)
        self._session.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
        return (
            self._session.table(table)
            .filter(is_in_sql("segment", segments))
            .drop("segment")
        )

    def _table(self) -> str:
        """Create the bucketed table in the catalog if it does not exist, and return its name."""
        location = files.qualify_path(
            self.spark, f"{self.folder}/{self.state['buckets']}"
        )
        name = f"spark_catalog.default.slotmill_keys_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        self._session.sql(f"""
            CREATE TABLE IF NOT EXISTS {name} (_digest binary, place bigint, segment string) USING parquet
            OPTIONS ('parquet.page.row.count.limit' '1000', 'parquet.enable.dictionary' 'false')
            PARTITIONED BY (segment) CLUSTERED BY (_digest) SORTED BY (place) INTO {self.state["buckets"]} BUCKETS
            LOCATION {literal(location)}""")
        return name

    @cached_property
    def _session(self) -> SparkSession:
        return clone_session(self.spark, _SETTINGS)

    def _place(self) -> Column:
        """Return the file sort key. Its bucket id prefix keeps other buckets' keys out of a page's min/max range."""
        return F.expr(
            f"shiftleft(bigint(pmod(hash(_digest), {self.state['buckets']})), 32) + crc32(_digest)"
        )

    def _digest(self) -> Column:
        serialized_key = F.to_json(
            F.array(*[F.col(key).cast("string") for key in self.keys])
        )
        return F.unhex(F.substring(F.sha2(serialized_key, 256), 1, 32))

    def _digests(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._digest().alias("_digest"))
