"""Stream a landing table in arrival order without copying rows, using ID ranges as offsets.

A file stream detects new files, but reads them whole and not in ID order. So one stream reads only the IDs of new
files, splits them into *ranges* of bounded size and appends those to a journal. A second stream processes one range
per micro-batch, reading only the files that overlap it and pushing its bounds down to the scan.

Available rows are delivered in ascending ID order. A late-arriving file with lower IDs gets its own ranges after the
existing ones, so no data is skipped. The better the files are clustered by ID, the fewer each batch has to open.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotmill import files
from slotmill.journal import Journal
from slotmill.sources.tables import stream_table, infer_table_format
from slotmill.streaming.runner import BatchSink, Schedule, start

ROWS_PER_BATCH = 5_000_000
# Split points are accurate to within 1% of a batch, so the target batch size is slightly below the limit.
_PRECISION, _AIM = 100, 0.97


@dataclass(frozen=True)
class Feed:
    """Streams the rows at ``path`` that match the SQL predicate ``where``, by the integer expression ``order``.

    A batch has at most ``rows_per_batch`` rows, unless ``order`` has duplicate values; nulls come first. Files
    discovered together are split into at least ``min_batches`` batches. Both settings may change between runs.
    """

    spark: SparkSession
    path: str
    schema: str
    order: str
    rows_per_batch: int = ROWS_PER_BATCH
    min_batches: int = 1
    where: str = "true"

    def start(
        self, sink: BatchSink, schedule: Schedule, batches: int | None = None
    ) -> StreamingQuery:
        """Start a query that passes each batch and its ID to ``sink``. The last batch is replayed after a failure.

        ``batches`` limits the total number of batches since the stream first started; the rest wait for a later run.
        """
        ranges = self._cut_new_files(schedule)

        def process_batch(marker_df: DataFrame, batch_id: int) -> None:
            # Marker files with equal modification times arrive in any order, so look up the range by batch ID.
            if id_range := ranges.read(batch_id):
                sink(self._rows(id_range).drop("_file"), batch_id)
            if schedule.interval and batch_id + 1 == len(ranges) == len(
                self._cut_new_files(schedule)
            ):
                ranges.add(batch_id + 1, {})

        # An empty range keeps a running stream polling for new files.
        if schedule.interval:
            ranges.add(len(ranges), {})
        return start(
            self._markers(ranges, None if batches is None else range(batches)),
            process_batch,
            schedule,
        )

    def streams(self, schedule: Schedule) -> Iterator[DataFrame]:
        """Yield each pending range as a streaming DataFrame, for stateful queries.

        Run the same query to completion on each, with this schedule. Advancing the iterator commits the range.
        """
        ranges = self._cut_new_files(schedule)
        commit_log = Journal(self.spark, f"{schedule.progress}/feed/done")
        for index in range(len(commit_log), len(ranges)):
            files_df = self._markers(ranges, range(index, index + 1)).selectExpr(
                "explode(files) AS _file"
            )
            yield self._rows(ranges.read(index)).join(
                F.broadcast(files_df), "_file"
            ).drop("_file")
            commit_log.add(index, {})

    def _cut_new_files(self, schedule: Schedule) -> Journal:
        ranges, split_plans = (
            Journal(self.spark, f"{schedule.progress}/feed/{name}")
            for name in ("ranges", "cuts")
        )

        def plan_ranges(ids_df: DataFrame, batch_id: int) -> None:
            # A retry could compute different ranges, so persist the whole plan before publishing any of them.
            if batch_id == len(split_plans):
                split_plans.add(
                    batch_id, {"first": len(ranges), "ranges": self._ranges(ids_df)}
                )
            plan = split_plans.read(batch_id)
            for index, id_range in enumerate(plan["ranges"], plan["first"]):
                if index == len(ranges):
                    ranges.add(index, id_range)

        if (
            "offsets"
            in (checkpoint_dirs := files.list_subfolders(self.spark, schedule.progress))
            and "feed" not in checkpoint_dirs
        ):
            raise ValueError(
                f"{schedule.progress} holds the progress of another kind of stream; choose a new folder."
            )
        files.make_folder(self.spark, ranges.folder)
        source_df = stream_table(self.spark, self.path, self.schema).filter(self.where)
        ids_df = source_df.selectExpr(
            f"bigint({self.order}) AS id", "_metadata.file_path AS file"
        )
        start(
            ids_df,
            plan_ranges,
            replace(
                schedule, progress=f"{schedule.progress}/feed/files", interval=None
            ),
        ).awaitTermination()
        return ranges

    def _ranges(self, ids_df: DataFrame) -> list[dict]:
        """Split IDs into ranges. Collecting one row per new file is safe, as the driver already lists those files."""
        ids_df = ids_df.fillna(-(2**63), "id")
        file_stats = (
            ids_df.groupBy("file").agg(F.min("id"), F.max("id"), F.count("*")).collect()
        )
        if not file_stats:
            return []
        _, min_ids, max_ids, row_counts = zip(*file_stats)
        num_batches = math.ceil(
            sum(row_counts) / max(1, int(_AIM * self.rows_per_batch))
        )
        id_span = max(max_ids) - min(min_ids)
        upper_bounds = {
            max(max_ids) - id_span * i // self.min_batches
            for i in range(self.min_batches)
        }
        if num_batches > 1:
            percentiles_sql = f"array({', '.join(f'{i / num_batches}D' for i in range(1, num_batches))})"
            upper_bounds.update(
                ids_df.agg(
                    F.expr(
                        f"percentile_approx(id, {percentiles_sql}, {_PRECISION * num_batches})"
                    )
                ).collect()[0][0]
            )
        ranges, lower_bound = [], min(min_ids)
        for upper_bound in sorted(upper_bounds):
            if overlapping_files := [
                file
                for file, min_id, max_id, _ in file_stats
                if min_id <= upper_bound and lower_bound <= max_id
            ]:
                ranges.append(
                    {
                        "first": lower_bound,
                        "last": upper_bound,
                        "files": overlapping_files,
                    }
                )
            lower_bound = upper_bound + 1
        return ranges

    def _markers(self, ranges: Journal, indices: range | None) -> DataFrame:
        name_glob = "*" if indices is None else f"{{{','.join(map(str, indices))}}}"
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=1, pathGlobFilter=f"{name_glob}.json"
        )
        return reader.schema("files array<string>").json(ranges.folder)

    def _rows(self, id_range: dict) -> DataFrame:
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file))
            for file in id_range["files"]
        ]
        df = self.spark.read.load(
            paths, infer_table_format(self.path), self.schema, mode="FAILFAST"
        )
        range_filter = (
            f"{self.order} BETWEEN {id_range['first']}L AND {id_range['last']}L"
        )
        range_filter += (
            f" OR {self.order} IS NULL" if id_range["first"] == -(2**63) else ""
        )
        return (
            df.selectExpr("*", "_metadata.file_path AS _file")
            .filter(range_filter)
            .filter(self.where)
        )
