"""Tests for streaming a table in place, stateful deduplication ahead of table inserts, and live indexer counters."""

import json
import random
import time
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from slotmill.journal import Journal
from slotmill.operators.evaluation import create_local_dataframe
from slotmill.sinks.store import EventStore
from slotmill.sources.schemas import LOG_NOTIFICATIONS
from slotmill.sources.tables import stream_table
from slotmill.streaming.counters import Counters
from slotmill.streaming.feed import Feed
from slotmill.streaming.live import (
    FEED_METRICS,
    LiveIndexer,
    notification_table,
    start_deduplication,
)
from slotmill.streaming.runner import Schedule
from tests.comparing import assert_rows_equal, get_final_plan, rows
from tests.samples import (
    ALPHA,
    at,
    make_data_line,
    frame,
    make_notification,
    signature,
    tick,
    make_tick_catalog,
)


@pytest.fixture
def schedule(tmp_path):
    return Schedule(f"{tmp_path}/progress", state_partitions=1)


@pytest.fixture
def land(spark, tmp_path):
    def append_records(*records) -> str:
        frame(spark, "log_notifications", records).repartition(2).write.parquet(
            f"{tmp_path}/feed", "append"
        )
        return f"{tmp_path}/feed"

    return append_records


def test_feed_reads_files_in_place_in_bounded_ordered_batches(
    spark, tmp_path, schedule
):
    def sink(batch_df, batch_id):
        assert all(
            path.startswith(f"file://{tmp_path}/landed%20here/")
            for path in batch_df.inputFiles()
        )
        assert batch_id == 0 or "GreaterThanOrEqual(id" in get_final_plan(batch_df)
        batches.append([row_id for (row_id,) in rows(batch_df.orderBy("id"))])

    ids = [None, -5, *range(0, 3000, 7), 2**40, 2**63 - 1]
    batches = []
    path = f"{tmp_path}/landed here"
    create_local_dataframe(spark, zip(ids), "id bigint").repartition(3).write.parquet(
        path
    )
    feed = Feed(spark, path, "id bigint", "id", rows_per_batch=150)
    feed.start(sink, schedule, batches=1).awaitTermination()
    assert len(batches) == 1
    create_local_dataframe(spark, [(3,), (1,)], "id bigint").write.parquet(
        path, "append"
    )
    feed.start(sink, schedule).awaitTermination()
    assert (
        sum(batches, []) == [*ids, 1, 3]
        and len(batches) == 4
        and max(map(len, batches)) <= 150
    )
    assert not list((tmp_path / "progress").rglob("*.parquet"))


def test_store_contents_are_unaffected_by_batch_size_or_crash(spark, tmp_path, land):
    ids = random.Random(0).sample(range(30), 30)
    source_path = land(
        *(make_notification(n, n % 7, [tick(n)] * (1 + n // 20)) for n in ids)
    )
    single_batch_store, multi_batch_store = (
        EventStore(spark, f"{tmp_path}/{name}").create() for name in ("whole", "pieces")
    )
    LiveIndexer(make_tick_catalog(), single_batch_store).follow(
        spark, source_path, Schedule(f"{tmp_path}/one")
    ).awaitTermination()
    publish = Mock(
        side_effect=[None, RuntimeError("a crash, made up for the test"), None, None]
    )
    indexer = LiveIndexer(
        make_tick_catalog(), multi_batch_store, publish, notifications_per_insert=12
    )
    with pytest.raises(StreamingQueryException):
        indexer.follow(
            spark, source_path, Schedule(f"{tmp_path}/many")
        ).awaitTermination()
    indexer.follow(spark, source_path, Schedule(f"{tmp_path}/many")).awaitTermination()
    assert [call.args[1] for call in publish.call_args_list] == [
        0,
        1,
        1,
        2,
    ] and single_batch_store.read().count() == 14
    assert_rows_equal(multi_batch_store.read(), rows(single_batch_store.read()))


def test_running_feed_picks_up_new_files(spark, tmp_path, land):
    def wait_for_rows(count):
        deadline = time.monotonic() + 60
        while len(received) < count and query.isActive and time.monotonic() < deadline:
            time.sleep(0.05)

    received = []
    feed = Feed(
        spark, land(make_notification(1, "a", [])), LOG_NOTIFICATIONS, "notification_id"
    )
    interval_schedule = Schedule(f"{tmp_path}/progress", "100 milliseconds")
    query = feed.start(
        lambda batch_df, batch_id: received.extend(
            rows(batch_df.select("notification_id"))
        ),
        interval_schedule,
    )
    try:
        wait_for_rows(1)
        land(make_notification(2, "b", []))
        wait_for_rows(2)
    finally:
        query.stop()
    assert received == [(1,), (2,)]


def test_recent_duplicates_are_dropped_before_insert(spark, land, schedule):
    inserted_batches = []
    mock_table = Mock(
        insert=lambda batch_df: inserted_batches.append(
            sorted(rows(batch_df.select("notification_id")))
        )
    )
    for records in ([(3, "a"), (1, "a"), (2, "b")], [(4, "a"), (5, "c"), (6, "b")]):
        stream_df = stream_table(
            spark,
            land(*(make_notification(*record, []) for record in records)),
            LOG_NOTIFICATIONS,
        )
        start_deduplication(stream_df, mock_table, schedule).awaitTermination()
    assert inserted_batches == [[(1,), (2,)], [(5,)]]
    with pytest.raises(ValueError, match="another kind of stream"):
        Feed(spark, land(), LOG_NOTIFICATIONS, "notification_id").start(print, schedule)


def test_state_expires_and_late_rows_are_still_deduplicated(
    spark, tmp_path, land, schedule
):
    def process_records(*records) -> set[str]:
        """Append records, run the stream, and return the signatures in its state store."""
        stream_df = stream_table(spark, land(*records), LOG_NOTIFICATIONS)
        start_deduplication(
            stream_df, table, schedule, memory=timedelta(seconds=1)
        ).awaitTermination()
        return {
            key
            for (key,) in rows(
                spark.read.load(schedule.progress, "statestore").select("key.signature")
            )
        }

    table = notification_table(spark, f"{tmp_path}/kept")
    assert process_records(
        make_notification(1, "a", []), make_notification(2, "b", [], err="{}")
    ) == {signature("a")}
    time.sleep(3)
    process_records(make_notification(3, "c", [], at(days=200)))
    assert signature("a") not in process_records(
        make_notification(4, "b", [], at(days=-200))
    )
    process_records(make_notification(5, "a", [], at(days=400)))
    assert_rows_equal(table.read().select("notification_id"), [(1,), (3,), (4,)])


def test_counters_are_exact_after_crash_between_insert_and_publish(
    spark, tmp_path, land, schedule, monkeypatch
):
    store = EventStore(spark, f"{tmp_path}/store").create()
    counters_dir = f"{tmp_path}/counters"
    assert {total for _, _, total in rows(Counters(store, counters_dir).read())} == {0}
    lines = [tick(1), make_data_line("Tick", b"cut")]
    source_path = land(
        make_notification(1, "a", lines),
        make_notification(2, "a", lines),
        make_notification(3, "b", lines, err="{}"),
    )
    indexer = LiveIndexer(make_tick_catalog(), store, counters=counters_dir)
    stream_df = stream_table(spark, source_path, LOG_NOTIFICATIONS)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            Counters, "_after", Mock(side_effect=OSError("made up for the test"))
        )
        indexer.start(stream_df, schedule).awaitTermination()
    (query := indexer.start(stream_df, schedule)).awaitTermination()
    assert tuple(query.lastProgress.observedMetrics[FEED_METRICS]) == (3, 1)
    indexer.index_batch(spark.read.parquet(source_path), batch_id=0)
    assert len(Journal(spark, counters_dir)) == 1 and json.loads(
        (tmp_path / "counters/0.json").read_text()
    ) == {
        "batch_id": 0,
        "transactions_total": 3,
        "transactions_failed": 1,
        "events_total": 4,
        "decode_failures": 2,
        "db_inserts": 2,
        "duplicate_events": 2,
        "events_by_program": {ALPHA: 4},
        "events_by_type": {"default_Tick": 4},
    }


def test_journal_counts_records_and_rejects_duplicate_sequence_numbers(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for sequence_number in range(12):
        assert len(journal) == len(Journal(spark, str(tmp_path))) == sequence_number
        journal.add(sequence_number, {"number": sequence_number})
    with pytest.raises(FileExistsError):
        journal.add(11, {})
    assert journal.latest() == {"number": 11}
