"""Multi-batch streaming tests covering late data, restarts and mid-batch failures."""

import itertools
import json
from datetime import timedelta
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from slotmill.operators import joins
from slotmill.operators.evaluation import create_local_dataframe
from slotmill.session import overridden
from slotmill.sinks.keyed import KeyedTable
from slotmill.sinks.store import EventStore
from slotmill.sinks.topics import TopicFolder
from slotmill.sinks.totals import RunningTotals
from slotmill.sources.schemas import SCHEMAS_BY_TABLE
from slotmill.sources.tables import stream_table
from slotmill.sources.topics import from_kafka_rows, parse_records
from slotmill.streaming.consumers import WalletBalances, start_transfers
from slotmill.streaming.live import LiveIndexer
from slotmill.streaming.monitors import (
    DailyCounts,
    EventRates,
    HealthAlerts,
    ThrottlingBursts,
)
from slotmill.streaming.runner import Schedule
from tests.comparing import assert_rows_equal, rows
from tests.samples import (
    ALPHA,
    NOON,
    at,
    frame,
    make_notification,
    signature,
    stored,
    tick,
    make_tick_catalog,
)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def schedule(tmp_path):
    return Schedule(f"{tmp_path}/progress")


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a helper that appends records to the feed directory and returns it as a streaming DataFrame."""
    file_ids = itertools.count()

    def append_records(table, *records):
        frame(spark, table, records).coalesce(1).write.parquet(
            f"{tmp_path}/feed/{next(file_ids)}"
        )
        return stream_table(
            spark, f"{tmp_path}/feed", SCHEMAS_BY_TABLE[table], bytes_per_batch=1
        )

    return append_records


def fail_after_write(sink):
    def write_and_fail(batch_df, batch_id):
        sink(batch_df, batch_id)
        raise RuntimeError("a crash, made up for the test")

    return write_and_fail


def test_replayed_batch_is_stored_and_published_exactly_once(
    spark, tmp_path, arrive, schedule
):
    store = EventStore(spark, f"{tmp_path}/store").create()
    topics = TopicFolder(spark, f"{tmp_path}/topics").create()
    stream_df = arrive(
        "log_notifications",
        make_notification(2, "a", [tick(2)]),
        make_notification(1, "a", [tick(1)]),
    )
    with pytest.raises(StreamingQueryException):
        LiveIndexer(make_tick_catalog(), store, fail_after_write(topics.publish)).start(
            stream_df, schedule
        ).awaitTermination()
    stream_df = arrive(
        "log_notifications", make_notification(3, "a", [tick(3), tick(4)], at(days=-30))
    )
    LiveIndexer(make_tick_catalog(), store, topics.publish).start(
        stream_df, schedule
    ).awaitTermination()
    assert_rows_equal(
        store.read().select("event_data", "event_time"),
        [('{"value":1}', NOON), ('{"value":4}', at(days=-30))],
    )
    payloads = [
        json.loads(value)
        for (value,) in rows(topics.read().orderBy(*topics.keys).select("value"))
    ]
    assert [payload["data"]["value"] for payload in payloads] == [1, 2, 3, 4]
    assert payloads[0] == {
        "event_name": "default_Tick",
        "signature": signature("a"),
        "program_id": ALPHA,
        "data": {"value": 1},
        "timestamp": "2025-03-10T12:00:00+00:00",
    }


def test_indexer_picks_up_new_files_and_resumes_from_checkpoint(
    spark, tmp_path, arrive, schedule
):
    batch_counts = []
    store = EventStore(spark, f"{tmp_path}/store").create()
    indexer = LiveIndexer(
        make_tick_catalog(),
        store,
        lambda df, batch_id: batch_counts.append((batch_id, df.count())),
    )
    stream_df = arrive("log_notifications", make_notification(1, "a", [tick(1)]))
    query = indexer.start(stream_df, Schedule(schedule.progress, "100 milliseconds"))
    try:
        arrive("log_notifications", make_notification(2, "b", [tick(1)] * 2))
        query.processAllAvailable()
    finally:
        query.stop()
    indexer.start(
        arrive("log_notifications", make_notification(3, "c", [tick(1)] * 3)), schedule
    ).awaitTermination()
    assert batch_counts == [(0, 1), (1, 2), (2, 3)] and store.read().count() == 6


@pytest.mark.parametrize("per_insert", [None, 2])
def test_deduplication_keeps_first_delivery_regardless_of_insert_size(
    spark, tmp_path, arrive, schedule, per_insert
):
    for sequence_numbers in ([5, 4], [3, 1], [2]):
        arrive(
            "log_notifications",
            *(
                make_notification(n, n % 2, [tick(n)] * (1 + n // 4))
                for n in sequence_numbers
            ),
        )
    store = EventStore(spark, f"{tmp_path}/store").create()
    indexer = LiveIndexer(
        make_tick_catalog(), store, notifications_per_insert=per_insert
    )
    indexer.follow(spark, f"{tmp_path}/feed", schedule).awaitTermination()
    assert sorted(
        json.loads(data)["value"] for (data,) in rows(store.read().select("event_data"))
    ) == [1, 2, 4, 5]


def test_transfer_is_applied_exactly_once_despite_redelivery_and_crash(
    spark, tmp_path, arrive, schedule
):
    def make_transfer_message(offset, tx_signature, sender, receiver, amount):
        data = {"from": sender, "to": receiver, "amount": str(amount)}
        payload = {
            "event_name": "x_Transfer",
            "signature": tx_signature,
            "program_id": "p",
            "data": data,
        }
        return "x_Transfer", 0, offset, NOON, None, json.dumps(payload)

    balances = WalletBalances(spark, f"{tmp_path}/balances")
    max_u64 = 2**64 - 1
    start_transfers(
        arrive("topic_messages", make_transfer_message(0, "s", "a", "b", max_u64)),
        balances.apply,
        schedule,
    ).awaitTermination()
    stream_df = arrive(
        "topic_messages",
        make_transfer_message(1, "s", "a", "b", max_u64),
        make_transfer_message(2, "t", "a", "b", max_u64),
    )
    with pytest.raises(StreamingQueryException):
        start_transfers(
            stream_df, fail_after_write(balances.apply), schedule
        ).awaitTermination()
    start_transfers(
        arrive("topic_messages", make_transfer_message(3, "u", "b", "b", 5)),
        balances.apply,
        schedule,
    ).awaitTermination()
    assert_rows_equal(
        balances.read(), [("p", "a", -2 * max_u64, 2), ("p", "b", 2 * max_u64, 3)]
    )


def test_late_operations_correct_earlier_alerts(spark, tmp_path, arrive, schedule):
    def make_rpc_call(op_id, hours, failed, run_id=1):
        return op_id, run_id, at(hours=hours), "rpc_call", None, failed, None

    monitor = HealthAlerts(spark, f"{tmp_path}/alerts")
    other_run_alert = (2, NOON, "healthy", "degraded", 0, 1, 1)
    monitor.start(
        arrive(
            "indexer_ops",
            make_rpc_call(1, 1, True),
            make_rpc_call(2, 2, True),
            make_rpc_call(9, 0, True, 2),
        ),
        schedule,
    ).awaitTermination()
    assert_rows_equal(
        monitor.alerts(),
        [(1, at(hours=1), "healthy", "degraded", 0, 1, 1), other_run_alert],
    )
    monitor.start(
        arrive("indexer_ops", make_rpc_call(1, 1, True), make_rpc_call(3, -100, None)),
        schedule,
    ).awaitTermination()
    assert_rows_equal(
        monitor.alerts(),
        [(1, at(hours=2), "healthy", "degraded", 0, 3, 2), other_run_alert],
    )


def test_late_throttled_call_merges_two_bursts(spark, tmp_path, arrive, schedule):
    def append_throttled_calls(*minutes):
        return arrive(
            "indexer_ops",
            *(
                (m, 1, at(minutes=m), "rpc_call", None, True, "HTTP 429")
                for m in minutes
            ),
        )

    monitor = ThrottlingBursts(spark, f"{tmp_path}/bursts")
    monitor.start(append_throttled_calls(5, 35), schedule).awaitTermination()
    assert monitor.bursts().count() == 2
    monitor.start(append_throttled_calls(35, 6), schedule).awaitTermination()
    assert_rows_equal(monitor.bursts(), [(1, at(minutes=5), at(minutes=35), 3)])


def test_counts_and_rates_include_arbitrarily_late_rows(spark, tmp_path, arrive):
    counts = DailyCounts(spark, f"{tmp_path}/counts")
    rates = EventRates(spark, f"{tmp_path}/rates")
    arrive(
        "stored_events", stored("a", {}), stored("b", {}, time=at(days=400, hours=12))
    )
    stream_df = arrive(
        "stored_events", stored("c", {"hex": "", "decode_error": ""}, slot=0)
    )
    counts.start(stream_df, Schedule(f"{tmp_path}/counts-progress")).awaitTermination()
    rates.start(
        stream_df, Schedule(f"{tmp_path}/rates-progress"), step=timedelta(hours=1)
    ).awaitTermination()
    assert_rows_equal(
        counts.read().drop("event_name"),
        [(at(hours=-12), 2, 1, 1), (at(days=400, hours=12), 1, 0, 0)],
    )
    assert_rows_equal(
        rates.read().select("window_start", "events"),
        [(NOON, 2), (at(days=400, hours=12), 1)],
    )


@pytest.mark.parametrize("large_from", [joins.LARGE_TABLE_BYTES, 0])
def test_keyed_table_retains_existing_keys_across_epochs_and_replays(
    spark, tmp_path, monkeypatch, large_from
):
    monkeypatch.setattr(joins, "LARGE_TABLE_BYTES", large_from)
    schema = "key string, total bigint"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], batches_per_epoch=2)
    for batch_id in (0, 0, 1, 2, 2, 3, 4, 4):
        changes_df = create_local_dataframe(
            spark, [("always", 1), (str(batch_id), 7)], schema
        )
        with table.with_earlier_rows(changes_df, batch_id, ["key"]) as combined_df:
            totals_df = combined_df.groupBy("key").agg(
                F.sum("total").alias("total"), F.max("changed").alias("changed")
            )
            table.upsert(totals_df.filter("changed").drop("changed"), batch_id)
    assert_rows_equal(
        table.read(), [("always", 5), *((str(batch_id), 7) for batch_id in range(5))]
    )
    assert not any(f"{tmp_path}/0/" in path for path in table.read().inputFiles())


def test_running_totals_are_idempotent_and_only_read_at_epoch_start(
    spark, tmp_path, monkeypatch
):
    schema = "key string, total bigint"
    table = RunningTotals(
        spark, str(tmp_path), schema, ["key"], {"total": "sum"}, batches_per_epoch=3
    )
    monkeypatch.setattr(table, "_changes", read_spy := Mock(wraps=table._changes))
    for batch_id in (0, 0, 1, 2, 3, 3, 4, 4):
        table.accumulate(
            create_local_dataframe(spark, [("always", 1), (str(batch_id), 7)], schema),
            batch_id,
        )
    assert read_spy.call_count == 2
    assert_rows_equal(
        table.read(), [("always", 5), *((str(batch_id), 7) for batch_id in range(5))]
    )
    assert not any(f"{tmp_path}/0/" in path for path in table.read().inputFiles())


def test_kafka_rows_are_converted_to_topic_messages(spark):
    payload = {
        "event_name": "e",
        "signature": "s",
        "program_id": "p",
        "data": {},
        "timestamp": "2025-03-10T13:00:00+01:00",
    }
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_rows(
        create_local_dataframe(
            spark, [(b"s", json.dumps(payload).encode(), "e", 1, 2, NOON)], schema
        )
    )
    assert messages_df.dtypes == frame(spark, "topic_messages", []).dtypes
    assert_rows_equal(
        parse_records(messages_df).select("status", "event_data", "sent_at"),
        [("ok", "{}", NOON)],
    )
