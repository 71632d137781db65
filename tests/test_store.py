"""Test that the event store and its maintenance jobs are idempotent, atomic and crash-safe."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from unittest.mock import Mock

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from slotmill import files
from slotmill.analytics import lookups
from slotmill.indexing import maintenance
from slotmill.journal import Journal
from slotmill.operators.evaluation import run_concurrently
from slotmill.session import overridden
from slotmill.sinks import key_table
from slotmill.sinks.documents import DocumentStore, export_events, import_events
from slotmill.sinks.lease import LEASE_DURATION_SETTING, Lease, LeaseLost
from slotmill.sinks.store import BACKFILL, BOTH, LIVE, EventStore
from slotmill.sources.schemas import EVENT_COLUMNS
from tests.comparing import assert_rows_equal, rows
from tests.samples import (
    ALPHA,
    NOON,
    at,
    frame,
    make_listing,
    signature,
    stored,
    make_tick_catalog,
)


@pytest.fixture
def store(spark, tmp_path):
    return EventStore(spark, f"{tmp_path}/store").create()


def load(store, *events) -> int:
    return store.load(frame(store.spark, "stored_events", events))


def assert_stored_events(store, *events) -> None:
    assert_rows_equal(
        store.read().select(*EVENT_COLUMNS, "event_date"),
        [(*event, event[6].date()) for event in events],
    )


def test_new_store_is_readable_and_queryable_with_sql(spark, tmp_path):
    store = EventStore(spark, str(tmp_path), table="new_store").create()
    assert spark.table("new_store").columns == [
        *EVENT_COLUMNS,
        "origin",
        "data",
        "event_date",
    ]
    assert spark.table("new_store").count() == store.read().count() == 0
    load(store, stored("a", {"value": 7}))
    assert rows(spark.sql("SELECT data:value::int FROM new_store")) == [(7,)]
    with pytest.raises(ValueError, match="another table"):
        EventStore(spark, f"{tmp_path}/other", table="new_store").create()


def test_inserts_updates_and_expiry_are_visible_to_other_sessions(spark, store):
    def query_table():
        return sorted(
            rows(
                reader_session.sql(
                    "SELECT slot, data:value::int, day(event_date) FROM shared_store"
                )
            )
        )

    load(store, stored("a", {"value": 1}, slot=0))
    EventStore(spark, store.path, table="shared_store").create()
    reader_session = spark.newSession()
    assert query_table() == [(0, 1, 10)]
    load(store, stored("b", {"value": 2}), stored("c", {"value": 3}, time=at(days=1)))
    assert query_table() == [(0, 1, 10), (100, 2, 10), (100, 3, 11)]
    listings_df = frame(
        spark,
        "signature_listings",
        [make_listing(ALPHA, "a", 77, int(at(days=2).timestamp()))],
    )
    maintenance.repair_live_slots(store, listings_df)
    assert query_table() == [(77, 1, 12), (100, 2, 10), (100, 3, 11)]
    store.expire(date(2025, 3, 11))
    assert query_table() == [(77, 1, 12), (100, 3, 11)]


@pytest.mark.parametrize("recent_keys", [key_table.RECENT_KEYS, 0])
def test_load_keeps_first_row_per_id(store, monkeypatch, recent_keys):
    monkeypatch.setattr(key_table, "RECENT_KEYS", recent_keys)
    first = stored("a", {"value": 1})
    second = stored("b", {})
    assert load(store, first) == 1
    assert load(store.create(), stored("a", {"value": 2}, time=at(days=9)), second) == 1
    assert load(store, first, second) == 0
    assert_stored_events(store, first, second)


def test_concurrent_writes_in_one_application_are_serialized(spark, store):
    def make_writer(writer_id, path):
        return lambda: load(
            EventStore(spark, path), stored("shared", {}), stored(writer_id, {})
        )

    writers = [
        make_writer(i, path)
        for i, path in enumerate([store.path, f"{store.path}/", f"file:{store.path}"])
    ]
    assert sorted(run_concurrently(spark, writers)) == [1, 1, 2]
    assert_stored_events(store, *(stored(label, {}) for label in ("shared", 0, 1, 2)))


@pytest.fixture
def bucketed(monkeypatch):
    """Lower the recent-key limit so that keys are bucketed as soon as there are two."""
    monkeypatch.setattr(key_table, "RECENT_KEYS", 1)


@pytest.mark.parametrize("kind", [EventStore, DocumentStore])
def test_key_table_detects_late_duplicates_without_scanning_store(
    spark, tmp_path, bucketed, kind
):
    def insert(*labels, days=0):
        events_df = frame(
            spark,
            "stored_events",
            [stored(label, {}, time=at(days=days)) for label in labels],
        )
        return table.insert(events_df.withColumn("origin", F.lit(LIVE)))

    table = kind(spark, str(tmp_path))
    assert [insert(0, 1, 2), insert(2, 3)] == [3, 1]
    # Temporarily corrupt the store's data files so that any attempt to read them fails.
    original_contents = {
        path: path.read_bytes() for path in tmp_path.glob("event_date=*/**/part-*")
    }
    assert [path.write_bytes(b"garbage") for path in original_contents]
    assert [insert(*range(6), days=200), insert(0, 5, days=400)] == [2, 0]
    for path, content in original_contents.items():
        path.write_bytes(content)
    assert table.read().count() == 6 and table.superseded_folders()


@pytest.mark.parametrize(
    ("owner", "step", "committed"),
    [
        (EventStore, "_write", False),
        (key_table.KeyTable, "add", False),
        (Journal, "add", True),
    ],
    ids=["rows", "keys", "commit"],
)
def test_crash_after_any_insert_step_causes_no_data_loss_or_duplicates(
    store, bucketed, monkeypatch, owner, step, committed
):
    def run_then_fail(*args, original_method=getattr(owner, step)):
        original_method(*args)
        raise OSError("made up for the test")

    events = [stored(label, {}) for label in "ab"] + [stored("c", {}, time=at(days=1))]
    load(store, *events[:2])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(owner, step, run_then_fail)
        load(store, events[2])
    assert_stored_events(store, *events[:2])
    assert load(store, *events) == (not committed)
    assert_stored_events(store, *events)


@pytest.mark.parametrize("recent_keys", [key_table.RECENT_KEYS, 0])
def test_update_keeps_key_table_in_sync(spark, store, monkeypatch, recent_keys):
    monkeypatch.setattr(key_table, "RECENT_KEYS", recent_keys)
    old, new = stored("a", {}), stored("b", {})
    assert [load(store, old), load(store, old)] == [1, 0]
    upserts_df = frame(spark, "stored_events", [new]).withColumn("origin", F.lit(LIVE))
    store.update(upserts_df, removed_ids=frame(spark, "stored_events", [old]))
    assert load(store, old, new) == 1
    assert_stored_events(store, old, new)


def test_update_without_deletes_does_not_rewrite_key_table(spark, store):
    live = stored("a", {}, slot=0)
    repaired = stored("a", {})
    new = stored("b", {})
    assert [load(store, live), load(store, live)] == [1, 0]
    upserts_df = frame(spark, "stored_events", [repaired, new]).withColumn(
        "origin", F.lit(BACKFILL)
    )
    store.update(upserts_df, removed_ids=upserts_df.limit(0))
    assert load(store, live, new, stored("c", {})) == 1
    assert [
        folder for folder in store.superseded_folders() if "/_keys/" in folder
    ] == []
    assert_stored_events(store, repaired, new, stored("c", {}))


@pytest.mark.parametrize(
    ("owner", "step"),
    [(EventStore, "_write"), (key_table.KeyTable, "add")],
    ids=["rows", "keys"],
)
def test_crash_during_update_leaves_key_table_consistent(
    spark, store, monkeypatch, owner, step
):
    old, new = stored("a", {}), stored("b", {})
    assert load(store, old) == 1
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(owner, step, Mock(side_effect=OSError("made up for the test")))
        store.update(
            frame(spark, "stored_events", [new]).withColumn("origin", F.lit(LIVE))
        )
    assert load(store, old, new) == 1
    assert_stored_events(store, old, new)


def test_legacy_store_without_commit_log_is_supported(spark, tmp_path):
    old = stored("a", {"value": 1})
    current = stored("a", {"value": 2})
    other = stored("b", {}, time=at(days=1))
    for event, revision in ((old, "base"), (current, "r1"), (other, "base")):
        events_df = frame(spark, "stored_events", [event]).withColumn(
            "origin", F.lit(LIVE)
        )
        events_df.write.parquet(
            f"{tmp_path}/event_date={event[6].date()}/revision={revision}"
        )
    files.publish_bytes(spark, f"{tmp_path}/_revisions/1.json", b'{"2025-03-10": "r1"}')
    store = EventStore(spark, str(tmp_path))
    assert_rows_equal(
        store.read(parsed=True).selectExpr("data:value::int"), [(2,), (None,)]
    )
    assert load(store, old, other) == 0


def test_expired_ids_are_not_reinserted_even_after_interrupted_expiry(
    spark, store, monkeypatch
):
    expired = stored("a", {}, time=at(hours=12, microseconds=-1))
    retained = stored("b", {}, time=at(hours=12))
    load(store, expired, retained)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "add", Mock(side_effect=OSError("made up for the test")))
        store.expire(date(2025, 3, 11))
    assert [store.expire(date(2025, 3, 11)) for _ in range(2)] == [["2025-03-10"], []]
    replayed = stored("a", {}, time=at(days=9))
    late_arrival = stored("c", {})
    assert load(store, replayed, late_arrival) == 1
    maintenance.merge_events(
        store,
        frame(spark, "stored_events", [replayed]).withColumn("origin", F.lit(BACKFILL)),
    )
    assert_stored_events(store, retained, late_arrival)
    assert rows(store.expired_ids()) == [expired[:1]]
    assert (
        f"{store.path}/event_date=2025-03-10/revision=base"
        in store.superseded_folders()
    )


def open_with_independent_lock(store):
    """Open the same store without sharing its in-process lock, simulating another application."""
    other_store = EventStore(store.spark, store.path)
    other_store.lease = Lease(store.spark, store.lease.folder)
    return other_store


def test_insert_waits_for_long_running_update_in_another_application(spark, store):
    load(store, stored("a", {}, "old_Tick"))
    with overridden(spark, {LEASE_DURATION_SETTING: "2"}), ThreadPoolExecutor() as pool:
        with store.lease.held():
            insert_future = pool.submit(
                load,
                open_with_independent_lock(store),
                stored("a", {}, "new_Tick"),
                stored("b", {}),
            )
            assert not wait([insert_future], timeout=3).done
            maintenance.rename_prefix(store, "old", "new")
        assert insert_future.result() == 1
    assert_stored_events(store, stored("a", {}, "new_Tick"), stored("b", {}))


def insert_with_concurrent_writer(store, events, concurrent_write) -> int:
    """Insert events, running `concurrent_write` as another application after the check for existing ids."""
    pending_writes = [concurrent_write]

    def complete_rows(new_df):
        while pending_writes:
            pool.submit(pending_writes.pop(), open_with_independent_lock(store)).result(
                timeout=120
            )
        return new_df.withColumn("origin", F.lit(BACKFILL))

    with ThreadPoolExecutor() as pool:
        return store.working_ahead().insert(
            frame(store.spark, "stored_events", events), complete_rows
        )


@pytest.mark.parametrize("recent_keys", [0, 100])
def test_optimistic_insert_allows_concurrent_writes_without_duplicate_ids(
    store, monkeypatch, recent_keys
):
    monkeypatch.setattr(key_table, "RECENT_KEYS", recent_keys)
    load(store, stored("a", {}))
    incoming_events = [stored(label, {"by": "slow"}) for label in "abc"]
    assert (
        insert_with_concurrent_writer(
            store,
            incoming_events,
            lambda other_store: load(other_store, stored("b", {"by": "quick"})),
        )
        == 1
    )
    assert_stored_events(
        store,
        stored("a", {}),
        stored("b", {"by": "quick"}),
        stored("c", {"by": "slow"}),
    )


def test_optimistic_insert_reinserts_concurrently_deleted_id(spark, store):
    def delete_event(other_store):
        other_store.update(
            other_store.read().limit(0),
            frame(spark, "stored_events", [stored("a", {})]),
        )

    load(store, stored("a", {}))
    incoming_events = [stored(label, {"by": "slow"}) for label in "ab"]
    assert insert_with_concurrent_writer(store, incoming_events, delete_event) == 2
    assert_stored_events(store, *incoming_events)


def test_stalled_writer_loses_lease_and_cannot_commit_update(spark, store, monkeypatch):
    monkeypatch.setattr(files, "touch", lambda *args: None)
    with overridden(spark, {LEASE_DURATION_SETTING: "0.2"}), pytest.raises(
        LeaseLost
    ), store.lease.held():
        assert load(open_with_independent_lock(store), stored("a", {})) == 1
        store.update(
            frame(spark, "stored_events", [stored("a", {"late": 1})]).withColumn(
                "origin", F.lit(LIVE)
            )
        )
    assert load(store, stored("b", {})) == 1
    assert_stored_events(store, stored("a", {}), stored("b", {}))


def test_writer_stalled_before_commit_cannot_duplicate_id(spark, store, monkeypatch):
    def simulate_stall():
        """Simulate another writer committing just after the lease check passes."""
        assert (
            load(open_with_independent_lock(store), stored("a", {"by": "successor"}))
            == 1
        )

    monkeypatch.setattr(files, "touch", lambda *args: None)
    monkeypatch.setattr(store.lease, "confirm", simulate_stall)
    with overridden(spark, {LEASE_DURATION_SETTING: "0.2"}), pytest.raises(LeaseLost):
        load(store, stored("a", {"by": "stalled"}))
    assert_stored_events(store, stored("a", {"by": "successor"}))


def test_lease_renewal_continues_after_storage_error(spark, store, monkeypatch):
    monkeypatch.setattr(
        files,
        "touch",
        mock_touch := Mock(
            side_effect=Py4JJavaError("made up for the test", spark._jsc)
        ),
    )
    with overridden(spark, {LEASE_DURATION_SETTING: "0.1"}), store.lease.held():
        time.sleep(0.5)
    assert mock_touch.call_count > 1


def test_task_output_from_aborted_write_is_never_published(spark, store, tmp_path):
    aborted_store = EventStore(spark, f"{tmp_path}/killed").create()
    load(aborted_store, stored("a", {}))
    shutil.copytree(
        aborted_store.path,
        f"{store.path}/_temporary/0/task_202503101200000000000000000000_0001_m_000000",
    )
    load(store, stored("a", {}))
    assert_stored_events(store, stored("a", {}))


def test_lookups_by_time_and_signature(store):
    load(
        store,
        *(stored(hours, {}, time=at(hours=hours)) for hours in (-13, 0, 12, 13, 40)),
    )
    matched_df = lookups.by_time_range(store.read(), NOON, at(hours=13))
    assert_rows_equal(
        matched_df.select("signature"), [(signature(0),), (signature(12),)]
    )
    assert lookups.has_signature(
        store.read(), signature(40)
    ) and not lookups.has_signature(store.read(), "other")


def test_repair_moves_row_even_if_source_partition_becomes_empty(spark, store):
    untouched = stored("other", {}, time=at(days=5))
    load(store, stored("a", {"value": 1}, slot=0), untouched)
    (untouched_file,) = [
        path for path in store.read().inputFiles() if "2025-03-15" in path
    ]
    listings_df = frame(
        spark,
        "signature_listings",
        [make_listing(ALPHA, "a", 77, int(at(days=-1).timestamp()))] * 2,
    )
    for expected_count in (1, 0):
        assert (
            maintenance.repair_live_slots(store, listings_df).count() == expected_count
        )
        assert_stored_events(
            store, stored("a", {"value": 1}, slot=77, time=at(days=-1)), untouched
        )
    assert [path for path in store.read().inputFiles() if "2025-03-15" in path] == [
        untouched_file
    ]
    assert store.superseded_folders() == [
        f"{store.path}/event_date=2025-03-10/revision=base"
    ]
    assert load(store, stored("later", {})) == 1
    assert store.read().filter(F.col("event_date") == date(2025, 3, 10)).count() == 1


def test_update_failing_before_commit_leaves_store_unchanged(store, monkeypatch):
    def fail(*args):
        raise OSError("made up for the test")

    load(store, stored("a", {}, "old_Tick"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "publish_bytes", fail)
        maintenance.rename_prefix(store, "old", "new")
    assert_stored_events(store, stored("a", {}, "old_Tick"))
    maintenance.rename_prefix(store, "old", "new")
    assert_stored_events(store, stored("a", {}, "new_Tick"))


def test_renaming_keeps_ids_unique(store):
    existing_event = stored("b", {"kept": True}, "new_Tick")
    mismatched_id_event = ("f" * 64, *stored("c", {}, "old_Tick")[1:])
    load(
        store,
        stored("a", {}, "old_Tick", ordinal=3),
        stored("b", {}, "old_Tick", time=at(days=2)),
        existing_event,
        mismatched_id_event,
    )
    maintenance.rename_prefix(store, "old", "new")
    assert_stored_events(
        store,
        stored("a", {}, "new_Tick", ordinal=3),
        existing_event,
        mismatched_id_event,
    )


def test_redecoding_replaces_only_successfully_decoded_rows(store):
    def make_fallback(payload_hex):
        return {"hex": payload_hex, "decode_error": "made up", "event_name": "Tick"}

    load(
        store,
        stored("negative", make_fallback("FFFFFFFF")),
        stored("short", make_fallback("FF")),
    )
    for outcomes in (["repaired", "still_failing"], ["still_failing"]):
        assert_rows_equal(
            maintenance.redecode_fallbacks(store, make_tick_catalog()).select(
                "outcome"
            ),
            zip(outcomes),
        )
        assert_stored_events(
            store,
            stored("negative", '{"value":-1}'),
            stored("short", make_fallback("FF")),
        )


@pytest.mark.parametrize("order", [(LIVE, BACKFILL, LIVE), (BACKFILL, LIVE, BACKFILL)])
def test_merge_prefers_backfill_regardless_of_order(spark, store, order):
    events_by_origin = {
        LIVE: [
            stored("shared", {"by": "live"}, slot=0, time=at(days=1)),
            stored("live", {}, slot=0),
        ],
        BACKFILL: [stored("shared", {"by": "backfill"}), stored("backfill", {})],
    }
    for origin in order:
        maintenance.merge_events(
            store,
            frame(spark, "stored_events", events_by_origin[origin]).withColumn(
                "origin", F.lit(origin)
            ),
        )
    expected = [
        (*events_by_origin[BACKFILL][0], BOTH),
        (*events_by_origin[BACKFILL][1], BACKFILL),
        (*events_by_origin[LIVE][1], LIVE),
    ]
    assert_rows_equal(store.read().drop("event_date"), expected)


def test_deduplication_removes_one_live_row_per_backfill_row_and_is_idempotent(store):
    load(
        store,
        *(
            stored("a", {"value": 1}, slot=slot, ordinal=ordinal)
            for ordinal, slot in enumerate([9, 0, 0])
        ),
    )
    assert [maintenance.remove_double_writes(store).count() for _ in range(2)] == [1, 0]
    assert_rows_equal(store.read().select("slot"), [(9,), (0,)])


def test_compaction_rewrites_only_fragmented_partitions(store):
    events = [stored("a", {}), stored("b", {}), stored("c", {}, time=at(days=1))]
    for event in events:
        load(store, event)
    assert [store.compact(), store.compact()] == [["2025-03-10"], []]
    assert_stored_events(store, *events)


def test_documents_of_any_depth_round_trip_and_are_deduplicated(spark, tmp_path):
    events = [
        stored("deep", '{"data":' * 5000 + '"é"' + "}" * 5000),
        stored("flat", '{"a":1,"data":2}'),
    ]
    document_store = DocumentStore(spark, str(tmp_path))
    assert [
        document_store.insert(frame(spark, "stored_events", events)) for _ in range(2)
    ] == [2, 0]
    assert_rows_equal(document_store.read().drop("time_text"), events)


def test_export_is_idempotent_and_quarantines_invalid_records(spark, tmp_path):
    valid_event = stored("a", '{"a":null,"b":[]}', time=at(microseconds=7))
    overflow_json = '{"a":\n1e999}'
    invalid_event = stored("c", "[1]")
    events_df = frame(
        spark, "stored_events", [valid_event, stored("b", overflow_json), invalid_event]
    )
    assert [
        export_events(events_df, f"{tmp_path}/out", f"{tmp_path}/bad") for _ in range(2)
    ] == [2, 0]
    assert_rows_equal(
        import_events(spark, f"{tmp_path}/out").drop("time_text"),
        [valid_event, stored("b", '{"a":1e999}')],
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bad"), [(*invalid_event, "not_an_object")]
    )
