"""Jobs on a few rows, with the answers written by hand. All frames, logs and messages are made up for the tests."""

import json
from pathlib import Path

import pytest

from slotmill.analytics import tokens
from slotmill.analytics import payloads as members
from slotmill.analytics.consistency import find_ids_without_ordinal
from slotmill.catalog import registry
from slotmill.catalog.idl import extract_error_names
from slotmill.catalog.registry import Catalog
from slotmill.indexing.adoption import adopt, build_adoption_report
from slotmill.indexing.backfill import Backfill
from slotmill.indexing.calls import find_error_causes, compute_instruction_costs
from slotmill.indexing.restore import restore_from_queue
from slotmill.indexing.transactions import payloads
from slotmill.indexing.upgrades import reindex, upgrade_impact, merge_candidate_idls
from slotmill.operators.evaluation import create_local_dataframe
from slotmill.plans import backfills
from slotmill.sinks.catch_up import QueueTable, publish_unsent
from slotmill.sinks.documents import export_events, import_events
from slotmill.sinks.store import EventStore
from slotmill.sources.frames import FrameLanding
from slotmill.sources.responses import ResponseLanding
from slotmill.sources.topics import parse_records
from slotmill.streaming.consumers import TopicLanding
from slotmill.streaming.live import LiveIndexer
from slotmill.streaming.runner import Schedule
from tests.comparing import assert_rows_equal, rows
from tests.samples import (
    ALPHA,
    BETA,
    NOON,
    at,
    make_data_line,
    make_transaction,
    fields,
    frame,
    make_idl,
    make_listing,
    signature,
    stored,
    tick,
    make_tick_catalog,
)


@pytest.fixture
def store(spark, tmp_path):
    return EventStore(spark, f"{tmp_path}/store").create()


def message(offset, label, data: str, event_name="default_Tick"):
    header = {
        "event_name": event_name,
        "signature": signature(label),
        "program_id": ALPHA,
        "timestamp": NOON.isoformat(),
    }
    return (
        event_name,
        0,
        offset,
        NOON,
        signature(label),
        f'{json.dumps(header)[:-1]},"data":{data}}}',
    )


def read_documents(directory) -> list[dict]:
    return [
        json.loads(line)
        for path in Path(directory).glob("*.json")
        for line in path.read_text().splitlines()
    ]


def test_events_with_fields_exceeding_parser_limits_are_not_dropped(spark, tmp_path):
    extra_fields = [
        '"z":' + '{"a":' * 1100 + "[]" + "}" * 1100,
        '"z":' + "[" * 20_000 + "]" * 20_000,
    ]
    extra_fields += ['"z":' + "7" * 5000, f'"{"z" * 60_000}":0']
    texts = [
        f'{{"amount":"2000","from":"me","to":"you",{field}}}' for field in extra_fields
    ]
    events_df = frame(
        spark,
        "stored_events",
        [stored(n, text, "x_Transfer") for n, text in enumerate(texts)],
    )
    assert (
        members.where_field_equals(events_df, "from", "me").count()
        == tokens.transfers(events_df).count()
        == 4
    )
    assert (
        rows(members.with_field_number(events_df, "amount", "n").select("n"))
        == [(2000,)] * 4
    )
    assert rows(
        members.with_field_text(events_df, "z", "text").select("text").dropna()
    ) == [("7" * 5000,)]
    assert (
        rows(members.find_events_with_value(events_df, "you").select("paths"))
        == [(("to",),)] * 4
    )
    assert export_events(events_df, f"{tmp_path}/out", f"{tmp_path}/bad") == 4
    assert_rows_equal(
        import_events(spark, f"{tmp_path}/out").select("event_data"), zip(texts)
    )
    records_df = parse_records(
        frame(
            spark,
            "topic_messages",
            [message(n, n, text) for n, text in enumerate(texts)],
        )
    )
    assert_rows_equal(
        records_df.select("status", "event_data"), [("ok", text) for text in texts]
    )


def test_ordinal_search_limit_is_derived_from_data(spark):
    valid_events = [
        stored("a", {}, ordinal=1000),
        stored("a", {}, ordinal=1500),
        stored("logged", {}, ordinal=9000),
    ]
    events_df = frame(
        spark, "stored_events", [*valid_events, ("f" * 64, *valid_events[0][1:])]
    )
    logged_df = create_local_dataframe(
        spark, [(signature("logged"), 9000)], "signature string, ordinal int"
    )
    isolated_event = stored("lone", {}, ordinal=1500)
    invalid_id_event = ("e" * 64, *valid_events[2][1:])
    result_df = find_ids_without_ordinal(
        events_df.union(
            frame(spark, "stored_events", [isolated_event, invalid_id_event])
        ),
        logged_df,
    )
    expected = [
        ("f" * 64, 2501, "unproven"),
        (isolated_event[0], 1001, "unproven"),
        (invalid_id_event[0], 10_001, "disproved"),
    ]
    assert_rows_equal(
        result_df.select("event_id", "ordinals_tried", "verdict"), expected
    )


def test_adopt_accepts_binary_and_string_columns_and_is_idempotent(spark, store):
    catalog = (
        make_tick_catalog().register(BETA, "Tick", []).register(BETA, "Own_Name", [])
    )
    cases = [
        (stored("a", "not JSON", "default_Own_Name", program=BETA), "by_name", [BETA]),
        (stored("one", {}, program=BETA), "by_listing", [ALPHA, BETA]),
        (
            stored("one", {}, slot=0, ordinal=1, program=None),
            "ambiguous",
            [ALPHA, BETA],
        ),
        (stored("two", {}, program=None), "ambiguous", [ALPHA, BETA]),
        (stored("a", {}, "other_Tick", program=None), "unknown", []),
    ]
    records = [
        (bytes.fromhex(row[0]), *row[1:3], *row[4:6], "2025-03-10T13:00:00+01:00")
        for row, _, _ in cases
    ]
    schema = "id binary, slot int, signature string, event_name string, data string, timestamp string"
    listings = [
        make_listing(BETA, "one"),
        make_listing(BETA, "one"),
        make_listing(ALPHA, "two"),
        make_listing(BETA, "two"),
    ]
    args = (
        create_local_dataframe(spark, records, schema),
        catalog,
        frame(spark, "signature_listings", listings),
    )
    assert [adopt(store, *args) for _ in range(2)] == [5, 0]
    assert_rows_equal(
        build_adoption_report(store.read(), catalog),
        [(*row, *attribution) for row, *attribution in cases],
    )


def test_valid_frames_are_indexed_and_rejected_frames_are_quarantined(
    spark, store, tmp_path
):
    def make_frame_text(slot="7", err=None, logs=(tick(1),)):
        value = json.dumps({"signature": "s", "err": err, "logs": logs})
        return f'{{"method":"logsNotification","params":{{"result":{{"context":{{"slot":{slot}}},"value":{value}}}}}}}'

    rejected = [
        (make_frame_text() * 2, "malformed"),
        (None, "malformed"),
        ('{"error":0}', "rpc_error"),
        ("{}", "not_notification"),
    ]
    rejected += [
        (make_frame_text(slot), "no_slot") for slot in ("-0", "7.0", '"7"', str(2**63))
    ] + [(make_frame_text(logs=[1]), "no_logs")]
    texts = [
        make_frame_text(),
        make_frame_text(err={"b": 1, "a": None}),
        *(text for text, _ in rejected),
    ]
    landing = FrameLanding.at(spark, f"{tmp_path}/feed", f"{tmp_path}/bad")
    for batch_id in range(2):
        landing.land_batch(
            frame(
                spark, "log_frames", [(n, NOON, text) for n, text in enumerate(texts)]
            ),
            batch_id,
        )
    notifications_df = landing.notifications.read().select(
        "notification_id", "slot", "err"
    )
    assert_rows_equal(notifications_df, [(0, 7, None), (1, 7, '{"a":null,"b":1}')])
    assert_rows_equal(
        landing.quarantine.read().select("frame_text", "status"), rejected
    )
    indexer = LiveIndexer(make_tick_catalog(), store)
    indexer.follow(
        spark, landing.notifications.path, Schedule(f"{tmp_path}/progress")
    ).awaitTermination()
    assert rows(store.read().select("event_data")) == [('{"value":1}',)]


def test_upgrade_impact_compares_each_candidate_with_current_idl(spark, caplog):
    candidates = {
        "same.json": make_idl(ALPHA, Tick=fields(value="i32")),
        "unsigned.json": make_idl(ALPHA, Tick=fields(value="u32")),
        "wider.json": make_idl(ALPHA, Tick=fields(value="i64"), Tock=[]),
        "cut.json": "{",
        "nowhere.json": make_idl("0", Tick=[]),
    }
    payloads_df = payloads(
        frame(
            spark,
            "chain_transactions",
            [make_transaction(1, "a", [tick(1), tick(-1), make_data_line("Tock")])],
        )
    )
    impact_df = upgrade_impact(
        payloads_df,
        make_tick_catalog(),
        frame(spark, "idl_candidates", candidates.items()),
    )
    expected = [
        (
            "unsigned.json",
            1,
            "Tick",
            "decoded",
            "decoded",
            '{"value":-1}',
            '{"value":4294967295}',
        ),
        ("wider.json", 0, "Tick", "decoded", "fallback", '{"value":1}', None),
        ("wider.json", 1, "Tick", "decoded", "fallback", '{"value":-1}', None),
        ("wider.json", 2, "Tock", "unmatched", "decoded", None, "{}"),
    ]
    assert_rows_equal(impact_df.drop("signature", "program_id"), expected)
    assert "cut.json" in caplog.text and "program 0" in caplog.text


def test_reindex_leaves_no_duplicates_and_preserves_events_it_cannot_rebuild(
    spark, store
):
    preserved_events = [stored("a", {}, slot=0, ordinal=7), stored("no document", {})]
    store.load(
        frame(spark, "stored_events", [stored("a", '{"value":1}'), *preserved_events])
    )
    current_idls_df = frame(
        spark, "idl_files", [("z.json", make_idl(ALPHA, Tick=fields(value="i32")))]
    )
    candidate_idls_df = frame(
        spark,
        "idl_candidates",
        [("a.json", make_idl(ALPHA, Tick=fields(value="i32"), Tock=[]))],
    )
    backfill = Backfill(
        Catalog.load(merge_candidate_idls(current_idls_df, candidate_idls_df)),
        frame(
            spark,
            "signature_listings",
            [make_listing(ALPHA, "a"), make_listing(ALPHA, "no document")],
        ),
        frame(
            spark,
            "chain_transactions",
            [make_transaction(1, "a", [make_data_line("Tock"), tick(1)])],
        ),
    )
    for expected_changes in (["added", "added", "removed"], []):
        assert_rows_equal(
            reindex(store, backfill).select("change"), zip(expected_changes)
        )
    reindexed_events = [
        stored("a", {}, "default_Tock"),
        stored("a", '{"value":1}', ordinal=1),
    ]
    assert_rows_equal(
        store.read().drop("origin", "event_date"), reindexed_events + preserved_events
    )


def test_publish_unsent_sends_missing_events_once(spark, tmp_path):
    same_payload_events = [
        stored("a", {"n": 1, "m": None}, slot=slot, ordinal=n)
        for n, slot in enumerate([0, 0, 0, 9])
    ]
    events_df = frame(
        spark, "stored_events", [*same_payload_events, stored("bad", "[]")]
    )
    queue = QueueTable(spark, f"{tmp_path}/queue").create()
    queue.load(
        frame(spark, "topic_messages", [message(4, "a", '{"m": null, "n": 1}')] * 2)
    )
    assert [
        publish_unsent(queue, events_df, f"{tmp_path}/bad", at(hours=1))
        for _ in range(2)
    ] == [2, 0]
    offsets, values = zip(
        *sorted(rows(queue.read().select("record_offset", "record_value")))
    )
    assert offsets == (4, 5, 6)
    assert json.loads(values[1]) == json.loads(values[0]) | {
        "timestamp": "2025-03-10T13:00:00+00:00"
    }
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bad"), [(*stored("bad", "[]"), "not_an_object")]
    )


def test_error_cause_is_innermost_failed_call(spark):
    errors = [
        {"code": "26", "name": "Text"},
        {"code": 26},
        {"code": 26, "name": "First"},
        {"code": 26, "name": "Late"},
    ]
    idl_files_df = frame(
        spark,
        "idl_files",
        [("b.json", json.dumps({"address": "B", "events": [], "errors": errors}))],
    )
    prefix = "Program log: Instruction: "
    error_text = "custom program error: 0x1A"
    logs = [
        "Program X failed: early",
        "Program A invoke [1]",
        f"{prefix}Outer",
        "Program B invoke [2]",
        None,
    ]
    logs += [
        "Program C invoke [3]",
        f"{prefix}Other",
        "Program C success",
        f"{prefix}Inner",
        f"{prefix}Again",
    ]
    logs += [f"Program Z failed: {error_text}", "Program A failed: passed on"]
    transactions = [
        make_transaction(1, "a", logs, err="{}"),
        make_transaction(2, "b", None, err="{}"),
        make_transaction(3, "fine", logs),
    ]
    causes_df = find_error_causes(
        frame(spark, "chain_transactions", transactions),
        extract_error_names(idl_files_df),
    )
    assert_rows_equal(
        causes_df,
        [
            (signature("a"), 100, "B", "Inner", error_text, 26, "First"),
            (signature("b"), 100, *[None] * 5),
        ],
    )


def test_quarantines_preserve_raw_input(spark, tmp_path, monkeypatch):
    response_landing = ResponseLanding.at(
        spark, f"{tmp_path}/documents", f"{tmp_path}/responses"
    )
    response_landing.ingest(frame(spark, "rpc_responses", [(1, "<html> busy\n")]))
    assert rows(
        response_landing.quarantine.read().select("status", "response_text")
    ) == [("malformed", "<html> busy\n")]

    topic_landing = TopicLanding.at(spark, f"{tmp_path}/events", f"{tmp_path}/records")
    topic_landing.land_batch(
        frame(spark, "topic_messages", [invalid_message := message(0, "a", " []")]), 0
    )
    assert rows(topic_landing.quarantine.read().select("status", "record_value")) == [
        ("incomplete", invalid_message[-1])
    ]

    listings_df = frame(
        spark,
        "signature_listings",
        [make_listing(ALPHA, "a"), (ALPHA, "0OIl", *make_listing(ALPHA, "a")[2:])],
    )
    listings_df.write.parquet(f"{tmp_path}/signature_listings.parquet")
    monkeypatch.setattr(
        backfills, "scratch_folder", lambda *args: f"{tmp_path}/listings"
    )
    backfills.signature_validation(spark, str(tmp_path))
    assert rows(spark.read.parquet(f"{tmp_path}/listings").select("signature")) == [
        ("0OIl",)
    ]


@pytest.mark.parametrize(
    ("limit", "fitting"), [("MAX_PROGRAMS", 2), ("MAX_LAYOUT_CHARACTERS", 200)]
)
def test_catalog_enforces_size_limits_excluding_malformed_files(
    spark, monkeypatch, limit, fitting
):
    texts = [make_idl(ALPHA, Tick=[]), make_idl(BETA, Tick=[]), *["{"] * 9]
    idl_files_df = frame(
        spark, "idl_files", [(f"{n}.json", text) for n, text in enumerate(texts)]
    )
    monkeypatch.setattr(registry, limit, fitting)
    assert Catalog.load(idl_files_df).program_ids == [ALPHA, BETA]
    monkeypatch.setattr(registry, limit, fitting // 2)
    with pytest.raises(ValueError, match="at most"):
        Catalog.load(idl_files_df)


def test_restore_numbers_distinct_events_in_publish_order_and_quarantines_invalid_messages(
    spark, store, tmp_path
):
    def make_record(offset, label, data, minutes=0, **overrides):
        value = {
            "event_name": "default_Tick",
            "signature": signature(label),
            "program_id": ALPHA,
            "data": data,
        }
        return (
            "default_Tick",
            0,
            offset,
            at(minutes=minutes),
            None,
            json.dumps(value | overrides),
        )

    valid_records = [
        make_record(0, "lost", {"b": 2, "a": 1}, 5),
        make_record(1, "lost", {}),
        make_record(2, "lost", {"a": 1, "b": 2}, 9),
    ]
    invalid_records = [
        make_record(4, "x", [1]),
        make_record(5, "x", {}, signature="0"),
        (*make_record(6, "x", {})[:-1], "{"),
    ]
    messages_df = frame(
        spark,
        "topic_messages",
        [*valid_records, make_record(3, "here", {"other": 1}), *invalid_records] * 2,
    )
    store.load(frame(spark, "stored_events", [stored("here", {})]))
    assert [
        restore_from_queue(store, messages_df, f"{tmp_path}/bad") for _ in range(2)
    ] == [2, 0]
    restored_events = [
        stored("lost", {}, slot=0),
        stored("lost", '{"a":1,"b":2}', slot=0, time=at(minutes=5), ordinal=1),
    ]
    assert_rows_equal(
        store.read().drop("origin", "event_date"),
        [stored("here", {}), *restored_events],
    )
    reasons = ("incomplete", "invalid_signature", "malformed")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/bad"),
        [(*record, reason) for record, reason in zip(invalid_records, reasons)],
    )


def test_instruction_costs_propagate_through_unmetered_calls_and_include_unclosed_calls(
    spark,
):
    logs = [
        "Program A invoke [1]",
        "Program log: Instruction: Pay",
        "Program B invoke [2]",
        "Program C invoke [3]",
    ]
    logs += [
        "Program C consumed 30 of 99 compute units",
        "Program C success",
        "Program B success",
    ]
    logs += [
        "Program log: Instruction: Late",
        "Program A consumed 100 of 999 compute units",
    ]
    logs += ["Program C invoke [2]", "Program C consumed 80 of 99 compute units"]
    costs_df = compute_instruction_costs(
        frame(
            spark,
            "chain_transactions",
            [make_transaction(1, "a", logs), make_transaction(2, "a", logs)],
        )
    )
    expected = [
        ("A", "Pay", 1, 1, 100, -10, -10),
        ("B", "none", 1, 0, 0, 0, None),
        ("C", "none", 2, 2, 110, 110, 80),
    ]
    assert_rows_equal(costs_df, expected)
