"""Tests for event store lookups: result correctness and the amount of data scanned."""

import json
import random
from decimal import Decimal
from urllib.parse import urlsplit

import duckdb
import pyarrow.parquet as pq
import pytest

from slotmill.analytics import lookups, payloads, tokens
from slotmill.sinks.store import EventStore
from slotmill.sources.frames import parse_frames
from slotmill.sources.responses import parse_responses
from tests import brute_force
from tests.comparing import assert_rows_equal, get_final_plan, rows, sum_scan_metric
from tests.samples import NOON, at, frame, stored

DAYS, PER_DAY = 20, 1000


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Build a store with increasing slots and one event per second from noon each day.

    The first event of the fourth day is a live row (slot 0).
    """
    events_df = spark.range(DAYS * PER_DAY).selectExpr(
        "sha2(string(id), 256) AS event_id",
        f"if(id = {3 * PER_DAY}, 0, id + 1) AS slot",
        "md5(string(id)) AS signature",
        "'program' AS program_id",
        "concat('name', id % 7) AS event_name",
        "to_json(named_struct('from', string(id % 100), 'memo', md5(string(-id)))) AS event_data",
        f"timestamp_seconds({int(NOON.timestamp())} + id DIV {PER_DAY} * 86400 + id % {PER_DAY}) AS event_time",
    )
    event_store = EventStore(spark, str(tmp_path_factory.mktemp("store"))).create()
    for parity in range(2):
        event_store.load(events_df.filter(f"slot % 2 = {parity}"))
    return event_store


def get_scanned_days(events_df) -> set[int]:
    return {
        int(path.split("event_date=2025-03-")[1][:2]) for path in events_df.inputFiles()
    }


def make_store_with_payloads(spark, tmp_path, texts):
    """Create a store with one event per payload string, using the string's index as the slot."""
    event_store = EventStore(spark, str(tmp_path)).create()
    event_store.load(
        frame(
            spark,
            "stored_events",
            [stored(n, text, slot=n) for n, text in enumerate(texts)],
        )
    )
    return event_store


@pytest.mark.parametrize(
    ("signature", "events"), [("c4ca4238a0b923820dcc509a6f75849b", 1), ("8" * 32, 0)]
)
def test_bloom_filters_skip_nearly_all_row_groups(store, signature, events):
    result_df = store.by_signatures([signature])
    assert (
        len(result_df.collect())
        == events
        == lookups.has_signature(store.read(), signature)
    )
    assert sum_scan_metric(result_df, "numOutputRows") <= DAYS * PER_DAY / 20
    column_chunks_sql = f"parquet_metadata('{store.path}/event_date=*/*/*.parquet') WHERE path_in_schema = 'signature'"
    assert duckdb.connect().sql(
        f"SELECT bool_and(bloom_filter_length > 0) FROM {column_chunks_sql}"
    ).fetchall() == [(True,)]


def test_by_signatures_accepts_any_number_of_signatures(store):
    assert store.by_signatures([]).count() == 0
    for count in (30, 3000):
        assert (
            store.by_signatures(
                store.read().filter(f"slot BETWEEN 1 AND {count}")
            ).count()
            == count
        )


def test_range_and_most_recent_queries_prune_date_partitions(store):
    for events_df, expected_count, expected_days in (
        (store.by_slot_range(5 * PER_DAY, 5 * PER_DAY + 1), 2, {14, 15}),
        (store.by_slot_range(0, 0), 1, {13}),
        (store.by_slot_range(0, 2), 3, {10, 13}),
        (store.by_slot_range(10**9, 10**10), 0, set()),
        (store.by_time_range(at(hours=1), at(days=2)), PER_DAY, {11}),
        (store.most_recent(PER_DAY + 1), PER_DAY + 1, {28, 29}),
    ):
        assert (
            events_df.count() == expected_count
            and get_scanned_days(events_df) == expected_days
        )
    assert rows(store.most_recent(PER_DAY + 1)) == rows(
        lookups.most_recent(store.read(), PER_DAY + 1)
    )


def test_field_filter_reads_shredded_field_without_parsing_json(store):
    result_df = payloads.where_field_equals(
        store.read(parsed=True), "from", "7"
    ).select("slot")
    plan = get_final_plan(result_df)
    assert result_df.count() == DAYS * PER_DAY / 100
    assert "data:struct<0:variant>" in plan
    assert all(term not in plan for term in ("parseJson", "event_data", "Python"))
    columns = [
        column.path
        for column in pq.read_metadata(urlsplit(result_df.inputFiles()[0]).path).schema
    ]
    assert "data.typed_value.from.typed_value" in columns


def test_reports_match_for_parsed_and_raw_payloads(spark, tmp_path):
    amounts = ["7", 7, "x", None, {"deep": "7"}, str(2**64 - 1)] * 3
    events = [
        stored(n, {"from": "a", "to": "b", "amount": amount}, "x_Transfer")
        for n, amount in enumerate(amounts)
    ]
    (event_store := EventStore(spark, str(tmp_path))).load(
        frame(spark, "stored_events", events)
    )
    for parsed in (False, True):
        transfers_df = tokens.transfers(event_store.read(parsed)).select(
            "sender", "receiver", "amount"
        )
        assert_rows_equal(transfers_df, [("a", "b", 7), ("a", "b", 2**64 - 1)] * 3)
        assert ("event_data" in get_final_plan(transfers_df)) != parsed


def test_integers_and_decimals_remain_distinct_in_shared_column(spark, tmp_path):
    # Spark infers a column's type from a file's first rows: here, integer for one field and decimal for the other.
    numbers = [(7, 7), (7, 7.5)] * 2500 + [(8.0, 8)]
    texts = [f'{{"":1,"whole":{whole},"mixed":{mixed}}}' for whole, mixed in numbers]
    events_df = make_store_with_payloads(spark, tmp_path, texts).read(parsed=True)
    for field in ("whole", "mixed"):
        events_df = payloads.with_field_text(events_df, field, field)
    assert_rows_equal(
        events_df.groupBy("whole", "mixed").count(),
        [("7", "7", 2500), ("7", None, 2500), (None, "8", 1)],
    )


def test_json_containment_matches_brute_force(spark, tmp_path):
    def generate_json(depth: int) -> str:
        node_type = rng.choice("{[.." if 0 < depth < 3 else "{..."[depth])
        if node_type == "{":
            return f"{{{','.join(f'{json.dumps(key)}: {generate_json(depth + 1)}' for key in rng.choices(keys, k=2))}}}"
        if node_type == "[":
            return f"[{','.join(generate_json(depth + 1) for _ in range(rng.randrange(3)))}]"
        return rng.choice(leaves)

    rng = random.Random(1)
    keys = ["a", "A", "x.`y'\"?"]
    leaves = [
        "30",
        "30.0",
        "3e1",
        f"30.{'0' * 50}1",
        '"30"',
        r'"30"',
        "true",
        '"true"',
        "1",
        "null",
        "{}",
        '"?"',
    ]
    nested_template = '{"a":' * 1500 + "%s" + "}" * 1500
    texts = [generate_json(0) for _ in range(600)] + [
        "[]",
        "30",
        "{",
        r'{"a":"\ud800"}',
    ]
    patterns = [
        "{}",
        '{"a":[]}',
        *(f'{{"a":{leaf}}}' for leaf in leaves),
        '{"A":[[30],1]}',
        *texts[:5],
    ]
    events_df = make_store_with_payloads(
        spark, tmp_path, [*texts, nested_template % 1, nested_template % 2]
    ).read(parsed=True)
    values = [
        brute_force.loads(text) and json.loads(text, parse_float=Decimal)
        for text in texts
    ]
    for pattern in patterns:
        parsed_pattern = json.loads(pattern, parse_float=Decimal)
        result_df = payloads.where_contains(
            events_df.filter(f"slot < {len(texts)}"), pattern
        ).select("slot")
        assert_rows_equal(
            result_df,
            [
                (n,)
                for n, value in enumerate(values)
                if brute_force.contains(value, parsed_pattern)
            ],
        )
    assert rows(
        payloads.where_contains(events_df.drop("data"), nested_template % 2).select(
            "slot"
        )
    ) == [(len(texts) + 1,)]
    with pytest.raises(ValueError):
        payloads.where_contains(events_df, "[1]")


def test_stored_fields_are_readable_regardless_of_depth_or_length(spark, tmp_path):
    extra_fields = [
        '"z":' + "[" * 1100 + "]" * 1100,
        '"z":' + "7" * 5000,
        f'"{"k" * 60_000}":"long key"',
        '"amount":"2"',
    ]
    events_df = make_store_with_payloads(
        spark,
        tmp_path,
        [f'{{"amount":"1",{field}}}' for field in extra_fields] + ["{}x"],
    ).read(parsed=True)
    result_df = events_df.selectExpr(
        "data:amount::int", f"data:{'k' * 60_000}::string", "data IS NULL"
    )
    assert_rows_equal(
        result_df,
        [(1, None, False)] * 2
        + [(1, "long key", False), (2, None, False), (None, None, True)],
    )
    assert (
        rows(events_df.filter("slot = 0").selectExpr("to_json(data)"))[0][0].count("[")
        == 1100
    )


def test_strings_exceeding_spark_parser_limit_are_not_truncated(spark):
    def make_long_string_df(document: dict, *columns: str):
        text_sql = (
            f"replace('{json.dumps(document)}', '@', repeat('9', {length} + int(id)))"
        )
        return spark.range(1, numPartitions=1).selectExpr("id", text_sql).toDF(*columns)

    length = 20_000_001
    result = {"context": {"slot": 1}, "value": {"signature": "s", "logs": ["@"]}}
    frames_df = make_long_string_df(
        {"method": "logsNotification", "params": {"result": result}},
        "frame_id",
        "frame_text",
    )
    assert rows(parse_frames(frames_df).selectExpr("status", "length(logs[0])")) == [
        ("ok", length)
    ]
    result = {"meta": {"logMessages": ["@"]}, "transaction": {"signatures": ["s"]}}
    responses_df = make_long_string_df(
        {"result": result}, "response_id", "response_text"
    )
    assert rows(
        parse_responses(responses_df).selectExpr(
            "status", "length(meta.log_messages[0])"
        )
    ) == [("ok", length)]
    events_df = payloads.with_field_text(
        make_long_string_df({"amount": "@"}, "slot", "event_data"), "amount", "text"
    )
    assert rows(events_df.selectExpr("length(text)")) == [(length,)]
