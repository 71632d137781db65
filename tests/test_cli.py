"""End-to-end CLI tests, from ingesting raw RPC responses to running SQL queries."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotmill.cli import main
from slotmill.sinks.store import EventStore
from tests.comparing import assert_rows_equal
from tests.samples import (
    ALPHA,
    NOON,
    at,
    fields,
    frame,
    make_idl,
    signature,
    stored,
    tick,
)


def write_lines(path, *records) -> str:
    path.write_text("".join(json.dumps(record) + "\n" for record in records))
    return str(path)


def run(command, *args, **options):
    main(
        [
            command,
            *args,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_store_lifecycle_end_to_end(spark, tmp_path, capsys):
    # The RPC responses and notifications are synthetic test data.
    (tmp_path / "idls").mkdir()
    (tmp_path / "idls" / "alpha.json").write_text(
        make_idl(ALPHA, Tick=fields(value="i32"))
    )
    result = {
        "slot": 7,
        "meta": {"logMessages": [tick(-1)]},
        "transaction": {"signatures": [signature("old")]},
    }
    responses = write_lines(
        tmp_path / "responses.json",
        {"response_id": 1, "response_text": json.dumps({"result": result})},
    )
    valid_listings = (
        {"program_id": ALPHA, "signature": signature(label), "slot": 8}
        for label in ("old", "new")
    )
    listings = write_lines(
        tmp_path / "listings.json",
        *valid_listings,
        {"program_id": ALPHA, "signature": "0", "slot": 1},
    )
    notification = {
        "notification_id": 1,
        "received_at": NOON.isoformat(),
        "signature": signature("new"),
        "logs": [tick(2)],
    }
    store = tmp_path / "store"
    documents = tmp_path / "documents"
    indexer_options = {
        "store": store,
        "idl_folder": tmp_path / "idls",
        "prefixes": f"{ALPHA}:alpha",
    }

    run("init", store=store)
    run(
        "ingest",
        responses=responses,
        documents=documents,
        quarantine=tmp_path / "bad-responses",
    )
    backfill_options = {
        "listings": listings,
        "documents": documents,
        "quarantine": tmp_path / "rejects",
    }
    run(
        "backfill",
        "--refuse-negatives",
        "--summary",
        stages=2,
        **backfill_options,
        **indexer_options,
    )
    assert "transactions_with_events" in capsys.readouterr().out
    feed = write_lines(tmp_path / "feed.json", notification)
    run(
        "live",
        source=feed,
        progress=tmp_path / "progress",
        topics=tmp_path / "topics",
        **indexer_options,
    )
    run("redecode", store=store, idl_folder=tmp_path / "idls")
    run("repair-slots", store=store, listings=listings)
    run("rename-prefix", store=store, old="alpha", new="first")
    run("remove-doubles", store=store)
    run("compact", store=store)
    run(
        "export",
        store=store,
        documents=tmp_path / "export",
        quarantine=tmp_path / "bad-events",
    )
    run("import", store=tmp_path / "copy", documents=tmp_path / "export")
    run("deliver", store=tmp_path / "copy", url=f"sqlite:{tmp_path}/events.db")
    run(
        "sql",
        "SELECT slot, event_name, event_data FROM events",
        store=tmp_path / "copy",
        output=tmp_path / "result",
    )

    expected = [(7, "first_Tick", '{"value":-1}'), (8, "first_Tick", '{"value":2}')]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/result"), expected)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rejects").select("reason"), [("bad_alphabet",)]
    )
    assert (tmp_path / "topics" / "topic=alpha_Tick").is_dir()


def test_legacy_store_is_migrated_reindexed_and_published(spark, tmp_path, capsys):
    # The legacy store, the transaction and the frame are synthetic test data.
    for folder, field_type in (("idls", "u32"), ("new-idls", "i32")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "alpha.json").write_text(
            make_idl(ALPHA, Tick=fields(value=field_type))
        )
    event_id, slot, tx_signature, _, name, data, time = stored(
        "a", {"value": 2**32 - 1}
    )
    legacy_row = {
        "id": event_id,
        "slot": slot,
        "signature": tx_signature,
        "event_name": name,
        "data": data,
        "timestamp": time,
    }
    pq.write_table(pa.Table.from_pylist([legacy_row]), tmp_path / "old.parquet")
    tx = {
        "slot": slot,
        "tx_encoding": "json",
        "signatures": [tx_signature],
        "meta": {"log_messages": [tick(-1)]},
    }
    documents = write_lines(tmp_path / "documents.json", tx)
    listings = write_lines(
        tmp_path / "listings.json",
        {"program_id": ALPHA, "signature": tx_signature, "slot": slot},
    )
    store = tmp_path / "store"
    quarantine_dir = tmp_path / "bad"

    run(
        "adopt",
        store=store,
        idl_folder=tmp_path / "idls",
        listings=listings,
        source=tmp_path / "old.parquet",
    )
    run(
        "upgrade-impact",
        idl_folder=tmp_path / "idls",
        candidates=tmp_path / "new-idls",
        documents=documents,
    )
    run(
        "reindex",
        store=store,
        idl_folder=tmp_path / "new-idls",
        listings=listings,
        documents=documents,
    )
    run(
        "publish-unsent",
        store=store,
        queue=tmp_path / "queue",
        quarantine=quarantine_dir / "events",
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in (
            "Adopted 1 events",
            '{"value":-1}',
            "updated",
            "Published 1 events",
        )
    )

    frames = write_lines(tmp_path / "frames.json", {"frame_id": 1, "frame_text": "{"})
    run(
        "ingest-frames",
        source=frames,
        notifications=tmp_path / "feed",
        quarantine=quarantine_dir / "frames",
        progress=quarantine_dir / "at",
    )
    assert_rows_equal(
        spark.read.parquet(f"{quarantine_dir}/frames").select("status"),
        [("malformed",)],
    )


def test_find_and_expire_events(spark, tmp_path, capsys):
    store = tmp_path / "store"
    old_event = stored("old", {"n": [1]}, slot=5)
    new_event = stored("new", {"n": [2]}, time=at(days=1))
    run("init", store=store, table="store_from_the_command_line")
    EventStore(spark, str(store)).load(
        frame(spark, "stored_events", [old_event, new_event])
    )
    for filter_args in (
        ["--signatures", signature("new")],
        ["--slots", "6", "100"],
        ["--times", "2025-03-11", "2025-03-12"],
        ["--containing", '{"n": [2]}'],
        ["--show", "1"],
    ):
        run("find", *filter_args, store=store)
        stdout = capsys.readouterr().out
        assert new_event[0] in stdout and old_event[0] not in stdout
    run("expire", store=store, before="2025-03-11")
    assert capsys.readouterr().out == f"{store}/event_date=2025-03-10/revision=base\n"
    assert_rows_equal(
        spark.table("store_from_the_command_line").select("event_id"), [new_event[:1]]
    )
