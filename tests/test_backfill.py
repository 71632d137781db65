"""Backfill tests using small, hand-built chain datasets."""

import pytest

from slotmill.indexing.backfill import TOTAL, Backfill
from slotmill.operators import joins
from slotmill.sinks.documents import DocumentStore
from slotmill.sinks.store import EventStore
from slotmill.sources.schemas import EVENT_COLUMNS
from tests.comparing import assert_rows_equal, rows
from tests.samples import (
    ALPHA,
    BETA,
    NOON,
    make_data_line,
    make_transaction,
    frame,
    make_listing,
    signature,
    tick,
    make_tick_catalog,
)


@pytest.fixture
def backfill(spark):
    logs = [
        make_data_line("Unknown"),
        tick(1),
        make_data_line("Tock"),
        make_data_line("Tick", b"cut"),
    ]
    transactions = [
        make_transaction(slot, slot, logs, slot) for slot in (10, 20, 30)
    ] + [make_transaction(1, "bare", None)]
    listings = [
        make_listing(program, slot, slot)
        for program in (ALPHA, BETA)
        for slot in (10, 20, 30)
    ]
    listings += [
        (ALPHA, "not base58!", 40, None, None, None),
        make_listing(BETA, "bare", 5),
    ]

    def make_backfill(**options) -> Backfill:
        input_dfs = frame(spark, "signature_listings", listings * 2), frame(
            spark, "chain_transactions", transactions
        )
        return Backfill(
            make_tick_catalog().register(BETA, "Tock", []), *input_dfs, NOON, **options
        )

    return make_backfill


def test_ordinals_are_assigned_per_program_and_include_fallbacks(backfill):
    events_df = (
        backfill()
        .events()
        .filter("slot = 10")
        .select("program_id", "log_index", "ordinal")
    )
    assert_rows_equal(events_df, [(ALPHA, 1, 0), (ALPHA, 3, 1), (BETA, 2, 0)])


@pytest.mark.parametrize("large_from", [joins.LARGE_TABLE_BYTES, 0])
def test_invalid_signatures_count_toward_limit_and_shared_ones_are_deduplicated(
    backfill, monkeypatch, large_from
):
    monkeypatch.setattr(joins, "LARGE_TABLE_BYTES", large_from)
    job = backfill(limit=2, single_program=True)
    assert_rows_equal(
        job.matches().select("program_id", "slot").distinct(), [(ALPHA, 30), (BETA, 20)]
    )
    assert_rows_equal(
        job.summary(),
        [
            (ALPHA, 2, 1, 0, 1, 1, 2),
            (BETA, 2, 0, 1, 1, 1, 1),
            (TOTAL, 4, 1, 1, 2, 2, 3),
        ],
    )
    with pytest.raises(ValueError):
        backfill(limit=0)


def test_resuming_between_stages_does_not_drop_or_duplicate_events(
    spark, backfill, tmp_path
):
    job = backfill()
    store = EventStore(spark, str(tmp_path)).create()
    assert [job.run(store, job.stages(2)[0]), job.run(store), job.run(store)] == [
        6,
        3,
        0,
    ]
    assert_rows_equal(
        store.read().select(*EVENT_COLUMNS), rows(job.events().select(*EVENT_COLUMNS))
    )


def test_rejected_signatures_include_reason(backfill):
    rejects_df = backfill().rejects().select("signature", "reason")
    assert_rows_equal(
        rejects_df, [("not base58!", "bad_alphabet"), (signature("bare"), "no_logs")]
    )


def test_store_with_unique_signatures_keeps_one_event_per_transaction(
    spark, backfill, tmp_path
):
    store = DocumentStore(spark, str(tmp_path)).create()
    assert [backfill().run(store) for _ in range(2)] == [3, 0]
    assert rows(store.read().select("event_data").distinct()) == [('{"value":1}',)]
