"""Tests approximate queries and trained models against exact counts or held-out rows."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean, median

import numpy as np
import pytest

from slotmill.analytics.summaries import write_signature_filter
from slotmill.analytics.tokens import transfers
from slotmill.catalog.registry import Catalog
from slotmill.decoding.events import decode, match_definitions
from slotmill.models.chain_clock import ChainClock
from slotmill.models.layout_inference import infer_layouts
from slotmill.models.segments import segment_wallets
from slotmill.operators.evaluation import create_local_dataframe
from slotmill.plans import estimates
from slotmill.plans.logs import KEEPER_PING, KEEPER_PROGRAM
from slotmill.session import overridden
from slotmill.sources.tables import Dataset
from tests.brute_force import Chain, group_by, event_discriminator
from tests.comparing import rows
from tests.samples import ALPHA, at, length_prefixed, frame, number, stored

ALTERNATE_SHUFFLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def large_chain(data_root):
    return Chain(str(data_root / "sf0.1"))


def test_sketches_estimate_distinct_transactions_at_every_grain(spark, chain):
    signatures_by_group = {}
    for row in chain.stored:
        for program in (row["program_id"], "all"):
            for period in (str(row["event_time"].date()), "all"):
                signatures_by_group.setdefault((program, period), []).append(
                    row["signature"]
                )
    actual = rows(estimates.approx_daily_transactions(spark, chain.folder))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(signatures)) for key, signatures in signatures_by_group.items()
    )
    assert all(
        row[3] == pytest.approx(len(set(signatures_by_group[row[:2]])), rel=0.04, abs=1)
        for row in actual
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, chain):
    amounts = {
        program: sorted(float(t[2]) for t in group)
        for program, group in group_by(chain.transfers, lambda t: t[4])
    }
    actual = rows(estimates.approx_amount_quantiles(spark, chain.folder))
    assert len(actual) == 5 * len(amounts)
    for program, percentile, count, estimate in actual:
        min_rank = math.floor((percentile - 0.5) * count / 100)
        max_rank = math.ceil((percentile + 0.5) * count / 100)
        assert count == len(amounts[program])
        assert (
            amounts[program][max(min_rank, 1) - 1]
            <= estimate
            <= amounts[program][min(max_rank, count) - 1]
        )


def test_heavy_hitter_payers_match_exact_counts(spark, chain):
    tx_counts = Counter(
        tx["fee_payer"]
        for tx in chain.transactions.values()
        if tx["fee_payer"] is not None
    )
    expected = [
        (payer, count, tx_counts.total())
        for payer, count in tx_counts.items()
        if 100 * count >= tx_counts.total()
    ]
    assert sorted(rows(estimates.approx_heavy_payers(spark, chain.folder))) == sorted(
        expected
    )


def test_signature_filter_has_no_false_negatives(spark, chain):
    might_contain = dict(rows(estimates.approx_signature_filter(spark, chain.folder)))
    stored_signatures = {row["signature"] for row in chain.stored}
    assert set(might_contain) == {
        row["signature"] for row in chain.table("signature_listings")
    }
    assert all(
        might_contain[signature] for signature in stored_signatures & set(might_contain)
    )
    assert (
        sum(
            might_contain[signature]
            for signature in set(might_contain) - stored_signatures
        )
        <= 0.01 * len(might_contain) + 2
    )


def test_signature_filter_uses_under_three_bytes_per_signature(spark, tmp_path):
    write_signature_filter(
        spark.range(400_000).selectExpr("sha2(string(id), 256) AS signature"),
        f"{tmp_path}/filter",
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").iterdir())
        < 3 * 400_000
    )


def test_estimated_slots_are_accurate_and_monotonic(spark, chain):
    actual = {
        row[0]: row[1:] for row in rows(estimates.slot_estimate(spark, chain.folder))
    }
    true_slots = {
        row["signature"]: row["slot"]
        for row in sorted(chain.stored, key=lambda row: row["slot"])
        if row["slot"]
    }
    live_events = [row for row in chain.stored if row["slot"] == 0]
    errors = [
        abs(actual[row["event_id"]][1] - true_slots[row["signature"]])
        for row in live_events
        if row["signature"] in true_slots
    ]
    estimated_slots = [slot for _, slot in sorted(actual.values())]
    training_slots = [row["slot"] for row in chain.stored if row["slot"]]
    assert set(actual) == {
        row["event_id"] for row in live_events
    } and estimated_slots == sorted(estimated_slots)
    assert all(
        min(training_slots) <= slot <= max(training_slots)
        for slot in estimated_slots[:1] + estimated_slots[-1:]
    )
    assert median(errors or [0]) <= 50


def test_chain_clock_ignores_timestamp_outliers(spark):
    time_offsets = {200: 20_000, 500: -100_000, 501: 20_000}
    events = [
        stored(
            n, {}, slot=10_000 * n, time=at(seconds=4000 * n + time_offsets.get(n, 0))
        )
        for n in range(1, 1000)
    ]
    timestamps_df = create_local_dataframe(
        spark,
        [(at(seconds=s),) for s in (-5, 802_000, 1_902_000, 9**9)],
        "event_time timestamp",
    )
    clock = ChainClock.fit(frame(spark, "stored_events", events))
    actual = [slot for _, slot in sorted(rows(clock.with_estimates(timestamps_df)))]
    assert actual == pytest.approx([10_000, 2_005_000, 4_755_000, 9_990_000], abs=1)


def test_chain_clock_preserves_resolution_over_multiple_years(spark):
    oscillating_time_expr = (
        "timestamp_micros(slot * 400000 + bigint(2e8 * sin(id / 9))) AS event_time"
    )
    events_df = spark.range(1, 40_001).selectExpr(
        "id * 4096 AS slot", oscillating_time_expr
    )
    clock = ChainClock.fit(events_df)
    assert clock.pieces.count() == 40_000
    assert (
        clock.with_estimates(events_df)
        .selectExpr("median(abs(estimated_slot - slot))")
        .first()[0]
        <= 1
    )


def area_under_curve(labeled_scores) -> float:
    success_scores = sorted(score for failed, score in labeled_scores if not failed)
    return mean(
        (bisect_left(success_scores, s) + bisect_right(success_scores, s)) / 2
        for failed, s in labeled_scores
        if failed
    ) / len(success_scores)


def test_every_holdout_transaction_has_failure_score(spark, chain):
    predictions = rows(estimates.failure_prediction(spark, chain.folder))
    holdout_labels = [
        (s, tx["err"] is not None)
        for s, tx in chain.transactions.items()
        if tx["slot"] >= estimates.FIRST_SCORED_SLOT
    ]
    assert sorted(row[:2] for row in predictions) == sorted(holdout_labels) and all(
        0 < row[2] < 1 for row in predictions
    )


def test_failure_scores_beat_per_payer_baseline_and_are_deterministic(
    spark, large_chain
):
    predictions = sorted(rows(estimates.failure_prediction(spark, large_chain.folder)))
    training_txs = [
        tx
        for tx in large_chain.transactions.values()
        if tx["slot"] < estimates.FIRST_SCORED_SLOT
    ]
    failure_rates = {
        payer: mean(tx["err"] is not None for tx in payer_txs)
        for payer, payer_txs in group_by(training_txs, lambda tx: tx["fee_payer"])
    }
    failure_rates[None] = mean(tx["err"] is not None for tx in training_txs)
    baseline = [
        (
            failed,
            failure_rates.get(
                large_chain.transactions[s]["fee_payer"], failure_rates[None]
            ),
        )
        for s, failed, _ in predictions
    ]
    assert (
        area_under_curve([row[1:] for row in predictions])
        >= area_under_curve(baseline) + 0.08
    )
    with overridden(spark, ALTERNATE_SHUFFLE_SETTINGS):
        assert (
            sorted(rows(estimates.failure_prediction(spark, large_chain.folder)))
            == predictions
        )


def assert_compact_segments(wallet_rows) -> None:
    points = np.log1p([row[1:4] for row in wallet_rows])
    segments = np.array([row[4] for row in wallet_rows])
    assert set(segments) == set(range(5))
    distances = (
        (points[:, None] - [points[segments == n].mean(axis=0) for n in range(5)]) ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (
        distances[np.arange(len(points)), segments].sum()
        <= 0.35 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_wallet_features_are_exact_and_segments_are_compact(spark, chain):
    actual = rows(estimates.wallet_segments(spark, chain.folder))
    legs = [(t[0], t[1], True) for t in chain.transfers] + [
        (t[1], t[0], False) for t in chain.transfers
    ]
    assert sorted(row[:4] for row in actual) == sorted(
        (
            wallet,
            sum(leg[2] for leg in group),
            sum(not leg[2] for leg in group),
            len({leg[1] for leg in group} - {wallet}),
        )
        for wallet, group in group_by(legs, lambda leg: leg[0])
    )
    if actual:
        assert_compact_segments(actual)


def test_segments_do_not_depend_on_partitioning(spark, large_chain):
    transfers_df = transfers(Dataset(spark, large_chain.folder).read("stored_events"))
    baseline = sorted(rows(segment_wallets(transfers_df)))
    assert_compact_segments(baseline)
    with overridden(spark, ALTERNATE_SHUFFLE_SETTINGS):
        assert sorted(rows(segment_wallets(transfers_df.repartition(3)))) == baseline


def test_inferred_layouts_match_ground_truth_and_decode_payloads(spark):
    rng = random.Random(8)
    generators = {
        "pubkey": lambda: rng.randbytes(32),
        "u64": lambda: number(rng.getrandbits(20), 8),
        "i64": lambda: number(rng.getrandbits(20) - 2**19, 8),
        "u32": lambda: number(rng.getrandbits(12), 4),
        "u16": lambda: number(rng.getrandbits(9), 2),
        "bool": lambda: number(rng.getrandbits(1), 1),
        "string": lambda: length_prefixed("é word".encode() * rng.randrange(4)),
        "option<string>": lambda: rng.choice([b"\0", b"\1" + generators["string"]()]),
        "option<pubkey>": lambda: rng.choice([b"\0", b"\1" + generators["pubkey"]()]),
        "option<u64>": lambda: rng.choice([b"\0", b"\1" + generators["u64"]()]),
        "vec<u32>": lambda: number(count := rng.randrange(4), 4)
        + generators["u32"]() * count,
    }
    layouts = {
        "00" * 8: ("pubkey", "u64", "bool", "option<string>"),
        "01" * 8: ("string", "i64", "option<pubkey>", "u32", "option<u64>"),
        "02" * 8: ("u64", "pubkey", "pubkey", "u16"),
        "03" * 8: ("pubkey", "vec<u32>"),
    }
    records = [
        (ALPHA, discriminator, b"".join(generators[t]() for t in types))
        for discriminator, types in layouts.items()
        for _ in range(200)
    ]
    records += [(ALPHA, "00" * 8, b"cut"), (ALPHA, "ff" * 8, b"seen only once")]
    payloads_df = create_local_dataframe(
        spark, records, "emitter string, discriminator string, body binary"
    )
    inferred_layouts = rows(infer_layouts(payloads_df))
    assert {row[1]: row[2] for row in inferred_layouts} == layouts
    catalog = Catalog()
    for emitter, discriminator, types, _, _ in inferred_layouts:
        catalog = catalog.register(
            emitter,
            discriminator,
            list(zip("abcde", types)),
            discriminator=discriminator,
        )
    decoded_df = decode(match_definitions(payloads_df, catalog), catalog).filter(
        "decoded IS NOT NULL"
    )
    assert decoded_df.count() == sum(row[4] for row in inferred_layouts) == 800


def test_layout_inference_has_no_field_count_limit(spark):
    rng = random.Random(9)

    def make_wide_body():
        return b"".join(
            number(rng.getrandbits(20), 8) for _ in range(34)
        ) + length_prefixed(b"note" * rng.randint(1, 9))

    records = [(ALPHA, "wide", make_wide_body()) for _ in range(200)] + [
        (ALPHA, "keys", rng.randbytes(4800)) for _ in range(20)
    ]
    records += [(ALPHA, "same", length_prefixed(b"again"))] * 9
    payloads_df = create_local_dataframe(
        spark, records, "emitter string, discriminator string, body binary"
    )
    assert sorted(rows(infer_layouts(payloads_df))) == [
        (ALPHA, "keys", ("pubkey",) * 150, 20, 20),
        (ALPHA, "same", ("string",), 9, 9),
        (ALPHA, "wide", ("u64",) * 34 + ("string",), 200, 200),
    ]


def test_infers_layout_of_logged_event_without_idl(spark, chain):
    inferred_layouts = {
        row[:2]: row[2]
        for row in rows(estimates.unknown_layout_inference(spark, chain.folder))
    }
    expected = (
        tuple(field_type for _, field_type in KEEPER_PING)
        if chain.transactions
        else None
    )
    assert (
        inferred_layouts.get((KEEPER_PROGRAM, event_discriminator("KeeperPing")))
        == expected
    )
