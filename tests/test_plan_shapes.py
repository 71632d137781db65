"""Test the physical plan properties that performance at scale depends on."""

import pytest

from slotmill.indexing.numbering import match_live_events
from slotmill.plans import activity, logs, reads
from slotmill.plans.shared import build_backfill
from slotmill.session import overridden
from slotmill.sources.tables import Dataset
from tests.comparing import get_final_plan


@pytest.fixture
def data(spark, data_root):
    large_input_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with overridden(spark, large_input_settings):
        yield Dataset(spark, str(data_root / "sf0.001"))


def test_filters_are_pushed_down_to_scan(data):
    assert "GreaterThanOrEqual(slot,411000000)" in get_final_plan(
        reads.events_by_slot_range(data.spark, data.folder)
    )
    assert "StringEndsWith(event_name,_Transfer)" in get_final_plan(
        activity.top_senders(data.spark, data.folder)
    )


def test_json_is_parsed_once_with_python_only_as_fallback(data):
    plan = get_final_plan(activity.daily_transfer_volume(data.spark, data.folder))
    (python_node,) = [line for line in plan.splitlines() if "EvalPython" in line]
    assert (
        plan.count("parseJson") == 1
        and "signature" not in plan
        and "null else event_data" in python_node
    )


def test_backfill_shuffles_each_input_once_and_decodes_once(data):
    plan = get_final_plan(build_backfill(data, data.catalog()).events())
    assert (
        plan.count("Exchange hashpartitioning") == 2
        and plan.count("ArrowEvalPython") == 1
    )
    assert plan.count("regexp_extract") == 1 and "fee_payer" not in plan


def test_live_events_are_numbered_without_shuffle_or_python_udf(data):
    plan = get_final_plan(
        match_live_events(data.read("log_notifications"), data.catalog())
    )
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("regexp_extract") == 1
    )


def test_call_graph_adds_no_shuffle_beyond_document_selection(data):
    plan = get_final_plan(logs.program_call_graph(data.spark, data.folder))
    assert (
        plan.count("Exchange hashpartitioning") == 2
        and "row_number(), 1, Partial" in plan
    )


def test_unused_typed_fields_are_not_decoded(data):
    assert "Python" not in get_final_plan(
        logs.decode_typed_transfers(data.spark, data.folder).select("amount")
    )
