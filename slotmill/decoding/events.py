"""Join payloads to catalog definitions and decode the matches into JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.catalog.registry import Catalog
from slotmill.decoding.fold import with_decoded, with_fault_reason
from slotmill.functions.fallbacks import build_fallback_json

# The body to validate, or null if its length equals the layout's fixed width, which guarantees it is valid.
BODY_TO_VALIDATE_SQL = "if(length(body) = fixed_bytes, NULL, body)"


def match_definitions(
    payloads_df: DataFrame, catalog: Catalog, how: str = "inner"
) -> DataFrame:
    """Join each payload to every definition with the same discriminator, regardless of the emitting program."""
    return payloads_df.join(
        catalog.frame(payloads_df.sparkSession), "discriminator", how
    )


def decode(
    matched_df: DataFrame, catalog: Catalog, refuse_negatives: bool = False
) -> DataFrame:
    """Add ``decoded`` (the body as JSON text), plus ``fault_reason`` and ``fault_message`` for decode failures.

    ``refuse_negatives`` reproduces stores written by older indexers, which stored an event as a fallback if it
    contained any negative integer of up to 64 bits.
    """
    return with_decoded(matched_df, catalog.layouts, refuse_negatives)


def with_decode_errors(matched_df: DataFrame, catalog: Catalog) -> DataFrame:
    """Add only ``fault_reason``, for jobs that just need counts. Most bodies can be validated by length alone."""
    return with_fault_reason(matched_df, catalog.layouts, BODY_TO_VALIDATE_SQL)


def with_event_data(
    matched_df: DataFrame,
    catalog: Catalog,
    decoded_at: Column,
    refuse_negatives: bool = False,
) -> DataFrame:
    """Add ``event_data`` in its stored form: the decoded object, or a fallback timestamped with ``decoded_at``."""
    return (
        decode(matched_df, catalog, refuse_negatives)
        .withColumn("_decoded_at", decoded_at)
        .withColumn(
            "event_data", F.coalesce("decoded", build_fallback_json("_decoded_at"))
        )
        .drop("_decoded_at", "decoded", "body", "fault_message")
    )
