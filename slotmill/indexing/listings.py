"""Signature listings: the node's per-address transaction lists, which determine what a backfill processes."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.base58 import (
    SIGNATURE_BYTES,
    byte_length,
    is_base58,
    is_signature,
)
from slotmill.functions.sql_text import is_in_sql
from slotmill.functions.times import block_timestamp
from slotmill.indexing.transactions import get_readable_signatures
from slotmill.operators.joins import skew_join, exclude_existing_keys
from slotmill.operators.ranking import first_per_key, top_per_group


def filter_by_programs(listings: DataFrame, program_ids: Collection[str]) -> DataFrame:
    """Filter listings to the given programs with a predicate that is pushed down to the scan."""
    return listings.filter(is_in_sql("program_id", program_ids))


def deduplicate_listings(listings: DataFrame) -> DataFrame:
    """Deduplicate listings by program and signature, keeping the highest slot."""
    return listings.groupBy("program_id", "signature").agg(F.expr("max(slot) AS slot"))


def get_latest_per_program(listings: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` distinct signatures for each program, with a 1-based ``recency`` rank."""
    sort_order = [F.desc("slot"), "signature"]
    return top_per_group(
        deduplicate_listings(listings),
        ["program_id"],
        sort_order,
        limit,
        "signature",
        place="recency",
    )


def group_by_signature(listings: DataFrame) -> DataFrame:
    """Return each valid signature with its highest ``slot`` and the sorted ``program_ids`` that list it.

    Filter the listings to a catalog's programs first to bound the size of that array.
    """
    grouped = listings.filter(is_signature("signature")).groupBy("signature")
    return grouped.agg(
        F.expr("max(slot) AS slot"),
        F.expr("sort_array(collect_set(program_id)) AS program_ids"),
    )


def find_pending_signatures(
    listings: DataFrame, documents: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the :func:`group_by_signature` rows that have neither a readable document nor a stored event."""
    existing_signatures = (
        get_readable_signatures(documents).union(events.select("signature")).distinct()
    )
    return exclude_existing_keys(
        group_by_signature(listings), existing_signatures, ["signature"]
    )


def with_signature_verdict(df: DataFrame) -> DataFrame:
    """Validate each signature and add the result as ``verdict``: ``valid``, ``bad_alphabet`` or ``bad_length``."""
    verdict = F.when(is_signature("signature"), "valid").when(
        is_base58("signature"), "bad_length"
    )
    return df.withColumn("verdict", verdict.otherwise("bad_alphabet"))


def validate_signatures(listings: DataFrame) -> DataFrame:
    """Return each distinct signature with its verdict and byte length. Only ``bad_length`` signatures need decoding."""
    validated = with_signature_verdict(
        listings.groupBy("signature").agg(F.expr("count(*) AS listing_rows"))
    )
    invalid_length = byte_length(F.expr("if(verdict = 'bad_length', signature, NULL)"))
    decoded_length = F.coalesce(
        F.expr(f"if(verdict = 'valid', {SIGNATURE_BYTES}, NULL)"), invalid_length
    )
    return validated.select(
        "signature", "verdict", decoded_length.alias("byte_length"), "listing_rows"
    )


def with_chain_position(events: DataFrame, listings: DataFrame) -> DataFrame:
    """Set each event's slot and time from its signature's listing, and add ``is_listed``.

    Uses the listing with the highest slot, breaking ties by latest block time. Events keep their existing values
    where no listing provides one.
    """
    candidates = listings.select(
        "signature",
        F.expr("slot AS listed_slot"),
        block_timestamp("block_time").alias("listed_time"),
    )
    latest_listings = first_per_key(
        candidates,
        ["signature"],
        [F.desc("listed_slot"), F.desc_nulls_last("listed_time")],
    )
    return skew_join(events, latest_listings, ["signature"], "left").selectExpr(
        "* EXCEPT (slot, event_time, listed_slot, listed_time)",
        "coalesce(listed_slot, slot) AS slot",
        "coalesce(listed_time, event_time) AS event_time",
        "listed_slot IS NOT NULL AS is_listed",
    )
