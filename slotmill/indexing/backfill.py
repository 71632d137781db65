"""Backfill of historical events from signature listings and raw transaction documents."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotmill.catalog.registry import Catalog
from slotmill.decoding.events import with_event_data
from slotmill.functions.base58 import is_signature
from slotmill.functions.times import timestamp_literal
from slotmill.indexing.listings import (
    group_by_signature,
    deduplicate_listings,
    get_latest_per_program,
    filter_by_programs,
    with_signature_verdict,
)
from slotmill.indexing.numbering import match_backfill_events
from slotmill.indexing.transactions import (
    prefilter_by_signatures,
    transactions,
    find_unreadable_documents,
)
from slotmill.operators.evaluation import (
    materialize,
    run_concurrently,
    create_local_dataframe,
)
from slotmill.operators.joins import is_large, exclude_existing_keys
from slotmill.operators.ranking import first_per_key
from slotmill.sinks.table import Table
from slotmill.sinks.targets import EventTarget, open_target
from slotmill.sources import schemas
from slotmill.sources.idl_folder import read_idl_files
from slotmill.sources.tables import read_table

log = logging.getLogger(__name__)

TOTAL = "total"
REJECTS_SCHEMA = "reject_id string, reason string, signature string, slot bigint, program_id string, fetch_id bigint"


@dataclass(frozen=True)
class Backfill:
    """A backfill job that processes all programs in ``catalog`` together.

    ``limit`` restricts the job to each program's latest signatures. With ``single_program``, a transaction listed
    by several programs is processed only for the lowest program id. This matches indexers that scan one program at
    a time, and drops the other programs' events. Signatures in ``heard`` are skipped because the live indexer may
    have stored their events under different ids. ``run_time`` is the default for missing block times.
    """

    catalog: Catalog
    listings: DataFrame
    documents: DataFrame
    run_time: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    limit: int | None = None
    single_program: bool = False
    heard: DataFrame | None = None
    refuse_negatives: bool = False

    def __post_init__(self) -> None:
        if self.limit is not None and self.limit < 1:
            raise ValueError("The limit must be at least 1.")

    def matches(self, slots: range | None = None) -> DataFrame:
        """Return undecoded events with ids, optionally only for signatures whose highest listed slot is in ``slots``."""
        signatures = group_by_signature(self._taken)
        if slots is not None:
            signatures = signatures.filter(
                f"slot >= {slots.start} AND slot < {slots.stop}"
            )
        if self.single_program:
            signatures = signatures.withColumn(
                "program_ids", F.expr("slice(program_ids, 1, 1)")
            )
        return match_backfill_events(
            signatures, self._documents, self.catalog, self.run_time
        )

    def events(self) -> DataFrame:
        """Return the decoded events in their stored form."""
        return self._decoded(self.matches())

    def run(self, store: EventTarget, slots: range | None = None) -> int:
        """Decode and insert only the events missing from the store, and return their count.

        Existing rows are never modified, so an interrupted run can safely be retried.
        """
        inserted_count = store.insert(
            self._one_per_key(self.matches(slots), store), self._decoded
        )
        log.info(
            "Backfill added %d events of %d programs",
            inserted_count,
            len(self.catalog.programs),
        )
        return inserted_count

    def stages(self, num_stages: int) -> list[range]:
        """Split the listed slots into ranges so that a long backfill can commit incrementally."""
        min_slot, max_slot = self.listings.agg(F.min("slot"), F.max("slot")).collect()[
            0
        ]
        if min_slot is None:
            return []
        stage_size = -(-(max_slot + 1 - min_slot) // num_stages)
        return [
            range(start, start + stage_size)
            for start in range(min_slot, max_slot + 1, stage_size)
        ]

    def rejects(self) -> DataFrame:
        """Return invalid signatures and unreadable documents, each with a rejection ``reason``."""
        invalid_signatures = with_signature_verdict(
            deduplicate_listings(self._taken.filter(~is_signature("signature")))
        ).selectExpr(
            "concat_ws(':', program_id, signature) AS reject_id",
            "verdict AS reason",
            "signature",
            "slot",
            "program_id",
        )
        unreadable_documents = find_unreadable_documents(self.documents).selectExpr(
            "cast(fetch_id AS string) AS reject_id",
            "reason",
            "signature",
            "slot",
            "fetch_id",
        )
        return invalid_signatures.unionByName(
            unreadable_documents, allowMissingColumns=True
        )

    def summary(self) -> DataFrame:
        """Return summary counts per program and in total.

        Each ``fetched`` signature counts as an error (invalid, or missing its transaction), ``skipped`` (processed
        for another program) or ``processed``.
        """
        discriminators = transactions(
            self._documents, kinds="payloads.discriminator"
        ).selectExpr("signature", "coalesce(kinds, array()) AS kinds")
        listings = deduplicate_listings(self._taken).join(
            discriminators.filter(is_signature("signature")), "signature", "left"
        )
        min_program_id = F.min("program_id").over(Window.partitionBy("signature"))
        exploded = listings.withColumn(
            "handler", min_program_id if self.single_program else F.col("program_id")
        ).selectExpr(
            "program_id",
            "signature",
            "CASE WHEN kinds IS NULL THEN 'error' WHEN handler = program_id THEN 'done' ELSE 'skip' END AS outcome",
            "explode_outer(if(handler = program_id, kinds, NULL)) AS discriminator",
        )
        matched = exploded.join(
            self.catalog.frame(exploded.sparkSession),
            ["program_id", "discriminator"],
            "left",
        )
        event_counts = matched.groupBy("program_id", "signature", "outcome").agg(
            F.expr("count(event_name) AS events")
        )
        counts_with_total = event_counts.withColumn(
            "program_id", F.expr(f"explode(array(program_id, '{TOTAL}'))")
        )
        placeholder_rows = create_local_dataframe(
            exploded.sparkSession,
            zip([*self.catalog.program_ids, TOTAL]),
            "program_id string",
        )
        return (
            counts_with_total.unionByName(placeholder_rows, allowMissingColumns=True)
            .groupBy("program_id")
            .agg(
                F.expr("count(outcome) AS fetched"),
                F.expr("count_if(outcome = 'error') AS errors"),
                F.expr("count_if(outcome = 'skip') AS skipped"),
                F.expr("count_if(outcome = 'done') AS processed"),
                F.expr("count_if(events > 0) AS transactions_with_events"),
                F.expr("coalesce(sum(events), 0) AS events"),
            )
        )

    @cached_property
    def _taken(self) -> DataFrame:
        listings = filter_by_programs(self.listings, self.catalog.program_ids)
        if self.limit is not None:
            listings = get_latest_per_program(listings, self.limit)
        if self.heard is not None:
            listings = exclude_existing_keys(
                deduplicate_listings(listings),
                self.heard.select("signature").distinct(),
                ["signature"],
            )
        return materialize(listings) if self._needs_few_documents else listings

    @cached_property
    def _needs_few_documents(self) -> bool:
        return self.limit is not None and is_large(self.documents)

    @cached_property
    def _documents(self) -> DataFrame:
        return (
            prefilter_by_signatures(self.documents, self._taken)
            if self._needs_few_documents
            else self.documents
        )

    def _decoded(self, matches: DataFrame) -> DataFrame:
        return with_event_data(
            matches,
            self.catalog,
            timestamp_literal(self.run_time),
            self.refuse_negatives,
        )

    @staticmethod
    def _one_per_key(matches: DataFrame, store: EventTarget) -> DataFrame:
        if list(store.keys) == ["event_id"]:
            return matches
        return first_per_key(matches, store.keys, ["program_id", "ordinal"])


def run_backfill(
    spark: SparkSession,
    *,
    listings: str,
    documents: str,
    idl_folder: str,
    store: str,
    accounts: str | None = None,
    prefixes: DataFrame | str = "",
    quarantine: str | None = None,
    stages: int = 1,
    **options,
) -> Backfill:
    """Run a backfill on the given locations and return it for reporting. ``options`` are passed to :class:`Backfill`.

    Invalid IDL files and programs with invalid ids are logged and skipped, as are programs not found on chain when
    ``accounts`` is given. The store is created if it does not exist.
    """
    catalog = Catalog.load(read_idl_files(spark, idl_folder), prefixes)
    backfill = Backfill(
        (
            catalog.active(read_table(spark, accounts, schemas.PROGRAM_ACCOUNTS))
            if accounts
            else catalog.valid()
        ),
        read_table(spark, listings, schemas.SIGNATURE_LISTINGS),
        read_table(spark, documents, schemas.CHAIN_TRANSACTIONS),
        **options,
    )
    target = open_target(spark, store)
    rejects = backfill.rejects()

    def index_events() -> None:
        for slots in backfill.stages(stages) if stages > 1 else [None]:
            backfill.run(target, slots)

    def quarantine_rejects() -> None:
        inserted_count = Table(
            spark, quarantine, REJECTS_SCHEMA, keys=["reject_id"]
        ).insert(rejects)
        log.info("Backfill set aside %d signatures and documents", inserted_count)

    run_concurrently(
        spark, [index_events, quarantine_rejects] if quarantine else [index_events]
    )
    return backfill
