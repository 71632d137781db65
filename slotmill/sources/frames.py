"""Ingest raw log subscription frames, storing valid notifications and quarantining the rest."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotmill.functions.json_trees import number_text
from slotmill.functions.json_values import (
    as_long,
    as_string,
    as_string_sql,
    is_non_null_sql,
    canonicalize_variant,
    with_json,
)
from slotmill.operators.evaluation import cached
from slotmill.sinks.table import Table, insert_concurrently
from slotmill.sources.schemas import LOG_FRAMES, LOG_NOTIFICATIONS

_FRAME_SCHEMA = """struct<error: variant, method: variant, params: struct<result: struct<
    context: struct<slot: variant>, value: struct<signature: variant, err: variant, logs: array<variant>>>>>"""
_VALID_STATUS_FILTER = "status IN ('ok', 'failed')"


def parse_frames(frames: DataFrame) -> DataFrame:
    """Parse each frame, adding ``slot``, ``signature``, ``err``, ``logs`` and a validation ``status``.

    The status is ``ok``, ``failed`` for a failed transaction, or the frame's first validation error.
    """
    value_path = "doc.params.result.value"
    # VARIANT normalizes -0 to 0, which would be accepted as a valid slot, so check zeros against the raw JSON.
    slot = as_long("doc.params.result.context.slot")
    zero_literal = number_text(
        F.when(slot == 0, F.col("frame_text")), "params", "result", "context", "slot"
    )
    parsed_df = with_json(frames, "frame_text", _FRAME_SCHEMA).withColumns(
        {
            "slot": F.when(~zero_literal.eqNullSafe("-0"), slot),
            "signature": as_string(f"{value_path}.signature"),
            "logs": F.expr(
                f"transform({value_path}.logs, line -> {as_string_sql('line')})"
            ),
            "err": F.expr(
                f"if({is_non_null_sql(f'{value_path}.err')}, {value_path}.err, NULL)"
            ),
        }
    )
    status_sql = f"""CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN {is_non_null_sql("doc.error")} THEN 'rpc_error'
        WHEN NOT {as_string_sql("doc.method")} <=> 'logsNotification' THEN 'not_notification'
        WHEN slot IS NULL OR slot < 0 THEN 'no_slot'
        WHEN signature IS NULL THEN 'no_signature'
        WHEN logs IS NULL OR exists(logs, line -> line IS NULL) THEN 'no_logs'
        WHEN err IS NOT NULL THEN 'failed'
        ELSE 'ok' END"""
    err_json = canonicalize_variant(
        "err", "frame_text", "params", "result", "value", "err"
    )
    return parsed_df.withColumns({"status": F.expr(status_sql), "err": err_json}).drop(
        "doc"
    )


@dataclass(frozen=True)
class FrameLanding:
    """A notification table for the live indexer, and a quarantine table of invalid frames with rejection reasons."""

    notifications: Table
    quarantine: Table

    @classmethod
    def at(
        cls, spark: SparkSession, notifications_path: str, quarantine_path: str
    ) -> FrameLanding:
        return cls(
            Table(
                spark,
                notifications_path,
                f"{LOG_NOTIFICATIONS}, slot bigint",
                keys=["notification_id"],
            ).create(),
            Table(
                spark,
                quarantine_path,
                f"{LOG_FRAMES}, status string",
                keys=["frame_id"],
            ).create(),
        )

    def land_batch(self, frames: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, skipping frames that are already stored. Each frame is parsed once."""
        invalid_text = F.expr(f"if({_VALID_STATUS_FILTER}, NULL, frame_text)")
        with cached(
            parse_frames(frames).withColumn("frame_text", invalid_text)
        ) as parsed_df:
            valid_df = parsed_df.filter(_VALID_STATUS_FILTER).withColumnRenamed(
                "frame_id", "notification_id"
            )
            insert_concurrently(
                (self.notifications, valid_df),
                (self.quarantine, parsed_df.filter(f"NOT {_VALID_STATUS_FILTER}")),
            )

    def outcomes(self) -> DataFrame:
        """Return the ingestion result of every frame, read from both tables."""
        status_sql = "if(err IS NULL, 'ok', 'failed') AS status"
        valid_df = self.notifications.read().selectExpr(
            "notification_id AS frame_id",
            "received_at",
            status_sql,
            "slot",
            "signature",
            "err",
            "logs",
        )
        return valid_df.unionByName(
            self.quarantine.read().drop("frame_text"), allowMissingColumns=True
        )
