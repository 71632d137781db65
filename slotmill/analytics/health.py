"""Health metrics for indexer runs, computed from the operations log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.functions.times import utc_day

# Health statuses and the message reported for each.
HEALTHY = "healthy"
DEGRADED = "degraded"
UNHEALTHY = "unhealthy"
STATUS_MESSAGES = {
    HEALTHY: "All systems operational",
    DEGRADED: "System performance degraded",
    UNHEALTHY: "System unhealthy",
}
# Case-insensitive substrings of RPC error messages that indicate rate limiting.
THROTTLING_PATTERNS = ("rate limit", "429", "too many requests")

CALL_COUNTERS = {
    "reconnections": "kind = 'ws_reconnect'",
    "rpc_calls": "kind = 'rpc_call'",
    "rpc_failures": "kind = 'rpc_call' AND failed",
}
IS_THROTTLED = f"{CALL_COUNTERS['rpc_failures']} AND error_text RLIKE '(?i){'|'.join(THROTTLING_PATTERNS)}'"


@dataclass(frozen=True)
class HealthThresholds:
    """Run health thresholds: degraded above either threshold, unhealthy above twice ``max_reconnects``."""

    max_reconnects: int = 10
    max_failure_rate: float = 0.5

    def status(self) -> Column:
        """Build the health status expression from the columns named in ``CALL_COUNTERS``."""
        return F.expr(f"""CASE
            WHEN reconnections > {2 * self.max_reconnects} THEN '{UNHEALTHY}'
            WHEN reconnections > {self.max_reconnects}
                OR try_divide(rpc_failures, rpc_calls) > {self.max_failure_rate} THEN '{DEGRADED}'
            ELSE '{HEALTHY}' END""")


def compute_run_health(
    operations: DataFrame, thresholds: HealthThresholds = HealthThresholds()
) -> DataFrame:
    """Compute each run's counters, failure rate, status and message from deduplicated operations."""
    counters = (
        operations.select("op_id", "run_id", "kind", "failed")
        .distinct()
        .groupBy("run_id")
        .agg(
            *(
                F.expr(f"count_if({predicate}) AS {name}")
                for name, predicate in CALL_COUNTERS.items()
            )
        )
    )
    health = counters.withColumns(
        {
            "failure_rate": F.try_divide("rpc_failures", "rpc_calls"),
            "status": thresholds.status(),
        }
    )
    when_clauses = " ".join(
        f"WHEN '{status}' THEN '{message}'"
        for status, message in STATUS_MESSAGES.items()
    )
    return health.withColumn("message", F.expr(f"CASE status {when_clauses} END"))


def count_failures_by_method(operations: DataFrame) -> DataFrame:
    """Count RPC calls, failures and throttled failures per method and UTC day."""
    calls = operations.filter(CALL_COUNTERS["rpc_calls"]).select(
        "op_id",
        "rpc_method",
        utc_day("op_time").alias("call_date"),
        "failed",
        F.expr(f"{IS_THROTTLED} AS throttled"),
    )
    return (
        calls.distinct()
        .groupBy("rpc_method", "call_date")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count_if(failed) AS failures"),
            F.expr("count_if(throttled) AS throttled"),
            F.expr("count_if(failed) / count(*) AS failure_rate"),
        )
    )


def write_health(health: DataFrame, output_dir: str) -> DataFrame:
    """Write one JSON document per run with nested ``metrics``, then read back and return the flattened results."""
    metrics = F.struct(*CALL_COUNTERS, "failure_rate").alias("metrics")
    documents = health.select("run_id", "status", "message", metrics)
    documents.write.json(output_dir, ignoreNullFields=False)
    reloaded = health.sparkSession.read.json(output_dir, documents.schema)
    return reloaded.select("run_id", "metrics.*", "status", "message")
