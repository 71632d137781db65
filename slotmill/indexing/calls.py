"""Call stack reconstruction from transaction logs: the emitter of each line and the caller of each call.

Lines are attributed to calls with window functions instead of an explicit stack. A line's depth is a running sum of
call opens and closes, and its innermost call is the latest one opened at that depth. Transactions are already
partitioned by signature, so these windows need a sort but no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.functions.logs import (
    CALL_COST_PATTERN,
    CALL_FAILURE_PATTERN,
    CALL_INVOKE_PATTERN,
    CALL_SUCCESS_PATTERN,
)
from slotmill.indexing.transactions import transactions
from slotmill.operators.joins import skew_join

TOP_LEVEL = "top"
# Log formats for the instruction name a program logs and for custom program errors reported by the runtime.
INSTRUCTION_PREFIX = "Program log: Instruction: "
CUSTOM_ERROR_PATTERN = r"^custom program error: 0x(\p{XDigit}{1,8})\z"

_CUMULATIVE_WINDOW = (
    "ORDER BY log_index ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
)


def _call_marker_sql(
    kind: str, program_sql: str = "NULL", cost_sql: str = "NULL"
) -> str:
    return f"""named_struct(
        'log_index', i, 'kind', '{kind}', 'program', cast({program_sql} AS string), 'cost', cast({cost_sql} AS bigint))"""


def _call_markers_sql(with_costs: bool, with_instructions: bool = False) -> str:
    """Build SQL that extracts call markers from ``logs``. Cheap suffix checks skip the regexes for most lines."""
    program_sql, units_sql = (
        f"substring_index(substring_index(line, ' ', {position}), ' ', -1)"
        for position in (2, 4)
    )
    cost_marker = _call_marker_sql("cost", program_sql, units_sql)
    instruction_marker = _call_marker_sql(
        "instruction", f"substring(line, {len(INSTRUCTION_PREFIX) + 1})"
    )
    return f"""array_compact(transform(logs, (line, i) -> CASE
        WHEN endswith(line, ']') AND line RLIKE r'{CALL_INVOKE_PATTERN}' THEN {_call_marker_sql("open", program_sql)}
        WHEN endswith(line, 'success') AND line RLIKE r'{CALL_SUCCESS_PATTERN}' THEN {_call_marker_sql("success")}
        WHEN {with_costs} AND endswith(line, 'units') AND line RLIKE r'{CALL_COST_PATTERN}' THEN {cost_marker}
        WHEN {with_instructions} AND startswith(line, '{INSTRUCTION_PREFIX}') THEN {instruction_marker}
        WHEN contains(line, ' failed: ') AND line RLIKE r'{CALL_FAILURE_PATTERN}' THEN {_call_marker_sql("failure")} END))"""


def _with_call_depth(lines: DataFrame) -> DataFrame:
    """Add the call depth before and after each line, ignoring closes that have no matching open call."""
    step_sql = "CASE kind WHEN 'open' THEN 1 WHEN 'success' THEN -1 WHEN 'failure' THEN -1 ELSE 0 END"
    with_running_sum = lines.selectExpr(
        "*",
        f"{step_sql} AS step",
        f"sum({step_sql}) OVER (PARTITION BY signature {_CUMULATIVE_WINDOW}) AS net",
    )
    unmatched_closes_sql = (
        f"-least(0, min(net - step) OVER (PARTITION BY signature {_CUMULATIVE_WINDOW}))"
    )
    with_depth_before = with_running_sum.selectExpr(
        "*", f"cast(net - step + {unmatched_closes_sql} AS int) AS depth_before"
    )
    return with_depth_before.selectExpr(
        "* EXCEPT (step, net)", "greatest(0, depth_before + step) AS depth"
    )


def extract_emitted_payloads(
    documents: DataFrame, payload_filter: str | None = None
) -> DataFrame:
    """Return the payloads of successful transactions with their ``emitter`` (the innermost open call) and ``depth``.

    ``payload_filter`` is a SQL predicate on a payload ``p``. Logs with no matching payload are not parsed for calls.
    """
    markers_sql = f"if(size(payloads) > 0, {_call_markers_sql(with_costs=False)}, NULL)"
    parsed_transactions = transactions(documents, payload_filter, marks=markers_sql)
    lines = parsed_transactions.selectExpr(
        "signature",
        "slot",
        "block_time",
        """inline(concat(
            transform(marks, m -> struct(m.log_index, m.kind, m.program, NULL AS payload)),
            transform(payloads, p -> struct(p.log_index, 'payload' AS kind, NULL AS program, p AS payload))))""",
    )
    emitter_sql = (
        f"last(program, true) OVER (PARTITION BY signature, depth {_CUMULATIVE_WINDOW})"
    )
    payload_lines = (
        _with_call_depth(lines)
        .selectExpr("*", f"{emitter_sql} AS emitter")
        .filter("kind = 'payload'")
    )
    return payload_lines.select(
        "signature", "slot", "block_time", "payload.*", "emitter", "depth"
    )


def calls(documents: DataFrame, with_instructions: bool = False) -> DataFrame:
    """Return one row per call in each transaction, with its ``caller``, ``callee``, ``cost`` and ``ending``.

    ``ending`` is ``success``, ``failure``, or null if the log ends before the call does. ``cost`` includes nested
    calls and is null if not reported. If ``with_instructions`` is set, ``instruction`` is the first one the call logs.
    """
    markers_sql = _call_markers_sql(
        with_costs=True, with_instructions=with_instructions
    )
    lines = transactions(documents, marks=markers_sql).selectExpr(
        "signature", "inline(marks)"
    )
    # Duplicate each invoke line, because it both starts its own call and belongs to its caller.
    exploded = _with_call_depth(lines).selectExpr(
        "*", "explode(if(kind = 'open', array(true, false), array(false))) AS heads"
    )
    depth_window = (
        f"(PARTITION BY signature, if(heads, depth, depth_before) {_CUMULATIVE_WINDOW})"
    )
    attributed_lines = exploded.selectExpr(
        "*",
        f"last(if(heads, log_index, NULL), true) OVER {depth_window} AS owner_index",
        f"last(if(heads, program, NULL), true) OVER {depth_window} AS owner",
    ).filter("NOT heads AND (kind = 'open' OR owner IS NOT NULL)")
    return attributed_lines.groupBy(
        "signature", F.expr("if(kind = 'open', log_index, owner_index) AS opened_at")
    ).agg(
        F.expr(
            f"coalesce(max(if(kind = 'open', owner, NULL)), '{TOP_LEVEL}') AS caller"
        ),
        F.expr("max(if(kind = 'open', program, NULL)) AS callee"),
        F.expr(
            "min_by(program, if(kind = 'instruction', log_index, NULL)) AS instruction"
        ),
        F.expr(
            "max_by(cost, if(kind = 'cost' AND program = owner, log_index, NULL)) AS cost"
        ),
        F.expr("max(if(kind IN ('success', 'failure'), log_index, NULL)) AS closed_at"),
        F.expr("max(if(kind IN ('success', 'failure'), kind, NULL)) AS ending"),
    )


def build_call_graph(documents: DataFrame) -> DataFrame:
    """Aggregate call counts, outcomes and compute units by caller and callee."""
    return (
        calls(documents)
        .groupBy("caller", "callee")
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count(DISTINCT signature) AS transactions"),
            F.expr("count_if(ending = 'failure') AS failed_calls"),
            F.expr("count_if(ending IS NULL) AS unfinished_calls"),
            F.expr("sum(cast(coalesce(cost, 0) AS decimal(38,0))) AS compute_units"),
        )
    )


def compute_instruction_costs(documents: DataFrame) -> DataFrame:
    """Aggregate compute units by program and instruction, both including and excluding nested calls.

    Only calls that report a cost are metered. A metered call is charged its cost when it opens, and that cost is
    subtracted from the enclosing metered call when it closes. Unfinished calls are treated as closing after the
    end of the log, innermost first.
    """
    all_calls = calls(documents, with_instructions=True)
    call_boundaries = all_calls.selectExpr(
        "*", "explode(nvl2(cost, array(1, -1), array(0))) AS step"
    )
    with_log_index = call_boundaries.withColumn(
        "log_index",
        F.expr(f"if(step < 0, coalesce(closed_at, {2**32} - opened_at), opened_at)"),
    )
    with_depth = with_log_index.withColumn(
        "depth", F.expr(f"sum(step) OVER (PARTITION BY signature {_CUMULATIVE_WINDOW})")
    )
    enclosing_call_sql = f"last(if(step > 0, opened_at, NULL), true) OVER (PARTITION BY signature, depth {_CUMULATIVE_WINDOW})"
    attributed_costs = with_depth.withColumn(
        "payer", F.expr(f"if(step < 0, {enclosing_call_sql}, opened_at)")
    ).filter("payer IS NOT NULL")
    call_costs = attributed_costs.groupBy("signature", "payer").agg(
        F.expr("max(if(step < 0, NULL, callee)) AS program_id"),
        F.expr("coalesce(max(if(step < 0, NULL, instruction)), 'none') AS instruction"),
        F.expr("cast(max(if(step > 0, cost, NULL)) AS decimal(38,0)) AS cost"),
        F.expr("sum(cast(step * cost AS decimal(38,0))) AS own_cost"),
    )
    return call_costs.groupBy("program_id", "instruction").agg(
        F.expr("count(*) AS calls"),
        F.expr("count(cost) AS metered_calls"),
        F.expr("coalesce(sum(cost), 0) AS total_units"),
        F.expr("coalesce(sum(own_cost), 0) AS own_units"),
        F.expr("max(own_cost) AS max_own_units"),
    )


def find_error_causes(documents: DataFrame, error_names: DataFrame) -> DataFrame:
    """Return each failed transaction with the program, instruction and error of its first failed call, if any.

    Callers that fail afterwards only propagate that error. ``error_names`` has one row per program and error code.
    """
    failed_transactions = transactions(
        documents, culprit=f"if(err IS NULL, NULL, {_first_failure_sql()})"
    ).filter("err IS NOT NULL")
    error_code_sql = f"bigint(conv(nullif(regexp_extract(culprit.error_text, r'{CUSTOM_ERROR_PATTERN}'), ''), 16, 10)) AS error_code"
    errors = failed_transactions.selectExpr(
        "signature", "slot", "culprit.*", error_code_sql
    )
    return skew_join(errors, error_names, ["program_id", "error_code"], "left").select(
        *errors.columns, "error_name"
    )


def _first_failure_sql() -> str:
    """Build a SQL fold over ``logs`` that tracks the call stack, innermost first, and returns the first failure."""

    def build_state_sql(call_stack: str, error_text: str = "string(NULL)") -> str:
        return f"named_struct('calls', {call_stack}, 'error_text', {error_text})"

    def build_frame_sql(program: str, instruction: str) -> str:
        return f"named_struct('program_id', {program}, 'instruction', {instruction})"

    outer_frames = "slice(s.calls, 2, size(s.calls))"
    new_frame = build_frame_sql("split_part(line, ' ', 2)", "string(NULL)")
    frame_with_instruction = build_frame_sql(
        "s.calls[0].program_id", f"substring(line, {len(INSTRUCTION_PREFIX) + 1})"
    )
    return f"""aggregate(
        logs,
        {build_state_sql("cast(array() AS array<struct<program_id: string, instruction: string>>)")},
        (s, line) -> CASE
            WHEN s.error_text IS NOT NULL THEN s
            WHEN line RLIKE r'{CALL_INVOKE_PATTERN}' THEN {build_state_sql(f"array_prepend(s.calls, {new_frame})")}
            WHEN size(s.calls) = 0 THEN s
            WHEN line RLIKE r'{CALL_SUCCESS_PATTERN}' THEN {build_state_sql(outer_frames)}
            WHEN line RLIKE r'{CALL_FAILURE_PATTERN}' THEN {build_state_sql("s.calls", f"regexp_replace(line, r'{CALL_FAILURE_PATTERN}', '')")}
            WHEN startswith(line, '{INSTRUCTION_PREFIX}') AND s.calls[0].instruction IS NULL
                THEN {build_state_sql(f"array_prepend({outer_frames}, {frame_with_instruction})")}
            ELSE s END,
        s -> if(s.error_text IS NULL, NULL, named_struct(
            'program_id', s.calls[0].program_id, 'instruction', s.calls[0].instruction, 'error_text', s.error_text)))"""
