"""Format chat logs as training text, deduplicating cumulative snapshots.

A service that logs every request records the same conversation many times, each time with more turns. A rolling hash
identifies every prefix of every conversation. A conversation whose full hash matches a proper prefix of another is a
snapshot, and is removed by an anti-join before rendering. Deduplication uses only hashes; the text is shuffled once.

Turns are hashed with their position in the conversation, so the result does not depend on a log's numbering scheme.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored. Rows with a null
``conv_id`` are dropped. A null role defaults to ``unknown`` and a null text to the empty string. Text is never
truncated. Rows are deduplicated on all four columns. Distinct rows with the same turn number are all retained and
ordered by hash, and null turn numbers sort last. Empty input produces empty output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.operators.evaluation import materialize
from slotmill.operators.joins import skew_join
from slotmill.operators.ordered import number_rows

# Rolling hashes are computed in segments of this many turns, so a very long conversation is spread across tasks.
_STRETCH_TURNS = 1024
_SEGMENT_KEYS = ["conv_id", "stretch"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, role, ``after_role``, text, ``closing``, ``after_turn``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def find_maximal_conversations(turns_df: DataFrame) -> DataFrame:
    """Return ``(conv_id, n_copies)`` for each conversation that is not a proper prefix of another.

    Conversations are compared by the roles and texts of their turns, in order. Among duplicates, the smallest id is
    kept, and ``n_copies`` is the total number of copies.
    """
    segment_window = Window.partitionBy(*_SEGMENT_KEYS).orderBy("position")
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with temporary_folder(turns_df.sparkSession, "chats") as folder:
        numbered_df = _number_turns(turns_df, folder).withColumn(
            "stretch", F.expr(f"(position - 1) DIV {_STRETCH_TURNS}")
        )
        hashed_df = numbered_df.withColumn(
            "within", _rolling_hash("position", "place.digest", segment_window)
        )
        turn_hashes_df = materialize(hashed_df.drop("place"), folder)
        segment_ends_df = turn_hashes_df.filter(
            f"position = group_size OR position % {_STRETCH_TURNS} = 0"
        )
        segments_df = segment_ends_df.select(
            *_SEGMENT_KEYS,
            _rolling_hash("stretch", "within", preceding_window).alias("before"),
        )
        prefixes_df = turn_hashes_df.join(segments_df, _SEGMENT_KEYS).selectExpr(
            "conv_id",
            "struct(before, within) AS prefix",
            "position = group_size AS is_whole",
        )
        grouped_by_hash = prefixes_df.filter("is_whole").groupBy("prefix")
        deduplicated_df = grouped_by_hash.agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
        )
        proper_prefixes_df = (
            prefixes_df.filter("NOT is_whole").select("prefix").distinct()
        )
        return materialize(
            deduplicated_df.join(proper_prefixes_df, "prefix", "left_anti").drop(
                "prefix"
            )
        )


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int | None = None,
) -> DataFrame:
    """Render :func:`find_maximal_conversations`, adding ``n_turns``, ``text``, ``trained_spans`` and ``has_markers``.

    Returns one row per conversation. If a conversation may be too long for a single row, set ``part_turns`` to get one
    row per ``part`` of that many turns. ``trained_spans`` holds the zero-based ``start`` and ``end`` code point offsets
    of each text from the trained role, including its closing marker. Text is never modified; ``has_markers`` flags rows
    where a turn contains a template marker and could therefore inject a fake turn.
    """
    keyed_df = _with_turn_sort_key(turns_df)
    group_keys = ["conv_id"]
    if part_turns:
        parts_df = _number_turns(turns_df).selectExpr(
            "conv_id", "place", f"(position - 1) DIV {part_turns} AS part"
        )
        keyed_df = skew_join(keyed_df, parts_df, ["conv_id", "place"])
        group_keys = ["conv_id", "part"]
    conversations_df = keyed_df.groupBy(*group_keys).agg(
        F.expr("collect_set(struct(place, role, text)) AS said")
    )
    maximal_df = conversations_df.join(
        find_maximal_conversations(turns_df), "conv_id"
    ).withColumn("said", F.sort_array("said"))

    def render_turn(turn: Column) -> Column:
        suffix = F.lit(template.closing + template.after_turn)
        return F.concat(
            F.lit(template.opening),
            turn.role,
            F.lit(template.after_role),
            turn.text,
            suffix,
        )

    def contains_marker(turn: Column) -> Column:
        markers = F.array_remove(
            F.lit([template.opening.strip(), template.closing.strip()]), ""
        )
        return F.exists(
            markers, lambda marker: F.concat(turn.role, turn.text).contains(marker)
        )

    return maximal_df.select(
        *group_keys,
        "n_copies",
        F.size("said").alias("n_turns"),
        F.array_join(F.transform("said", render_turn), "").alias("text"),
        _training_spans(F.col("said"), template).alias("trained_spans"),
        F.exists("said", contains_marker).alias("has_markers"),
    )


def _with_turn_sort_key(turns_df: DataFrame) -> DataFrame:
    """Add ``place``, a sort key for turns within a conversation whose last field is a digest of the role and text."""
    cleaned_df = turns_df.filter("conv_id IS NOT NULL").selectExpr(
        "conv_id",
        "turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )
    digest_expr = "unhex(left(sha2(concat(length(role), ':', role, text), 256), 32))"
    sort_key_expr = (
        f"struct(turn IS NULL AS unnumbered, turn, {digest_expr} AS digest) AS place"
    )
    return cleaned_df.selectExpr("conv_id", sort_key_expr, "role", "text")


def _number_turns(turns_df: DataFrame, folder: str | None = None) -> DataFrame:
    sort_keys_df = materialize(
        _with_turn_sort_key(turns_df).select("conv_id", "place").distinct(), folder
    )
    return number_rows(sort_keys_df, ["conv_id"], ["place"], folder)


def _rolling_hash(position_col: str, value_col: str, window: WindowSpec) -> Column:
    """Compute a 128-bit rolling hash. Each value is hashed with its position, so a single XOR extends the prefix."""
    hash_parts = {
        name: F.bit_xor(F.xxhash64(F.lit(name), position_col, value_col)).over(window)
        for name in ("high", "low")
    }
    return F.struct(*[part.alias(name) for name, part in hash_parts.items()])


def _training_spans(turns: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = (
            acc.written
            + len(template.opening + template.after_role)
            + F.length(turn.role)
        )
        end = start + F.length(turn.text) + len(template.closing)
        extended_spans = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn.role == template.trained_role, extended_spans).otherwise(
            acc.spans
        )
        return F.struct(
            (end + len(template.after_turn)).alias("written"), spans.alias("spans")
        )

    initial_acc = F.expr("struct(0L, array())").cast(
        "struct<written: long, spans: array<struct<start: long, end: long>>>"
    )
    return F.aggregate(turns, initial_acc, accumulate_spans).spans
