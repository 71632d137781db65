"""Align two tokenizations of the same text for cross-tokenizer model distillation.

Tokenizer A is byte-level BPE and encodes the text with a leading space. B is a SentencePiece model, which adds that
space itself. A *cut* is a shared token boundary: a byte offset at which both an A token and a B token end. Each text is
split recursively at a cut near its midpoint, found by binary search, until no span contains a cut. The resulting spans
are the *groups*. A *link* is a pair of an A token and a B token whose byte ranges overlap.

Each input row is one document and is aligned without deduplication or truncation. Special token strings are treated as
plain text. A text produces no tokens if it is null or empty, or if either tokenizer fails to round-trip it byte for
byte. Only the text column and the ``keep`` columns are read. Empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.batches import map_values, share, slice_batches
from slotmill.llm.columns import utf8_column, unique_column_name
from slotmill.llm.tokenizer_pairs import TokenizerPair, TokenBatch
from slotmill.operators.evaluation import materialize, save_with_metrics
from slotmill.operators.joins import skew_join

pickle_module_by_value(__name__)

# Broadcast threshold in id pairs (17 bytes each). Larger tables fall back to a join.
MAX_BROADCAST_PAIRS = 4_000_000
SLICE_BYTES = 2 << 20
_LINKS_SCHEMA = "array<struct<id_a: int, id_b: int, n: bigint>>"
_ID_BITS = 20


def align(
    documents_df: DataFrame,
    tokenizers: TokenizerPair,
    text_col: str = "text",
    keep: Sequence[str] = ("doc_id",),
    spelled: bool = False,
) -> DataFrame:
    """Align each document, returning ``keep``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links``.

    ``groups`` is an array of structs with id arrays ``a`` and ``b``. If ``spelled`` is set, it is a string such as
    ``1,2|3;4|5,6``, which is much cheaper to transfer. ``links`` is packed binary; unpack it with
    :func:`with_link_lists`. No shuffle is required.
    """
    if tokenizers.ids > 1 << _ID_BITS:
        raise ValueError(f"Vocabularies may have at most {1 << _ID_BITS:,} entries.")
    id_strings = [
        f"{token_id}{delimiter}"
        for delimiter in (",", "|", ";", "")
        for token_id in range(tokenizers.ids * spelled)
    ]
    tokenizers_bc = share(
        documents_df.sparkSession, (tokenizers, pa.array(id_strings, pa.string()))
    )

    def align_batch(texts: pa.BinaryArray) -> list:
        tokenizer_pair, spellings = tokenizers_bc.value
        a, b = tokenizer_pair.encode(texts)
        cuts_a, cuts_b = find_shared_boundaries(a, b)
        first_groups = np.searchsorted(cuts_a, a.firsts)
        build_groups = (
            partial(_format_groups, spellings) if spelled else _build_nested_groups
        )
        n_a = np.diff(a.firsts)
        n_b = np.diff(b.firsts)
        n_groups = np.diff(first_groups)
        return [
            n_a,
            n_b,
            n_groups,
            n_a + n_b - n_groups,
            build_groups(a, b, cuts_a, cuts_b, first_groups),
            _compute_packed_links(a, b),
        ]

    groups_type = "string" if spelled else "array<struct<a: array<int>, b: array<int>>>"
    schema = f"n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups {groups_type}, links binary"
    return map_values(
        documents_df, utf8_column(text_col), keep, align_batch, schema, SLICE_BYTES
    )


def find_shared_boundaries(
    a: TokenBatch, b: TokenBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for both A and B, the index of each group's first token, followed by the total token count.

    Splitting starts from whole texts and is vectorized across all intervals at the same recursion depth.
    """

    def find_nearest_boundary(indices_a: np.ndarray, search_right: bool) -> np.ndarray:
        """Starting from each A token's offset, alternate binary searches over B and A until the offsets match."""
        side, adjustment = ("left", 0) if search_right else ("right", 1)
        boundaries = np.stack([indices_a, indices_a])
        pending = np.arange(len(indices_a))
        while len(pending):
            boundaries[1, pending] = indices_b = (
                np.searchsorted(b.offsets, a.offsets[indices_a], side) - adjustment
            )
            misaligned = b.offsets[indices_b] != a.offsets[indices_a]
            pending = pending[misaligned]
            indices_a = (
                np.searchsorted(a.offsets, b.offsets[indices_b[misaligned]], side)
                - adjustment
            )
            boundaries[0, pending] = indices_a
        return boundaries

    a_to_b = np.full(len(a.offsets), -1)
    a_to_b[a.firsts] = b.firsts
    text_bounds = np.stack([a.firsts, b.firsts])
    lows, highs = text_bounds[:, :-1], text_bounds[:, 1:]
    while lows.size:
        splittable = (highs - lows > 1).all(axis=0)
        lows, highs = lows.compress(splittable, axis=1), highs.compress(
            splittable, axis=1
        )
        midpoints = (lows[0] + highs[0]) // 2
        cuts = find_nearest_boundary(midpoints, search_right=True)
        at_upper_bound = cuts[0] == highs[0]
        cuts[:, at_upper_bound] = find_nearest_boundary(
            midpoints[at_upper_bound], search_right=False
        )
        lows, cuts, highs = (
            bounds.compress(cuts[0] != lows[0], axis=1)
            for bounds in (lows, cuts, highs)
        )
        a_to_b[cuts[0]] = cuts[1]
        lows, highs = np.dstack([lows, cuts]).reshape(2, -1), np.dstack(
            [cuts, highs]
        ).reshape(2, -1)
    group_starts = np.flatnonzero(a_to_b >= 0)
    return group_starts, a_to_b[group_starts]


def count_links(aligned_df: DataFrame) -> DataFrame:
    """Count the ``documents`` containing each linked ``(id_a, id_b)`` pair and flag the most frequent per A id.

    ``is_best`` is true for all pairs tied for an A id's highest count. Tasks pre-aggregate before the shuffle, and the
    number of pairs per id is bounded by the vocabulary size.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_slice in slice_batches(
            batches, lambda batch: pc.binary_length(batch["links"]), 4 * SLICE_BYTES
        ):
            pair_keys, doc_counts = np.unique(
                _unpack_links(batch_slice["links"])[1], return_counts=True
            )
            yield pa.record_batch(
                [*_split_id_pairs(pair_keys), doc_counts], ["id_a", "id_b", "documents"]
            )

    partial_counts_df = aligned_df.select("links").mapInArrow(
        count_pairs, "id_a int, id_b int, documents bigint"
    )
    totals_df = partial_counts_df.groupBy("id_a", "id_b").agg(
        F.sum("documents").alias("documents")
    )
    return totals_df.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("id_a")),
    )


def score_links(
    aligned_df: DataFrame,
    counts_df: DataFrame,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace ``links`` with ``n_best`` (number of ``is_best`` links) and ``count_sum`` (``documents`` summed over links).

    Together these measure how typical a document's alignment is. Pairs missing from ``counts_df`` contribute zero.
    ``aligned_df`` is read again here, so materialize it first.
    """
    counts_df, metrics = save_with_metrics(materialize, counts_df, pairs="count(*)")
    if metrics["pairs"] > max_broadcast_pairs:
        return _score_by_join(aligned_df, counts_df)
    lookup_table = counts_df.selectExpr(
        f"shiftleft(bigint(id_a), {_ID_BITS}) + id_b AS pair", "is_best", "documents"
    ).toArrow()
    # Append a sentinel greater than every pair key so that searchsorted always returns a valid index.
    columns = zip(lookup_table.sort_by("pair").columns, (1 << 2 * _ID_BITS, False, 0))
    lookup_bc = share(
        aligned_df.sparkSession,
        [np.append(column.to_numpy(), sentinel) for column, sentinel in columns],
    )

    def score_batch(packed_links: pa.BinaryArray) -> list[np.ndarray]:
        lookup_keys, *measures = lookup_bc.value
        offsets, pair_keys, occurrences = _unpack_links(packed_links)
        indices = np.searchsorted(lookup_keys, pair_keys)
        weights = occurrences * (lookup_keys[indices] == pair_keys)
        return [
            np.diff(np.append(0, np.cumsum(weights * measure[indices]))[offsets])
            for measure in measures
        ]

    return map_values(
        aligned_df,
        F.col("links"),
        aligned_df.drop("links").columns,
        score_batch,
        "n_best bigint, count_sum bigint",
    )


def with_link_lists(aligned_df: DataFrame) -> DataFrame:
    """Unpack ``links`` into an array of distinct ``(id_a, id_b)`` pairs, each with its link count ``n``."""

    def unpack_batch(packed_links: pa.BinaryArray) -> list[pa.ListArray]:
        offsets, pair_keys, occurrences = _unpack_links(packed_links)
        entries = pa.StructArray.from_arrays(
            [*_split_id_pairs(pair_keys), occurrences], ["id_a", "id_b", "n"]
        )
        return [pa.ListArray.from_arrays(offsets, entries)]

    return map_values(
        aligned_df,
        F.col("links"),
        aligned_df.columns,
        unpack_batch,
        f"links {_LINKS_SCHEMA}",
    )


def _score_by_join(aligned_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    row_id_col = unique_column_name(aligned_df, "row")
    indexed_df = materialize(
        aligned_df.drop("n_best", "count_sum").withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )
    links_df = with_link_lists(indexed_df.select(row_id_col, "links")).select(
        row_id_col, F.inline("links")
    )
    links_by_row = skew_join(links_df, counts_df, ["id_a", "id_b"]).groupBy(row_id_col)
    scores_df = links_by_row.agg(
        F.expr("sum(if(is_best, n, 0)) AS n_best"),
        F.expr("sum(documents * n) AS count_sum"),
    )
    zero_filled_cols = {name: F.zeroifnull(name) for name in ("n_best", "count_sum")}
    return (
        indexed_df.drop("links")
        .join(scores_df, row_id_col, "left")
        .withColumns(zero_filled_cols)
        .drop(row_id_col)
    )


def _compute_packed_links(a: TokenBatch, b: TokenBatch) -> list[bytes]:
    """Pack each text's distinct id pairs and their link counts. A link starts wherever an A or B token starts."""
    is_token_start = np.zeros((2, a.offsets[-1]), bool)
    is_token_start[0, a.offsets[:-1]] = is_token_start[1, b.offsets[:-1]] = True
    indices_a, indices_b = (
        np.cumsum(
            is_token_start.compress(is_token_start[0] | is_token_start[1], axis=1),
            axis=1,
        )
        - 1
    )
    text_keys = np.arange(len(a.firsts)) << 2 * _ID_BITS
    key_prefixes = (
        np.repeat(text_keys[:-1], np.diff(a.firsts))
        | a.ids.astype(np.int64) << _ID_BITS
    )
    link_keys, occurrences = np.unique(
        key_prefixes[indices_a] | b.ids[indices_b], return_counts=True
    )
    entries = np.stack([*_split_id_pairs(link_keys), occurrences]).astype("<i4")
    compress = zstandard.ZstdCompressor(level=1).compress
    offsets = np.searchsorted(link_keys, text_keys)
    # Group bytes of equal significance into planes, which compress much better.
    byte_planes = entries.view(np.uint8).reshape(3, -1, 4).transpose(0, 2, 1)
    return [
        compress(byte_planes[:, :, start:end].tobytes())
        for start, end in zip(offsets, offsets[1:])
    ]


def _unpack_links(
    packed_links: pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-text entry offsets, all id pairs encoded as integer keys, and their occurrence counts."""
    decompress = zstandard.ZstdDecompressor().decompress
    byte_planes = [
        np.frombuffer(decompress(links), np.uint8).reshape(3, 4, -1)
        for links in packed_links.to_pylist()
    ]
    entry_bytes = np.concatenate(byte_planes, axis=2).transpose(0, 2, 1)
    ids_a, ids_b, occurrences = (
        np.frombuffer(entry_bytes.tobytes(), "<i4").reshape(3, -1).astype(np.int64)
    )
    return (
        np.cumsum([0, *(planes.shape[2] for planes in byte_planes)]),
        ids_a << _ID_BITS | ids_b,
        occurrences,
    )


def _split_id_pairs(pair_keys: np.ndarray) -> list[np.ndarray]:
    return [
        (pair_keys >> shift & (1 << _ID_BITS) - 1).astype(np.int32)
        for shift in (_ID_BITS, 0)
    ]


def _build_nested_groups(
    a: TokenBatch,
    b: TokenBatch,
    cuts_a: np.ndarray,
    cuts_b: np.ndarray,
    first_groups: np.ndarray,
) -> pa.ListArray:
    id_lists = [
        pa.ListArray.from_arrays(cuts_a, a.ids),
        pa.ListArray.from_arrays(cuts_b, b.ids),
    ]
    return pa.ListArray.from_arrays(
        first_groups, pa.StructArray.from_arrays(id_lists, ["a", "b"])
    )


def _format_groups(
    spellings: pa.StringArray,
    a: TokenBatch,
    b: TokenBatch,
    cuts_a: np.ndarray,
    cuts_b: np.ndarray,
    first_groups: np.ndarray,
) -> pa.StringArray:
    """Format each text's groups as a string. ``spellings`` has every id with four suffixes: ``,``, ``|``, ``;``, none."""
    vocab_size = len(spellings) // 4
    offsets = (cuts_a + cuts_b)[first_groups]
    indices = np.empty(offsets[-1], np.int32)
    indices[np.arange(len(a.ids)) + np.repeat(cuts_b[:-1], np.diff(cuts_a))] = a.ids
    indices[np.arange(len(b.ids)) + np.repeat(cuts_a[1:], np.diff(cuts_b))] = b.ids
    indices[cuts_a[1:] + cuts_b[:-1] - 1] += vocab_size
    indices[cuts_a[1:] + cuts_b[1:] - 1] += 2 * vocab_size
    indices[np.unique(offsets)[1:] - 1] += vocab_size
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, spellings.take(indices)), ""
    )
