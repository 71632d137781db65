"""Near-duplicate detection with SimHash, using a grid index of per-segment bit counts.

A fingerprint is split into segments, and the number of set bits in each is a coordinate of its grid *cell*. Flipping
one bit changes one coordinate by one, so the Manhattan distance between two cells is a lower bound on the Hamming
distance between their fingerprints. The search therefore range-joins the occupied cells and compares fingerprints
only between cells that are close enough. No matching pair is missed.

The cost of the search does not depend on the number of exact duplicates, because fingerprints are deduplicated before
the join. Neighbouring cells are found by expanding each by half the distance and joining on the shared grid points,
which only a few nearby cells can reach. Dense cells are split into tiles that are compared independently.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.batches import map_texts
from slotmill.llm.columns import named, text_column
from slotmill.operators.components import connected_components
from slotmill.operators.evaluation import materialize
from slotmill.operators.joins import skew_join
from slotmill.operators.ranking import first_per_key

pickle_module_by_value(__name__)

_VOTE_BATCH_SIZE = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class SimHash:
    """Configuration for fingerprinting and matching texts.

    ``segment_bits`` and ``tile_size`` affect performance only. With two-bit segments, about one in 10^10 pairs of
    unrelated fingerprints falls in neighbouring cells, so the cost stays linear up to tens of billions of texts.
    Wider segments shuffle less and compare more. Every two bits of ``max_distance`` multiply the shuffle size by dozens.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    segment_bits: int = 2
    tile_size: int = 1024

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("segment_bits must be 2, 4, 8 or 16.")
        if self.shingle_words < 1 or self.tile_size < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words and tile_size must be positive, and max_distance not negative."
            )

    def fingerprint(self, text: bytes) -> int:
        """Return the bits set in over half of the XXH64 hashes of the text's shingles, as a signed 64-bit integer.

        Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is a single
        shingle, and a text with no words has fingerprint zero.
        """
        words = text.lower().split()
        shifted_words = (
            islice(words, offset, None)
            for offset in range(min(self.shingle_words, len(words)))
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest,
                map(b" ".join, zip(*shifted_words)),
                repeat(self.seed),
            ),
            "<u8",
        )
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * votes > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    documents: DataFrame,
    method: SimHash = SimHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's key, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Rows are grouped by text only,
    so duplicate rows are preserved, and a row with a null key gets its group's smallest key, or null if the group
    has none. Long texts are not truncated. Other columns are ignored, and an empty input gives an empty result.
    """
    members = _assign_components(documents, method, key, text)
    component_ids = members.groupBy("component").agg(
        F.min("identity.key").alias("component_id")
    )
    joined = skew_join(members, component_ids, ["component"])
    return joined.select(
        F.col("identity.key").alias(key), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: SimHash = SimHash(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all columns unchanged.

    The row with the smallest key is kept, with nulls last. Ties are broken by a hash of the text; among rows with
    the same key and text, an arbitrary one is kept.
    """
    representatives = (
        _assign_components(documents, method, key, text)
        .groupBy("component")
        .agg(F.min("identity").alias("identity"))
    )
    # Cast to the exact materialized type, including nullability, so the join reuses the deduplication shuffle.
    identity = _row_identity(key, text).cast(
        representatives.schema["identity"].dataType
    )
    packed = documents.select(identity.alias("identity"), F.struct("*").alias("row"))
    return (
        first_per_key(packed, ["identity"], [F.lit(0)])
        .join(representatives, "identity")
        .select("row.*")
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, method: SimHash = SimHash(), folder: str | None = None
) -> DataFrame:
    """Return one ``(source, target)`` row per pair of distinct ``fingerprint`` values within ``max_distance``.

    The result is backed by intermediate tables in ``folder``, which defaults to the shared working folder.
    """
    with_cells = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("cell", _grid_cell(method.segment_bits))
    )
    points = materialize(with_cells, folder)
    cells = materialize(
        points.groupBy("cell").agg(F.count("*").alias("residents")), folder
    )
    dense_cells = cells.selectExpr(
        "cell", f"ceil(residents / {method.tile_size}) AS tiles"
    ).filter("tiles > 1")
    dense_cells = materialize(dense_cells, folder)

    def with_tile(rows: DataFrame, cell_column: str, tile_expr: str) -> DataFrame:
        with_counts = skew_join(
            rows, dense_cells.toDF(cell_column, "tiles"), [cell_column], "left"
        ).fillna({"tiles": 1})
        return with_counts.withColumn(f"{cell_column}_tile", F.expr(tile_expr)).drop(
            "tiles"
        )

    all_tiles_expr = "explode(sequence(0, tiles - 1))"
    tile_pairs = with_tile(
        with_tile(_find_neighbour_cells(cells, method), "cell", all_tiles_expr),
        "other",
        all_tiles_expr,
    )
    tiled = with_tile(points, "cell", "pmod(xxhash64(fingerprint), tiles)").select(
        "cell", "cell_tile", "fingerprint"
    )
    return (
        tile_pairs.join(
            tiled.toDF("cell", "cell_tile", "source"), ["cell", "cell_tile"]
        )
        .join(tiled.toDF("other", "other_tile", "target"), ["other", "other_tile"])
        .filter(
            f"bit_count(source ^ target) <= {method.max_distance} AND (cell != other OR source < target)"
        )
        .select("source", "target")
    )


def _row_identity(key: str, text: str) -> Column:
    """Build a struct that identifies and orders rows. Unlike the key itself, it is never null."""
    key_is_null = named(key).isNull().alias("keyless")
    return F.struct(
        key_is_null,
        named(key).alias("key"),
        F.xxhash64(text_column(text)).alias("text_hash"),
    )


def _assign_components(
    documents: DataFrame, method: SimHash, key: str, text: str
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and connected ``component``, which is labelled by a fingerprint."""
    texts = documents.select(
        _row_identity(key, text).alias("identity"), named(text).alias("text")
    )
    fingerprints = map_texts(
        texts,
        "text",
        ["identity"],
        lambda batch: [[*map(method.fingerprint, batch)]],
        "fingerprint long",
    )
    with temporary_folder(documents.sparkSession, "simhash") as temp_folder:
        fingerprints = materialize(fingerprints, temp_folder)
        components = connected_components(
            find_near_duplicate_pairs(fingerprints, method, temp_folder)
        ).toDF("fingerprint", "component")
        members = skew_join(fingerprints, components, ["fingerprint"], "left")
        return materialize(
            members.withColumn("component", F.coalesce("component", "fingerprint"))
        )


def _grid_cell(segment_bits: int) -> Column:
    """Encode a fingerprint's grid cell as one integer by replacing each segment with its number of set bits."""
    mask = (1 << segment_bits) - 1
    counts = (
        f"(bigint(bit_count((fingerprint >>> {shift}) & {mask})) << {shift})"
        for shift in range(0, 64, segment_bits)
    )
    return F.expr(" | ".join(counts))


def _find_neighbour_cells(cells: DataFrame, method: SimHash) -> DataFrame:
    """Return occupied ``(cell, other)`` pairs within the Manhattan distance, plus self-pairs for multi-fingerprint cells."""
    half_distance = method.max_distance // 2
    # Each cell is a few bytes but explodes into dozens of rows, so input size must not determine the parallelism.
    partitioned = cells.repartition(
        int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions")), "cell"
    )
    left = _expand_cell_neighbourhoods(
        partitioned, method.max_distance - half_distance, method.segment_bits
    )
    right = _expand_cell_neighbourhoods(
        partitioned, half_distance, method.segment_bits
    ).toDF("other", "spot")
    cell_pairs = (
        left.join(right, "spot")
        .filter("cell < other")
        .select("cell", "other")
        .distinct()
    )
    return cell_pairs.union(
        cells.filter("residents > 1").selectExpr("cell", "cell AS other")
    )


def _expand_cell_neighbourhoods(
    cells: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Return a ``(cell, spot)`` row for every grid point within Manhattan distance ``radius`` of each cell."""
    moves = [
        (0, 0),
        *((shift, step) for shift in range(0, 64, segment_bits) for step in (-1, 1)),
    ]
    moves_expr = ", ".join(
        f"named_struct('axis', {shift}, 'step', {step})" for shift, step in moves
    )
    neighbours = cells.selectExpr("cell", "cell AS spot")
    for hop in range(radius):
        neighbours = (
            neighbours.selectExpr("*", f"inline(array({moves_expr}))")
            .selectExpr("*", f"(spot >>> axis) & {(1 << segment_bits) - 1} AS bits")
            .filter(f"bits + step BETWEEN 0 AND {segment_bits}")
            .selectExpr("cell", "spot ^ ((bits ^ (bits + step)) << axis) AS spot")
        )
        neighbours = neighbours.distinct() if hop else neighbours
    # Force a sort-merge join: the optimizer ignores generator fan-out and would broadcast based on the input size.
    return neighbours.hint("merge")
