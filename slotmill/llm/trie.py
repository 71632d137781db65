"""Build a prefix trie of conversations to find shared leading turns and measure prefix cache savings.

Conversations are sorted by their turn digests, so those with a common prefix are adjacent. Each has an edge to its
predecessor, whose depth is the length of their longest common prefix. Each task runs union-find over the edges of a
sorted run, deepest first, and the merges create branching nodes. Nodes entirely within a run are then complete. The
rest form two paths along the run's boundaries, and these *open* nodes are merged with those of other runs.

A conversation does not have to fit in one row. Each is chunked into *bands* of turns, and a band is linked to its
prefix by its *stem*, a hash of all preceding turns. Bands and runs only partition the work; their sizes never affect
the result.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored. Turns are
ordered by ``turn``, nulls first, with ties broken by digest. Duplicate rows count as separate turns. A null role or
text is treated as empty, and rows with a null ``conv_id`` are dropped. Texts of any length are hashed in full on the
map side and are never shuffled. Empty input produces no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import accumulate, batched, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from slotmill.files import temporary_folder
from slotmill.functions.shipping import pickle_module_by_value
from slotmill.llm.batches import slice_batches
from slotmill.operators.evaluation import materialize, save_with_metrics
from slotmill.operators.joins import skew_join
from slotmill.operators.ordered import number_rows, with_previous

pickle_module_by_value(__name__)

BAND_TURNS = 256
RUN_TURNS = 50_000
_DIGEST_BYTES = 16
_SORT_COLUMNS = ["stem", "path", "conv_id"]
# A node's partial aggregates from one run. Open nodes have a key. ``forks`` (leaf count minus one) is additive.
_PARTIAL_NODE_SCHEMA = (
    "key binary, parent_key binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint,"
    " n_children bigint, forks bigint, saved_bytes bigint, ending array<bigint>, is_stem boolean"
)


@dataclass(frozen=True)
class Trie:
    """A trie with one node per distinct turn prefix, identified by its ``depth`` and smallest member ``conv_id``.

    ``nodes`` also has ``parent_conv_id``, ``n_convs``, ``n_children`` and two subtree totals: ``n_leaves`` and
    ``saved_bytes``, the text bytes saved by storing each of the subtree's turns once. In ``endings``, ``members`` holds
    the IDs of the conversations that end at a node, as ascending, non-overlapping lists of bounded length.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the sorted, comma-separated IDs that end at each node.

        SHA-256 cannot be parallelized, so the lists are serialized in parallel and then hashed incrementally.
        """
        keys = ["conv_id", "depth"]
        serialized = self.endings.selectExpr(
            *keys, "members[0] AS first", "binary(array_join(members, ',')) AS ids"
        )
        ordered = (
            serialized.repartition(*keys)
            .sortWithinPartitions(*keys, "first")
            .drop("first")
        )
        digests = ordered.mapInArrow(
            _digests, "conv_id bigint, depth bigint, ends_sha256 string"
        )
        return self.nodes.join(digests, keys, "left").fillna(
            hashlib.sha256().hexdigest(), "ends_sha256"
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    band_turns: int = BAND_TURNS,
    run_turns: int = RUN_TURNS,
) -> Trie:
    """Build the trie of all conversations in ``turns``. IDs found only in ``conversations`` end at the root."""
    with temporary_folder(turns.sparkSession, "trie") as temp_dir:
        raw_bands = _build_bands(turns, conversations, band_turns, temp_dir)
        bands, metrics = save_with_metrics(
            partial(materialize, within=temp_dir), raw_bands, last_band="max(band)"
        )
        build_partials = partial(
            _build_partial_tries,
            band_turns=band_turns,
            run_turns=run_turns,
            steps=temp_dir,
        )
        bands = bands.selectExpr("*", "0L AS forks", "0L AS saved_bytes")
        if metrics["last_band"]:
            bands = _with_subtree_totals(
                bands,
                build_partials(bands.where("band > 0")).where("is_stem"),
                band_turns,
            )
        return _merge_partial_tries(materialize(build_partials(bands)))


def _build_bands(
    turns: DataFrame, conversations: DataFrame | None, band_turns: int, steps: str
) -> DataFrame:
    """Return one row per band with its turn digests (``path``), turn ``sizes``, ``stem`` and ``next_stem``."""
    role = "coalesce(string(role), '')"
    text = "coalesce(string(text), '')"
    hashed_turns = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        f"left(sha2(concat(octet_length({role}), ':', {role}, {text}), 256), {2 * _DIGEST_BYTES}) AS digest",
        f"octet_length({text}) AS size",
        "monotonically_increasing_id() AS row",
    )
    numbered = number_rows(
        materialize(hashed_turns, steps), ["conv_id"], ["turn", "digest", "row"], steps
    )
    if conversations is not None:
        conv_ids = conversations.selectExpr("bigint(conv_id) AS conv_id").dropna()
        numbered = numbered.unionByName(conv_ids, allowMissingColumns=True)
    grouped = numbered.groupBy(
        "conv_id", F.expr(f"coalesce((position - 1) DIV {band_turns}, 0) AS band")
    )
    sorted_turns_sql = "sort_array(collect_list(struct(position, digest, size)) FILTER (WHERE position IS NOT NULL))"
    bands = grouped.agg(F.expr(f"{sorted_turns_sql} AS said")).selectExpr(
        "conv_id",
        "band",
        "unhex(array_join(said.digest, '')) AS path",
        "said.size AS sizes",
    )
    window = Window.partitionBy("conv_id").orderBy("band")
    running_hashes = [
        F.hex(F.bit_xor(F.xxhash64(F.lit(salt), "band", "path")).over(window))
        for salt in range(2)
    ]
    hashed_bands = bands.withColumn(
        "next_stem",
        F.unhex(F.concat(*[F.lpad(col, 16, "0") for col in running_hashes])),
    )
    stem = F.coalesce(F.lag("next_stem").over(window), F.lit(b""))
    return hashed_bands.withColumns(
        {"stem": stem, "is_last": F.lead("band").over(window).isNull()}
    )


def _with_subtree_totals(
    bands: DataFrame, stem_nodes: DataFrame, band_turns: int
) -> DataFrame:
    """Add each stem's subtree totals to the earlier bands of one member, so they propagate to all ancestors."""
    subtree_totals = stem_nodes.selectExpr(
        "conv_id", f"depth DIV {band_turns} - 1 AS band", "forks", "saved_bytes"
    )
    reverse_window = Window.partitionBy("conv_id").orderBy(F.desc("band"))
    combined = bands.unionByName(subtree_totals, allowMissingColumns=True)
    summed = combined.withColumns(
        {name: F.sum(name).over(reverse_window) for name in ("forks", "saved_bytes")}
    )
    return summed.where("path IS NOT NULL")


def _build_partial_tries(
    bands: DataFrame, band_turns: int, run_turns: int, steps: str
) -> DataFrame:
    """Sort the bands and build a forest for each run of consecutive rows."""
    schema = to_arrow_schema(StructType.fromDDL(_PARTIAL_NODE_SCHEMA))

    def build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(
            batches, lambda batch: pc.list_value_length(batch["sizes"]), run_turns
        ):
            rows = [
                row
                for run in _runs(chunk.to_pylist())
                for row in _parts(_build_forest(run), band_turns)
            ]
            yield pa.record_batch([*map(pa.array, zip(*rows), schema.types)], schema)

    return with_previous(bands, [], _SORT_COLUMNS, "previous", steps).mapInArrow(
        build_forests, _PARTIAL_NODE_SCHEMA
    )


def _merge_partial_tries(partials: DataFrame) -> Trie:
    """Aggregate each open node's partial rows and propagate its ``conv_id`` to its children and endings."""
    sum_exprs = [
        F.expr(f"sum(if(is_stem, 0, {name})) AS {name}")
        for name in ("n_convs", "forks", "saved_bytes")
    ]
    min_exprs = [
        F.min(name).alias(name)
        for name in ("parent_key", "conv_id", "depth", "parent_conv_id")
    ]
    open_nodes = partials.where("key IS NOT NULL").groupBy("key")
    merged = materialize(
        open_nodes.agg(*sum_exprs, *min_exprs, F.sum("n_children").alias("n_children"))
    )

    def resolve(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
        id_lookup = merged.selectExpr(f"key AS {key_col}", f"conv_id AS {id_col}")
        unresolved = df.where(f"{key_col} IS NOT NULL").drop(id_col)
        return df.where(f"{key_col} IS NULL").unionByName(
            skew_join(unresolved, id_lookup, [key_col])
        )

    nodes = resolve(
        partials.where("key IS NULL").select(*merged.columns).union(merged),
        "parent_key",
        "parent_conv_id",
    )
    endings = resolve(
        partials.where("size(ending) > 0").select("key", "conv_id", "depth", "ending"),
        "key",
        "conv_id",
    )
    counts = ("n_convs", "n_children", "forks + 1 AS n_leaves", "saved_bytes")
    return Trie(
        nodes.selectExpr("conv_id", "depth", "parent_conv_id", *counts),
        endings.selectExpr("conv_id", "depth", "ending AS members"),
    )


@dataclass(slots=True)
class _Node:
    """A leaf or branching node with its subtree totals. ``band`` is any band that passes through the node."""

    band: dict
    depth: int
    first: float = float("inf")
    members: int = 0
    edges: int = 0
    leaves: int = 0
    shared_bytes: int = 0
    children: int = 0
    began_earlier: bool = False
    is_open: bool = False
    is_leaf: bool = False
    ending: list[int] = field(default_factory=list)
    parent: _Node | None = None

    def take(self, other: _Node) -> None:
        """Merge another component into this node: as a child if it is deeper, otherwise as part of the same node."""
        self.first = min(self.first, other.first)
        self.members += other.members
        self.edges += other.edges
        self.leaves += other.leaves - self.is_leaf
        self.shared_bytes += other.shared_bytes
        self.began_earlier |= other.began_earlier
        self.is_open |= other.is_open
        if other.depth == self.depth:
            self.ending += other.ending
            other.members = 0
        else:
            self.children += not other.began_earlier
            self.is_leaf, other.parent = False, self


def _runs(bands: list[dict]) -> Iterator[list[dict]]:
    """Split a task's rows into runs that are consecutive in the global sort order."""
    start = 0
    for i in range(1, len(bands) + 1):
        if i == len(bands) or bands[i]["previous"] != {
            name: bands[i - 1][name] for name in _SORT_COLUMNS
        }:
            yield bands[start:i]
            start = i


def _common_prefix_depth(left: dict, right: dict) -> int:
    """Return the number of leading turns two bands share, or -1 if their stems differ."""
    if left["stem"] != right["stem"]:
        return -1
    width = min(len(left["path"]), len(right["path"]))
    diff_bits = int.from_bytes(left["path"][:width]) ^ int.from_bytes(
        right["path"][:width]
    )
    return (8 * width - diff_bits.bit_length()) // (8 * _DIGEST_BYTES)


def _build_forest(run: list[dict]) -> list[_Node]:
    """Build a run's forest using union-find over its edges.

    The preceding band is added as a placeholder with no members, to include the edge across the run boundary.
    """
    nodes = []
    if previous := run[0]["previous"]:
        depth = len(previous["path"]) // _DIGEST_BYTES
        nodes.append(
            _Node(
                run[0], depth, leaves=1, began_earlier=True, is_open=True, is_leaf=True
            )
        )
    for band in run:
        band["bytes_to"] = [0, *accumulate(band["sizes"])]
        subtree_stats = {
            "leaves": 1 + band["forks"],
            "shared_bytes": band["saved_bytes"],
            "is_leaf": True,
        }
        ending = [band["conv_id"]] if band["is_last"] else []
        nodes.append(
            _Node(
                band,
                len(band["sizes"]),
                band["conv_id"],
                members=1,
                ending=ending,
                **subtree_stats,
            )
        )
    nodes[-1].is_open = True

    bands = [previous, *run] if previous else run
    edges = [
        (_common_prefix_depth(bands[i - 1], bands[i]), i) for i in range(1, len(bands))
    ]
    subtree_roots = list(nodes)
    parents = list(range(len(nodes)))

    def find(i: int) -> int:
        while parents[i] != i:
            parents[i] = i = parents[parents[i]]
        return i

    for depth, i in sorted(
        (edge for edge in edges if edge[0] >= 0), key=lambda edge: -edge[0]
    ):
        left, right = find(i - 1), find(i)
        if subtree_roots[left].depth > depth:
            nodes.append(_Node(bands[i], depth))
            nodes[-1].take(subtree_roots[left])
            subtree_roots[left] = nodes[-1]
        subtree_roots[left].take(subtree_roots[right])
        subtree_roots[left].edges += 1
        subtree_roots[left].shared_bytes += bands[i]["bytes_to"][depth]
        parents[right] = left
    return [node for node in nodes if node.members]


def _parts(forest: list[_Node], band_turns: int) -> Iterator[tuple]:
    """Yield a ``_PARTIAL_NODE_SCHEMA`` row for each node and each single-child node between it and its parent."""

    def get_merge_key(node: _Node, depth: int) -> bytes | None:
        if depth in (0, band_turns):
            return node.band["next_stem" if depth else "stem"]
        if node.is_open:
            prefix = (
                node.band["stem"] + b":" + node.band["path"][: depth * _DIGEST_BYTES]
            )
            return hashlib.blake2b(prefix, digest_size=_DIGEST_BYTES).digest()
        return None

    for node in forest:
        min_depth = node.parent.depth + 1 if node.parent else 0
        band_offset = node.band["band"] * band_turns
        for depth in range(min_depth, node.depth + 1):
            parent = node if depth > min_depth else node.parent
            yield (
                get_merge_key(node, depth),
                parent and get_merge_key(parent, depth - 1),
                node.first,
                band_offset + depth,
                parent and parent.first,
                node.members,
                node.children if depth == node.depth else int(not node.began_earlier),
                node.leaves - 1,
                node.shared_bytes
                - node.edges * node.band["bytes_to"][max(0, depth - 1)],
                node.ending if depth == node.depth else [],
                depth == 0 < band_offset,
            )


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_ids(node_rows: Iterable[tuple]) -> str:
        hasher = hashlib.sha256()
        for i, (_, _, ids) in enumerate(node_rows):
            hasher.update(b"," + ids if i else ids)
        return hasher.hexdigest()

    chunks = slice_batches(batches, lambda batch: pc.binary_length(batch["ids"]))
    rows = (row for chunk in chunks for row in zip(*chunk.to_pydict().values()))
    nodes = (
        (*node_key, hash_ids(node_rows))
        for node_key, node_rows in groupby(rows, lambda row: row[:2])
    )
    for group in batched(nodes, 10_000):
        yield pa.record_batch(
            [*map(pa.array, zip(*group))], ["conv_id", "depth", "ends_sha256"]
        )
