"""Connected components of an edge list ``(source, target)``.

Each task first contracts its own edges into a star forest, leaving about one edge per node per task. The stars are
then merged by alternating large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", 2014). The number of steps is logarithmic in the chain length. No step collects all neighbours of a
node, so high-degree nodes are safe.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotmill.files import temporary_folder
from slotmill.functions.shipping import pickle_module_by_value
from slotmill.operators.evaluation import materialize
from slotmill.operators.joins import skew_join

pickle_module_by_value(__name__)

EDGES_PER_CONTRACTION = 2_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)``, where each component is identified by its smallest node."""
    endpoints = edges.selectExpr("source AS node", "target AS parent")
    with temporary_folder(edges.sparkSession, "components") as temp_dir:
        stars = materialize(
            endpoints.mapInArrow(_contract_edges, endpoints.schema), temp_dir
        )
        parent_edges = stars.filter("node != parent")
        while not _is_star_forest(parent_edges):
            parent_edges = materialize(_small_star(_large_star(parent_edges)), temp_dir)
        nodes = stars.filter("node = parent").union(parent_edges)
        return materialize(
            nodes.groupBy("node").agg(F.expr("min(parent) AS component"))
        )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a task's edges into star forests in bounded chunks, as a map-side combine."""
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= EDGES_PER_CONTRACTION:
            yield _build_star_forest(pa.Table.from_batches(buffer))
            buffer, num_rows = [], 0
    if num_rows:
        yield _build_star_forest(pa.Table.from_batches(buffer))


def _build_star_forest(edges: pa.Table) -> pa.RecordBatch:
    """Run union-find: link each edge's larger endpoint to the smaller and compress paths until all are self-loops."""
    nodes = pc.unique(
        pa.chunked_array(edges["node"].chunks + edges["parent"].chunks)
    ).sort()
    endpoints = np.stack(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
    return pa.record_batch({"node": nodes, "parent": nodes.take(parent)})


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents or is both a child and a parent."""
    node_parents = edges.selectExpr(
        "stack(2, node, parent, parent, parent) AS (node, parent)"
    )
    return (
        not node_parents.groupBy("node")
        .agg(F.expr("min(parent) != max(parent) AS torn"))
        .filter("torn")
        .take(1)
    )


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.expr("min(parent) AS smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, ["parent"], "left")
    return joined.selectExpr("node", "coalesce(smallest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node, and all of its other parents, to its smallest parent."""
    joined = skew_join(edges, _smallest_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    ).distinct()
