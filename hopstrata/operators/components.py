"""Connected components by randomised contraction.

Each iteration merges every node into the known reachable node with the smallest hash. Even with
only direct neighbours, this removes a constant fraction of the nodes for any graph topology, so
long chains also converge in a logarithmic number of progressively smaller iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). Here each task
also computes local components over up to a million edges at a time, avoiding most later iterations.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from hopstrata.operators.joins import salted_join
from hopstrata.storage.workspace import materialize_to_parquet

_BATCHES_AT_A_TIME = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the edges (``a``, ``b``) to a representative node, its ``component``.

    Node ids may be numbers or strings. Nodes with only self-loops are excluded.
    """
    merge_mappings = []
    edges = _store(edges)
    while not edges.isEmpty():
        merge_mappings.append(
            materialize_to_parquet(
                _choose_merge_targets(edges, seed=len(merge_mappings))
            )
        )
        edges = _store(
            _relabel_nodes(
                _relabel_nodes(edges, "a", merge_mappings[-1]), "b", merge_mappings[-1]
            )
        )

    components = (
        merge_mappings.pop() if merge_mappings else edges.toDF("node", "component")
    )
    for mapping in reversed(merge_mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def with_component(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each node in ``node_col``. An isolated node is its own component."""
    self_labeled = df.withColumn("component", col(node_col))
    return _relabel_nodes(self_labeled, "component", connected_components(edges))


def _store(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, drop self-loops and materialize the result to Parquet."""
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize_to_parquet(ordered.filter(col("a") != col("b")).distinct())


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into in this iteration."""

    def find_local_roots(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        indices = encoded.indices.to_numpy()
        nodes = encoded.dictionary
        ranks = np.empty(len(nodes), np.int64)
        ranks[indices] = np.concatenate([batch["a_rank"], batch["b_rank"]])
        rank_order = np.argsort(ranks)
        a, b = np.argsort(rank_order)[indices].reshape(2, -1)

        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        columns = [
            nodes.take(rank_order),
            ranks[rank_order[root]],
            nodes.take(rank_order[root]),
        ]
        return pa.record_batch(columns, ["node", "rank", "root"])

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            find_local_roots,
            map(pa.concat_batches, batched(batches, _BATCHES_AT_A_TIME)),
        )

    ranked_edges = edges.withColumns(
        {f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    schema = ranked_edges.select("a", "a_rank", "b").toDF("node", "rank", "root").schema
    roots = ranked_edges.mapInArrow(contract_partition, schema)
    return roots.groupBy("node").agg(min_by("root", "rank").alias("component"))


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its target in ``mapping``, if it has one."""
    joined = salted_join(df, mapping.toDF(node_col, "_target"), [node_col], "left")
    return joined.withColumn(node_col, coalesce("_target", node_col)).drop("_target")
