"""Link all 64-bit fingerprints within a Hamming radius using a forest of BK-trees.

When the bits are split into radius + 1 blocks, matching fingerprints agree on at least one block
(the pigeonhole principle). Fingerprints are therefore sharded by block and block value. Oversized
shards are split recursively on their remaining bits, which bounds shard size and loses no matches.

Each shard is indexed as a BK-tree, where children are keyed by distance to their parent. By the
triangle inequality, a search only follows edges within the radius of the probe-to-parent distance.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from hopstrata.llm.rows import broadcast_if_small, nested_literal
from hopstrata.operators.joins import salted_join
from hopstrata.storage.workspace import materialize_to_parquet

MAX_SHARD_SIZE = 4096
_PROBES_PER_ROW = 512
_ALL_BITS = 2**64 - 1


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, max_shard_size: int = MAX_SHARD_SIZE
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting distinct ``fingerprint`` values within ``radius``.

    The edges give the same connected components as all matching pairs would, without enumerating
    every pair in a dense group. Trees are broadcast if their total node count is small and
    shuffled otherwise. Fingerprints that appear only in singleton shards are not indexed.
    """
    if not 0 <= radius < max_shard_size.bit_length():
        raise ValueError(
            "The radius must lie between 0 and the binary logarithm of the shard size"
        )

    @arrow_udf("array<struct<fingerprint: long, parent: int, distance: int>>")
    def build_trees(shards: pa.Array) -> pa.Array:
        node_type = pa.struct(
            {"fingerprint": pa.int64(), "parent": pa.int32(), "distance": pa.int32()}
        )
        return pa.array(
            [list(build_tree(shard.as_py())) for shard in shards], pa.list_(node_type)
        )

    @arrow_udf("array<struct<a: long, b: long>>")
    def search_trees(trees: pa.Array, probes: pa.Array) -> pa.Array:
        edges = [
            _find_spanning_edges(
                BkTree([tuple(n.values()) for n in tree.as_py()]), batch.as_py(), radius
            )
            for tree, batch in zip(trees, probes, strict=True)
        ]
        return pa.array(edges, pa.list_(pa.struct({"a": pa.int64(), "b": pa.int64()})))

    sharded = _assign_shards(fingerprints, radius, max_shard_size)
    sorted_fingerprints = sort_array(collect_set("fingerprint"))
    trees = sharded.groupBy("shard").agg(build_trees(sorted_fingerprints).alias("tree"))
    probe_bucket = pmod(xxhash64("fingerprint"), ceil(col("size") / _PROBES_PER_ROW))
    probes = sharded.groupBy("shard", probe_bucket).agg(
        sorted_fingerprints.alias("probes")
    )
    joined = probes.join(broadcast_if_small(trees, sharded.count()), "shard")
    return joined.select(inline(search_trees("tree", "probes")))


def build_tree(fingerprints: Sequence[int]) -> Iterator[tuple[int, int, int]]:
    """Yield a (fingerprint, parent index, distance to parent) node per distinct fingerprint."""
    children = {}
    yield fingerprints[0], -1, 0
    for index, fingerprint in enumerate(fingerprints[1:], 1):
        node = 0
        while node != index:
            edge = node, _hamming_distance(fingerprint, fingerprints[node])
            node = children.setdefault(edge, index)
        yield fingerprint, *edge


class BkTree:
    """A searchable BK-tree constructed from the output of ``build_tree``."""

    def __init__(self, nodes: Sequence[tuple[int, int, int]]):
        self.fingerprints = [fingerprint for fingerprint, _, _ in nodes]
        self.children = [{} for _ in nodes]
        for index, (_, parent, distance) in enumerate(nodes[1:], 1):
            self.children[parent][distance] = index

    def within(self, probe: int, radius: int) -> Iterator[int]:
        stack = [0]
        while stack:
            node = stack.pop()
            distance = _hamming_distance(probe, self.fingerprints[node])
            if distance <= radius:
                yield self.fingerprints[node]
            for edge_distance, child in self.children[node].items():
                if abs(edge_distance - distance) <= radius:
                    stack.append(child)


def _hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) & _ALL_BITS).bit_count()


def _find_spanning_edges(
    tree: BkTree, probes: Sequence[int], radius: int
) -> list[tuple[int, int]]:
    """Link each matched fingerprint to the smallest one in its component using union-find."""
    parents = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for probe in probes:
        for neighbour in tree.within(probe, radius):
            low, high = sorted((find_root(probe), find_root(neighbour)))
            if low != high:
                parents[high] = low
    return [(node, find_root(node)) for node in parents]


def _assign_shards(fingerprints: DataFrame, radius: int, max_size: int) -> DataFrame:
    """Return one row per ``fingerprint`` and shard, for shards of ``size`` 2 to ``max_size``."""
    mask, size = col("mask"), col("size")
    oversized, masks, levels = fingerprints.withColumn("mask", lit(0)), [0], []
    while masks:
        masks_by_parent = {parent: _refine_mask(parent, radius + 1) for parent in masks}
        child_masks = nested_literal(masks_by_parent, "map<string,array<long>>")[
            mask.cast("string")
        ]
        sharded = oversized.select("fingerprint", explode(child_masks).alias("mask"))
        if levels:
            # Deduplicate, since two oversized shards can produce the same child shard.
            sharded = sharded.distinct()
        sharded = sharded.withColumn(
            "shard", xxhash64(mask, mask.bitwiseAND(col("fingerprint")))
        )
        shard_sizes = (
            sharded.groupBy("shard").agg(count("*").alias("size")).filter(size > 1)
        )
        with_sizes = materialize_to_parquet(
            salted_join(sharded, shard_sizes, ["shard"])
        )
        levels.append(with_sizes.filter(size <= max_size))
        oversized = with_sizes.filter(size > max_size)
        masks = with_sizes.agg(collect_set(when(size > max_size, mask))).first()[0]
    return reduce(DataFrame.union, levels)


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Return ``mask`` combined with each block of its unset bits, as signed 64-bit integers."""
    unset_bits = [
        bit for bit in (*(1 << i for i in range(63)), -(1 << 63)) if not mask & bit
    ]
    return [mask + sum(unset_bits[block::num_blocks]) for block in range(num_blocks)]
