"""Approximate nearest neighbour search by inner product, using learned binary codes.

Queries are broadcast in size-limited blocks, so the indexed table is never shuffled. Each task
processes its partition one shard at a time. It retrieves candidates within the Hamming radius
needed to enter a query's current top-k, and scores only those in double precision.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    desc,
    exists,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from hopstrata.llm.multi_index import (
    SUBSTRINGS,
    MultiIndex,
    encode,
    hamming_radius,
    learn_rotation,
)
from hopstrata.llm.rows import hash_sample
from hopstrata.storage.workspace import new_scratch_path, materialize_to_parquet

SHARD_ROWS = 16_384

# Per-task memory budget for one block of query vectors and their top-k results.
QUERY_BLOCK_BYTES = 32 * 2**20

_CANDIDATE_SCHEMA = "query int, query_id long, vec_id long, score double"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class HashIndex:
    """Materialised ``rows`` (``vec_id``, ``embedding``, ``code``) and their encoding ``rotation``.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or
    non-finite value. Shorter vectors are zero-padded. Other columns are ignored.
    """

    rows: DataFrame
    rotation: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, sample_size: int = 4096) -> Self:
        """Build the index, learning the rotation from ``sample_size`` rows sampled by hash."""
        valid_df = _filter_valid_vectors(vectors)
        dimensions = valid_df.agg(F.max(size("embedding"))).first()[0] or 1
        valid_df = _resize_vectors(valid_df, dimensions)
        sample = hash_sample(valid_df, valid_df.columns, sample_size).toArrow()
        matrix = _to_matrix(sample["embedding"].combine_chunks(), dimensions)
        rotation = learn_rotation(matrix if len(matrix) else np.ones((1, dimensions)))

        @arrow_udf("binary")
        def encode_udf(embeddings: pa.Array) -> pa.Array:
            codes = encode(_to_matrix(embeddings, dimensions), rotation)
            return pa.array(map(np.ndarray.tobytes, codes), pa.binary())

        return cls(
            materialize_to_parquet(
                valid_df.withColumn("code", encode_udf("embedding"))
            ),
            rotation,
        )

    def search(
        self,
        queries: DataFrame,
        neighbours: int = 20,
        slack: float = 1.5,
        block_bytes: int = QUERY_BLOCK_BYTES,
    ) -> DataFrame:
        """Return each distinct query's top-k as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Rows with the query's own id are excluded; other duplicates count separately. Ties are
        broken by lowest id. ``slack`` widens the radius by that many standard deviations: at 1.5,
        the k-th true neighbour is found with over 93% probability, and recall is higher for closer
        neighbours.
        """
        spark = queries.sparkSession
        dimensions = len(self.rotation)
        unique_queries = materialize_to_parquet(
            _filter_valid_vectors(
                _resize_vectors(_filter_valid_vectors(queries), dimensions)
            ).distinct()
        )
        num_blocks = -(
            -unique_queries.count() * 8 * (dimensions + 2 * neighbours) // block_bytes
        )
        rank_window = Window.partitionBy("query").orderBy(desc("score"), "vec_id")
        paths = [new_scratch_path(spark, "neighbours") for _ in range(num_blocks)]
        for block_id, path in enumerate(paths):
            in_block = (
                pmod(xxhash64("vec_id", "embedding"), lit(num_blocks)) == block_id
            )
            ids, vectors = (
                c.combine_chunks()
                for c in unique_queries.filter(in_block).toArrow().columns
            )
            matrix = _to_matrix(vectors, dimensions)
            codes = encode(matrix, self.rotation)
            block = spark.sparkContext.broadcast((ids.to_numpy(), matrix, codes))
            candidates = self.rows.mapInArrow(
                partial(_search_partition, block, neighbours, slack), _CANDIDATE_SCHEMA
            )
            ranked = candidates.withColumn("rank", row_number().over(rank_window))
            ranked.filter(col("rank") <= neighbours).drop("query").write.parquet(path)
            block.destroy()
        return spark.read.schema(_RESULT_SCHEMA).parquet(*paths)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    return typed_df.filter(isnotnull("vec_id") & is_finite & is_nonzero)


def _resize_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    padding = array_repeat(lit(0.0), dimensions - size("embedding"))
    return vectors.withColumn(
        "embedding", F.slice(concat("embedding", padding), 1, dimensions)
    )


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, dimensions)


class _Shard:
    def __init__(self, rows: pa.RecordBatch, dimensions: int):
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_matrix(rows["embedding"], dimensions)
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), "<u2")
        self.index = MultiIndex(codes.reshape(-1, SUBSTRINGS))
        norms = np.linalg.norm(self.vectors, axis=1)
        self.shortest = norms.min()
        self.longest = norms.max()


class _QueryState:
    """A query and its running top-k results, sorted by descending score."""

    def __init__(
        self, query_id: int, vector: np.ndarray, code: np.ndarray, k: int, slack: float
    ):
        self.own_id = query_id
        self.vector = vector
        self.code = code
        self.most = k
        self.slack = slack
        self.norm = np.linalg.norm(vector)
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def visit(self, shard: _Shard) -> None:
        for candidates in shard.index.within(self.code, partial(self._radius, shard)):
            # Unlike matmul, einsum gives bitwise-identical scores for identical vectors.
            scores = np.einsum(
                "ij,j->i", shard.vectors.take(candidates, axis=0), self.vector
            )
            ids = shard.ids.take(candidates)
            if (
                is_eligible := (scores >= self._score_to_beat()) & (ids != self.own_id)
            ).any():
                ids = np.concatenate([self.ids, ids[is_eligible]])
                scores = np.concatenate([self.scores, scores[is_eligible]])
                top_k = np.lexsort([ids, -scores])[: self.most]
                self.ids, self.scores = ids[top_k], scores[top_k]

    def _score_to_beat(self) -> float:
        return self.scores[-1] if len(self.scores) == self.most else -np.inf

    def _radius(self, shard: _Shard) -> int:
        """Return the radius for the widest angle at which a shard vector could enter the top-k."""
        threshold = self._score_to_beat()
        norm = shard.longest if threshold > 0 else shard.shortest
        return hamming_radius(threshold / self.norm / norm, self.slack)


def _search_partition(
    block: Broadcast, neighbours: int, slack: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ids, vectors, codes = block.value
    states = [
        _QueryState(*query, neighbours, slack)
        for query in zip(ids, vectors, codes, strict=True)
    ]
    for batch in batches:
        for offset in range(0, len(batch), SHARD_ROWS):
            shard = _Shard(batch.slice(offset, SHARD_ROWS), vectors.shape[1])
            for state in states:
                state.visit(shard)
    query_idx = np.repeat(
        np.arange(len(ids), dtype=np.int32), [len(state.ids) for state in states]
    )
    if len(query_idx):
        vec_ids = np.concatenate([state.ids for state in states])
        scores = np.concatenate([state.scores for state in states])
        yield pa.record_batch(
            {
                "query": query_idx,
                "query_id": ids[query_idx],
                "vec_id": vec_ids,
                "score": scores,
            }
        )
