"""Approximate nearest neighbour search by cosine similarity, using a permutation index.

Based on Amato, Gennaro and Savino, "MI-File: Using Inverted Files for Scalable Approximate
Similarity Search" (2014). A vector is represented by its nearest pivots in order, and added to each
pivot's posting list with that pivot's position. A query scans the posting lists of its own nearest
pivots, ranks the candidates by Spearman's footrule, and reranks only the best by exact cosine.

The index is sharded by id hash, so many identical vectors do not create a hot posting list.
Each block of queries is searched against every shard, and only the top hits are shuffled.

Vectors that are null or zero, or have a null or non-finite component, are dropped, as are rows with
a null id or a dimension other than the most common one. Rows are deduplicated by id, keeping the
vector that sorts first. Only `vec_id` and `embedding` are read, and empty input gives empty output.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from cartwheel.llm.staging import staged
from cartwheel.llm.text import lengths_to_offsets
from cartwheel.session import get_shuffle_partitions

VECTORS_PER_SHARD = 8192
QUERIES_PER_BLOCK = 4096

_VECTOR_BATCH_SIZE = 1024
_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


class PermutationIndex(NamedTuple):
    """Unit-length `pivots`, and `entries` holding each vector's `permutation` and `shard`."""

    pivots: np.ndarray
    depth: int
    shards: int
    entries: DataFrame


def build_index(
    vectors: DataFrame,
    n_pivots: int = 1024,
    depth: int = 128,
    sample_size: int = 4096,
    vectors_per_shard: int = VECTORS_PER_SHARD,
) -> PermutationIndex:
    """Index every vector under its `depth` nearest pivots.

    Pivots are selected by farthest-first traversal of at most `sample_size` sampled vectors. If
    there are fewer than `n_pivots` distinct directions, the depth is reduced proportionally.
    """
    valid_df = staged(_clean_vectors(vectors), "vectors")
    dim_counts = valid_df.groupBy(size("embedding").alias("length")).count()
    dim, n_vectors = dim_counts.orderBy(desc("count"), "length").first() or (1, 0)
    valid_df = valid_df.filter(size("embedding") == dim)
    sample = (
        valid_df.orderBy(xxhash64("vec_id")).limit(sample_size).toArrow()["embedding"]
    )
    pivots = _select_pivots(_to_scaled_matrix(sample.combine_chunks(), dim), n_pivots)
    depth = min(len(pivots), math.ceil(depth * len(pivots) / n_pivots))
    n_shards = max(1, math.ceil(n_vectors / vectors_per_shard))
    entries = valid_df.withColumns(
        {
            "permutation": _permutation(pivots, depth),
            "shard": _hash_partition_id(n_shards),
        }
    )
    return PermutationIndex(pivots, depth, n_shards, staged(entries, "index"))


def nearest_neighbours(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 5,
    n_candidates: int = 384,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return the `rank`, `vec_id` and exact cosine `score` of the top `k` hits per `query_id`.

    In each shard, the `n_candidates` vectors with the lowest footrule distance are scored; raising
    it to the shard size makes the search exact. The vector with the query's own id is excluded, and
    ties go to the lower id. A query gets fewer than `k` rows only if there are too few vectors.
    """
    n_pivots, dim = index.pivots.shape
    depth = index.depth
    valid_queries = _clean_vectors(queries).filter(size("embedding") == dim)
    valid_queries = staged(
        valid_queries.withColumn("permutation", _permutation(index.pivots, depth)),
        "queries",
    )
    n_blocks = max(1, math.ceil(valid_queries.count() / queries_per_block))

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(block) and len(shard)):
            return _HITS_SCHEMA.empty_table()
        return _search_shard(
            block, shard.sort_by("vec_id"), n_pivots, k, max(k, n_candidates)
        )

    def replicate_and_group(df: DataFrame, key_col: str, n_copies: int):
        replicated = df.withColumn(
            key_col, explode(sequence(lit(0), lit(n_copies - 1)))
        )
        repartitioned = replicated.repartition(
            get_shuffle_partitions(df.sparkSession), "shard", "block"
        )
        return repartitioned.groupBy("shard", "block")

    query_groups = replicate_and_group(
        valid_queries.withColumn("block", _hash_partition_id(n_blocks)),
        "shard",
        index.shards,
    )
    hits = query_groups.cogroup(
        replicate_and_group(index.entries, "block", n_blocks)
    ).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class InvertedFile:
    """A shard's posting lists: for each pivot, the rows that list it and its position in each."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._size, self._depth = permutations.shape
        by_pivot = np.argsort(permutations.ravel(), kind="stable")
        split_points = lengths_to_offsets(
            np.bincount(permutations.ravel(), minlength=n_pivots)
        )[1:-1]
        self._rows = np.split(by_pivot // self._depth, split_points)
        self._positions = np.split(
            (by_pivot % self._depth).astype(np.int32), split_points
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return each row's footrule distance, ranking a missing pivot one past the last position.

        Every row starts at the distance between disjoint permutations, and each matching posting
        subtracts the reduction due to that shared pivot.
        """
        rows = [self._rows[pivot] for pivot in permutation]
        row_positions = np.concatenate(
            [self._positions[pivot] for pivot in permutation]
        )
        query_positions = np.repeat(
            np.arange(self._depth, dtype=np.int32), list(map(len, rows))
        )
        reductions = 2 * (self._depth - np.maximum(query_positions, row_positions))
        max_distance = self._depth * (self._depth + 1)
        return max_distance - np.bincount(
            np.concatenate(rows), reductions, self._size
        ).astype(np.int64)


def _search_shard(
    block: pa.Table, shard: pa.Table, n_pivots: int, k: int, n_candidates: int
) -> pa.Table:
    ids, vectors, permutations = _to_arrays(shard)
    inverted_file = InvertedFile(permutations, n_pivots)
    norms = np.linalg.norm(vectors, axis=1)
    hits = []
    for query_id, query, permutation in zip(*_to_arrays(block)):
        sort_keys = inverted_file.footrule(permutation) * len(ids) + np.arange(len(ids))
        candidates = np.argpartition(sort_keys, min(n_candidates, len(ids) - 1))[
            : n_candidates + 1
        ]
        candidates = candidates[ids[candidates] != query_id]
        # Unlike a matrix product, a row-wise sum gives identical vectors exactly equal scores.
        scores = (vectors[candidates] * query).sum(axis=1) / (
            norms[candidates] * np.linalg.norm(query)
        )
        top_k = np.lexsort((candidates, -scores))[:k]
        hits.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*hits)], schema=_HITS_SCHEMA
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda component: F.abs(component) < math.inf)
    is_nonzero = exists("embedding", lambda component: component != 0)
    return (
        vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to `n_pivots` distinct unit vectors by farthest-first traversal of the sample."""
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    selected = []
    max_similarity = np.full(len(unit_vectors), -1.0)
    while len(selected) < n_pivots and max_similarity.min(initial=1) < 1 - 1e-9:
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity,
            np.einsum("ij,j->i", unit_vectors, unit_vectors[selected[-1]]),
        )
    return unit_vectors[selected]


def _permutation(pivots: np.ndarray, depth: int) -> Column:
    """Return the indices of the `depth` pivots nearest to `embedding`, nearest first."""

    @arrow_udf("array<int>")
    def nearest_pivots(embeddings: pa.Array) -> pa.Array:
        vectors = _to_scaled_matrix(embeddings, pivots.shape[1])
        nearest = np.empty((len(vectors), depth), np.int32)
        for start in range(0, len(vectors), _VECTOR_BATCH_SIZE):
            chunk = slice(start, start + _VECTOR_BATCH_SIZE)
            nearest[chunk] = np.argsort(-vectors[chunk] @ pivots.T, axis=1)[:, :depth]
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * depth, nearest.ravel()
        )

    return nearest_pivots("embedding")


def _to_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    embeddings, permutations = (
        table[name].combine_chunks() for name in ("embedding", "permutation")
    )
    pivot_indices = permutations.flatten().to_numpy().reshape(len(table), -1)
    return (
        table["vec_id"].to_numpy(),
        _to_scaled_matrix(embeddings, len(embeddings[0])),
        pivot_indices,
    )


def _to_scaled_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two so squares cannot overflow."""
    vectors = embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, dim)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
