"""Connected components and PageRank over edge lists."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    when,
)

from cartwheel.functions.ratios import coalesce_zero
from cartwheel.operators.combine import union_by_name
from cartwheel.operators.salting import with_group_aggregate
from cartwheel.sources.scratch import materialize, release

# Larger partitions merge more of each component without a shuffle. This many edges take 4 MB.
EDGES_PER_TASK = 250_000

# This many Arrow batches hold two million edges, or 32 MB.
_BATCHES_PER_BLOCK = 200

_STEPS_PER_CHECKPOINT = 10


def connected_components(
    links: DataFrame, src_col: str, dst_col: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each linked `node` with its `component`, identified by the component's minimum node.

    Each task first contracts its local edges into stars. Components that span tasks are then
    merged by the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). No step adds edges, and the number of steps grows only with the
    logarithm of the longest path.
    """
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    edges = materialize(links.select(*endpoints), "edges")
    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        stars = materialize(_build_local_stars(edges.coalesce(num_partitions)), "stars")
        release(edges)
        if _is_star_forest(stars):
            break
        large_star_edges = materialize(_large_star(stars), "edges")
        edges = materialize(_small_star(large_star_edges), "edges")
        release(stars, large_star_edges)
    roots = stars.select(col("low").alias("high"), "low").distinct()
    return stars.union(roots).toDF("node", "component")


def _build_local_stars(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node reachable within a block of one partition's edges."""

    def build_stars(edges: pa.Table) -> pa.RecordBatch:
        nodes, endpoints = np.unique(
            np.concatenate([edges["high"], edges["low"]]), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while (parent != parent[parent]).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        is_leaf = nodes != nodes[parent]
        return pa.record_batch({"high": nodes[is_leaf], "low": nodes[parent[is_leaf]]})

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, _BATCHES_PER_BLOCK)):
            yield build_stars(pa.Table.from_batches(block))

    return edges.mapInArrow(process_partition, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with the minimum of that node and its neighbours."""
    reversed_edges = edges.select(
        col("low").alias("node"), col("high").alias("neighbour")
    )
    with_lowest = _with_lowest_neighbour(
        reversed_edges, reversed_edges.union(edges.select("high", "low"))
    )
    return with_lowest.select(
        col("neighbour").alias("high"), least("node", "lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lower neighbours to the lowest of them."""
    lower_neighbours = edges.toDF("node", "neighbour").distinct()
    replacement = when(col("neighbour") == col("lowest"), col("node"))
    return (
        _with_lowest_neighbour(lower_neighbours, lower_neighbours)
        .select(
            replacement.otherwise(col("neighbour")).alias("high"),
            col("lowest").alias("low"),
        )
        .distinct()
    )


def _with_lowest_neighbour(edges: DataFrame, all_edges: DataFrame) -> DataFrame:
    """Add each node's `lowest` neighbour in `all_edges` to `edges`, which must be a subset of it."""
    return with_group_aggregate(
        edges,
        "node",
        "lowest",
        F.min,
        col("neighbour"),
        "neighbour",
        population=all_edges,
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter((col("is_high") == 1) & (col("n") > 1)).isEmpty()


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each `node` with its `incoming_weight` and converged PageRank `score`; scores sum to 1.

    `links` has a `source`, a `target` and a positive `weight`. Every node must occur as a target;
    a row with a null source declares a node without adding an edge.

    Each iteration is one join and one sum. Scores are checkpointed every few iterations, replacing
    the previous checkpoint, until the L1 change between checkpoints is at most `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    nodes, transitions = _nodes_and_transitions(links, damping)
    num_nodes = max(nodes.count(), 1)
    ranks = materialize(
        nodes.withColumns({"score": lit(1 / num_nodes), "moved": lit(1.0)}), "ranks"
    )
    while True:
        delta, total_score, non_dangling_score = ranks.agg(
            coalesce_zero(F.sum("moved")),
            F.sum("score"),
            coalesce_zero(F.sum(when(col("outgoing_weight") > 0, col("score")))),
        ).first()
        if delta <= tolerance:
            release(nodes, transitions)
            return ranks.select(
                "node", "incoming_weight", (col("score") / total_score).alias("score")
            )
        # A stale teleport term only rescales the fixed point, so reuse it until the next checkpoint.
        scores = ranks.select("node", "score")
        teleport = (total_score - damping * non_dangling_score) / num_nodes
        for _ in range(_STEPS_PER_CHECKPOINT):
            contributions = transitions.join(
                scores.toDF("source", "score"), "source"
            ).groupBy("node")
            scores = contributions.agg(
                (F.sum(col("score") * col("chance")) + teleport).alias("score")
            )
        joined = ranks.withColumnRenamed("score", "before").join(scores, "node")
        updated = joined.withColumn("moved", F.abs(col("score") - col("before")))
        prev_ranks = ranks
        ranks = materialize(updated.drop("before"), "ranks")
        release(prev_ranks)


def _nodes_and_transitions(
    links: DataFrame, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return node weights and damped transition probabilities (`chance`) from `source` to `node`."""
    edge_weights = links.groupBy("source", col("target").alias("node")).sum("weight")
    adjacency = materialize(edge_weights.toDF("source", "node", "weight"), "links")
    edges = adjacency.filter(col("source").isNotNull())
    incoming = when(col("source").isNotNull(), col("weight"))
    weights = union_by_name(
        adjacency.select("node", incoming.alias("incoming_weight")),
        edges.select(
            col("source").alias("node"), col("weight").alias("outgoing_weight")
        ),
    )
    sums = [
        coalesce_zero(F.sum(name)).alias(name)
        for name in ("incoming_weight", "outgoing_weight")
    ]
    nodes = materialize(weights.groupBy("node").agg(*sums), "nodes")

    probability = (damping * col("weight") / col("outgoing_weight")).alias("chance")
    outgoing_edges = edges.join(nodes.withColumnRenamed("node", "source"), "source")
    # Zero-probability self-loops keep nodes without incoming edges in every iteration.
    self_loops = nodes.select(col("node").alias("source"), "node", lit(0.0))
    transitions = materialize(
        outgoing_edges.select("source", "node", probability).union(self_loops), "moves"
    )
    release(adjacency)
    return nodes, transitions
