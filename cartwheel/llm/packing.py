"""Best-fit packing of documents into training sequences, with conflict constraints.

As in Ding et al., "Fewer Truncations Improve Language Modeling" (2024), only documents longer than
a sequence are split, and each piece goes into the fullest bin that has room. In addition, a bin
holds at most one piece per duplicate cluster, since duplicates would teach a model to copy, and a
limited number of pieces per source. Long pieces and those with many conflicts are placed first,
as in Muritiba et al., "Algorithms for the Bin Packing Problem with Conflicts" (2010).
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)
from pyspark.sql.types import StructType

from cartwheel.llm.text import words
from cartwheel.session import get_shuffle_partitions
from cartwheel.sources.scratch import materialize

# Large enough that best fit has small pieces to fill gaps with; larger shards gain little.
PIECES_PER_SHARD = 4096

_SHARD_SHIFT = 32

# Priority boost, as a fraction of bin capacity, for a piece that conflicts with every bin.
_CONFLICT_WEIGHT = 0.25


def pack_documents(
    documents: DataFrame,
    capacity: int = 2048,
    max_per_source: int | None = 4,
    size: Column | None = None,
    cluster: Column | None = None,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Pack documents into bins of `capacity` tokens, returning one row per document piece.

    Piece `piece_no` of `doc_id` has `n_tokens` tokens starting at `doc_offset`, and is placed in
    `bin_id` at `bin_offset`. A bin holds at most one piece per `cluster` and `max_per_source`
    pieces per `source`; None disables the source limit.

    `size` is a document's token count, by default its word count. `cluster` identifies its
    duplicate group, by default a case-insensitive hash of its words. Pieces are hash-partitioned
    into independently packed shards, which spreads a skewed source or cluster evenly.

    A document without tokens, such as a null text, gets one row with zero tokens and a null bin. A
    null source or cluster never conflicts, and null ids are passed through. Duplicate rows are all
    packed, distinguished by `copy_no`. Ties go to the lower id and the earlier bin, so the result
    does not depend on input order. Other columns are ignored; empty input gives empty output.
    """
    if capacity < 1 or (max_per_source is not None and max_per_source < 1):
        raise ValueError("capacity and per_source must be positive")
    pieces = materialize(
        _split_into_pieces(_measure_documents(documents, size, cluster), capacity),
        "pieces",
    )
    n_shards = max(1, math.ceil(pieces.count() / pieces_per_shard))
    sharded = pieces.withColumn("shard", pmod(xxhash64(*pieces.columns), lit(n_shards)))
    sort_keys = [(name, "ascending") for name in pieces.columns]

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = _sort_by_difficulty(shard.sort_by(sort_keys), capacity, max_per_source)
        first_bin_id = shard["shard"][0].as_py() << _SHARD_SHIFT
        sizes = [size for size in shard["n_tokens"].to_pylist() if size]
        sources = _to_bitmasks(shard["source"])
        clusters = _to_bitmasks(shard["cluster"])
        placements = list(best_fit(sizes, sources, clusters, capacity, max_per_source))
        null_padding = [None] * (len(shard) - len(placements))
        bin_ids = pa.array(
            [first_bin_id + bin_idx for bin_idx, _ in placements] + null_padding,
            pa.int64(),
        )
        offsets = pa.array(
            [offset for _, offset in placements] + null_padding, pa.int64()
        )
        return shard.append_column("bin_id", bin_ids).append_column(
            "bin_offset", offsets
        )

    output_schema = (
        StructType(list(sharded.schema)).add("bin_id", "long").add("bin_offset", "long")
    )
    # The rows are narrow but expensive to pack, so partitions must not be coalesced by size.
    repartitioned = sharded.repartition(
        get_shuffle_partitions(documents.sparkSession), "shard"
    )
    return (
        repartitioned.groupBy("shard")
        .applyInArrow(pack_shard, output_schema)
        .drop("shard")
    )


def best_fit(
    sizes: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    capacity: int,
    max_per_source: int | None,
) -> Iterator[tuple[int, int]]:
    """Yield each piece's bin index and offset. Sources and clusters are single-bit masks, or 0."""
    bins: list[_Bin] = []
    by_residual: list[tuple[int, int]] = []
    for size, source, cluster in zip(sizes, sources, clusters):
        for position in range(bisect_left(by_residual, (size, 0)), len(by_residual)):
            if bins[by_residual[position][1]].admits(source, cluster):
                residual, bin_idx = by_residual.pop(position)
                break
        else:
            residual, bin_idx = capacity, len(bins)
            bins.append(_Bin(max_per_source or 1))
        bins[bin_idx].add(source if max_per_source else 0, cluster)
        if residual > size:
            insort(by_residual, (residual - size, bin_idx))
        yield bin_idx, capacity - residual


class _Bin:
    """Bitmaps of a bin's sources and clusters. `sources[k]` marks sources with over k pieces."""

    def __init__(self, max_per_source: int):
        self.sources = [0] * max_per_source
        self.clusters = 0

    def admits(self, source: int, cluster: int) -> bool:
        return not (self.sources[-1] & source or self.clusters & cluster)

    def add(self, source: int, cluster: int) -> None:
        self.sources[sum(bool(level & source) for level in self.sources)] |= source
        self.clusters |= cluster


def _sort_by_difficulty(
    shard: pa.Table, capacity: int, max_per_source: int | None
) -> pa.Table:
    """Sort pieces by size plus weighted share of conflicting bins, descending; empty pieces last."""
    sizes = shard["n_tokens"].to_pylist()
    min_bins = max(1, math.ceil(sum(sizes) / capacity))
    conflict_counts = [
        cluster_count + source_count / (max_per_source or math.inf)
        for cluster_count, source_count in zip(
            _value_frequencies(shard["cluster"]), _value_frequencies(shard["source"])
        )
    ]
    priorities = [
        size and size / capacity + _CONFLICT_WEIGHT * n_conflicts / min_bins
        for size, n_conflicts in zip(sizes, conflict_counts)
    ]
    return shard.take(sorted(range(len(shard)), key=lambda row: -priorities[row]))


def _value_frequencies(column: pa.ChunkedArray) -> list[int]:
    """Return how often each row's value occurs in the column; 0 for null."""
    values = column.to_pylist()
    counts = Counter(value for value in values if value is not None)
    return [counts[value] for value in values]


def _to_bitmasks(values: pa.ChunkedArray) -> list[int]:
    """Map each distinct value in a shard to its own bit, so the bitmaps are exact; 0 for null."""
    codes = values.combine_chunks().dictionary_encode().indices.to_pylist()
    return [0 if code is None else 1 << code for code in codes]


def _measure_documents(
    documents: DataFrame, size: Column | None, cluster: Column | None
) -> DataFrame:
    if size is None:
        size = F.size(words("text"))
    if cluster is None:
        cluster = xxhash64(lower(array_join(words("text"), " ")))
    n_tokens = greatest(size.cast("long"), lit(0))
    return documents.select(
        "doc_id", "source", cluster.alias("cluster"), n_tokens.alias("size")
    )


def _split_into_pieces(doc_sizes: DataFrame, capacity: int) -> DataFrame:
    offsets = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(capacity))
    n_tokens = least(col("size") - col("doc_offset"), lit(capacity)).alias("n_tokens")
    return (
        doc_sizes.groupBy(*doc_sizes.columns)
        .count()
        .select("*", explode(sequence(lit(0), col("count") - 1)).alias("copy_no"))
        .select("*", posexplode(offsets).alias("piece_no", "doc_offset"))
        .select(
            "doc_id", "copy_no", "piece_no", "source", "cluster", "doc_offset", n_tokens
        )
    )
