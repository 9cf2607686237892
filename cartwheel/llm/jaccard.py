"""Exact Jaccard similarity self-join on word shingles, using adaptive multi-match prefix filtering.

Based on Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). Each distinct set is indexed
by its rarest shingles, and the prefix is extended where that lowers the cost. Two sets are compared
only if they co-occur in correspondingly many posting lists and pass the size and positional filters.

A cluster of near-duplicates puts all its members in the same posting lists. When grouping
documents, each member of a long list is therefore first compared with the list's leader only. Pairs
connected by this pass are skipped, and the rest are joined in blocks, so no match is missed.

In all functions, rows with a null id, null text or no words match nothing. Rows that share an id
are treated as one document, which can match on any of their texts. The threshold is inclusive. Only
`doc_id` and `text` are used for matching, and empty input gives empty output.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from cartwheel.llm.shingles import shingle_overlap, build_signatures
from cartwheel.llm.staging import staged
from cartwheel.llm.text import text_or_empty
from cartwheel.operators.combine import broadcast_if_small, semi_join
from cartwheel.operators.graph import connected_components
from cartwheel.operators.salting import with_group_aggregate

# Posting lists up to this length are joined directly; longer ones are split into blocks.
MAX_SHORT_LIST_SIZE = 16
POSTINGS_PER_BLOCK = 1024

# Long lists are split by set size, with this many bands across the sizes that can match one set.
_BANDS = 8


def similarity_groups(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's lowest id)."""
    prefix_join = _PrefixJoin(documents, width, threshold)
    leader_edges = prefix_join.verified(prefix_join.leader_meetings()).select(
        "id", "other_id"
    )
    groups = connected_components(leader_edges, "id", "other_id")
    remaining_edges = prefix_join.verified(prefix_join.all_meetings(groups)).select(
        "id", "other_id"
    )
    components = connected_components(
        prefix_join.copies.union(leader_edges).union(remaining_edges), "id", "other_id"
    )
    return prefix_join.sets.join(components, col("id") == col("node"), "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("component", "id").alias("component_id"),
    )


def similar_pairs(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents with duplicate sets.

    The first DataFrame has `doc_id`, a higher `other_id` and their `similarity`; each set is
    represented by its lowest id. The second maps each duplicate's `doc_id` to that
    `representative_id`. The pair count can be quadratic in a group's size, so prefer
    `similarity_groups` unless every pair is needed.
    """
    prefix_join = _PrefixJoin(documents, width, threshold)
    pairs = prefix_join.verified(prefix_join.all_meetings(groups=None)).select(
        least("id", "other_id").alias("doc_id"),
        greatest("id", "other_id").alias("other_id"),
        (col("common") / col("total")).alias("similarity"),
    )
    return pairs, prefix_join.copies.toDF("doc_id", "representative_id")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the lowest id in each similarity group, breaking ties by the row's JSON."""
    id_counts = (
        similarity_groups(documents, width, threshold)
        .groupBy("doc_id", "component_id")
        .count()
    )
    is_representative = col("doc_id") == col("component_id")
    duplicate_ids = staged(
        id_counts.dropna().filter(~is_representative | (col("count") > 1)), "duplicates"
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    unique_rows = rows.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    tied_rows = semi_join(rows, duplicate_ids.filter(is_representative), "doc_id")
    deduplicated_rows = tied_rows.groupBy("doc_id").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_rows.union(deduplicated_rows).select("row.*")


class _PrefixJoin:
    """Builds a corpus's posting lists, then generates and verifies candidate pairs from them."""

    def __init__(self, documents: DataFrame, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )
        self.width = width
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.texts = documents.select("doc_id", text_or_empty("text")).toDF(
            "id", "text"
        )
        self.sets = staged(
            build_signatures(self.texts, width, self.threshold), "prefixes"
        )
        valid_sets = self.sets.filter(col("id").isNotNull() & (col("size") > 0))
        self.copies = staged(self._copies(valid_sets), "copies")
        self.postings = staged(self._shared_postings(valid_sets), "postings")

    def leader_meetings(self) -> DataFrame:
        """Pair each member of a long list with its leader, the set with the fewest rarer shingles."""
        long_lists = self.postings.filter(
            col("length") > MAX_SHORT_LIST_SIZE
        ).withColumn("group", col("id"))
        centrality = struct(col("reach") / col("size"), bitwise_not("id"))
        leaders = long_lists.groupBy("shingle").agg(
            max_by(_posting(), centrality).alias("host")
        )
        return _join_candidates(
            long_lists.select("shingle", _posting().alias("guest")),
            leaders,
            ["shingle"],
        )

    def all_meetings(self, groups: DataFrame | None) -> DataFrame:
        """Pair each set with smaller sets in its posting lists, unless `groups` already connects them."""
        postings = self.postings.withColumn("group", col("id"))
        if groups is not None:
            components = broadcast_if_small(
                staged(groups.toDF("id", "component"), "groups")
            )
            postings = postings.join(components, "id", "left")
            postings = postings.withColumn("group", coalesce("component", "id"))
        short_lists = postings.filter(col("length") <= MAX_SHORT_LIST_SIZE)
        short_list_pairs = _join_candidates(
            short_lists.select("shingle", _posting().alias("guest")),
            short_lists.filter(_in_index_prefix()).select(
                "shingle", _posting().alias("host")
            ),
            ["shingle"],
        )
        posting_pairs = short_list_pairs.union(
            self._in_blocks(postings.filter(col("length") > MAX_SHORT_LIST_SIZE))
        )
        return posting_pairs.filter(col("host") < col("guest"))

    def verified(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the (`id`, `other_id`) pairs that have enough prefix matches and meet the threshold."""
        candidates = staged(
            posting_pairs.groupBy(
                col("guest.id").alias("id"), col("host.id").alias("other_id")
            )
            .agg(
                (count("*") >= F.min(least("guest.matches", "host.matches"))).alias(
                    "enough"
                )
            )
            .filter("enough")
            .drop("enough"),
            "candidates",
        )
        ids = candidates.select(explode(array("id", "other_id")).alias("id"))
        texts = semi_join(self.texts, ids, "id")
        counts = shingle_overlap("text", "other_text", self.width).alias("counts")
        overlaps = staged(
            candidates.join(texts, "id")
            .join(texts.toDF("other_id", "other_text"), "other_id")
            .select("id", "other_id", counts)
            .select("id", "other_id", "counts.*"),
            "compared",
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        return overlaps.filter(col("common") * denominator >= col("total") * numerator)

    def _copies(self, sets: DataFrame) -> DataFrame:
        ids = sets.select("id", "fingerprint")
        with_min_id = with_group_aggregate(
            ids, "fingerprint", "other_id", F.min, col("id"), "id"
        )
        return with_min_id.filter(col("id") != col("other_id")).select("id", "other_id")

    def _shared_postings(self, sets: DataFrame) -> DataFrame:
        """Return postings of distinct sets in lists that can yield a pair, with the list `length`.

        `reach` is the size of the largest set that could still match using the shingles from this
        position onward, assuming the required earlier prefix matches occurred.
        """
        first_values = [
            first(name).alias(name) for name in ("size", "matches", "prefix")
        ]
        distinct_sets = sets.groupBy("fingerprint").agg(
            F.min("id").alias("id"), *first_values
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        max_overlap = least("size", col("size") - col("place") + col("matches") - 1)
        max_match_size = floor(
            max_overlap * (numerator + denominator) / numerator
        ) - col("size")
        postings = (
            staged(distinct_sets, "distinct")
            .select("*", posexplode("prefix").alias("place", "shingle"))
            .select("shingle", "id", "size", "matches", max_match_size.alias("reach"))
        )
        list_stats = postings.groupBy("shingle").agg(
            count("*").alias("length"), bool_or(_in_index_prefix()).alias("has_host")
        )
        shared_lists = list_stats.filter((col("length") > 1) & col("has_host")).drop(
            "has_host"
        )
        return postings.join(staged(shared_lists, "lists"), "shingle")

    def _in_blocks(self, postings: DataFrame) -> DataFrame:
        """Self-join long posting lists in blocks, skipping pairs within each list's largest group."""
        largest_groups = (
            postings.groupBy("shingle", "group")
            .count()
            .groupBy("shingle")
            .agg(max_by("group", struct("count", "group")).alias("largest"))
        )
        in_largest_group = (col("group") == col("largest")).alias("inside")
        flagged_postings = staged(
            postings.join(largest_groups, "shingle").select("*", in_largest_group),
            "long-lists",
        )

        bucket_keys = ["shingle", "band", "inside"]
        index_postings = flagged_postings.filter(_in_index_prefix()).withColumn(
            "band", self._band(col("size"))
        )
        block_counts = index_postings.groupBy(bucket_keys).agg(
            ceil(count("*") / POSTINGS_PER_BLOCK).alias("blocks")
        )
        block = pmod(xxhash64("id"), col("blocks")).alias("block")
        index_blocks = index_postings.join(block_counts, bucket_keys).select(
            *bucket_keys, block, _posting().alias("host")
        )

        numerator, denominator = self.threshold.as_integer_ratio()
        min_size = ceil(col("size") * numerator / denominator)
        max_size = least("size", "reach")
        bands = explode(sequence(self._band(min_size), self._band(max_size))).alias(
            "band"
        )
        probe_postings = (
            flagged_postings.filter(min_size <= max_size)
            .select(
                "shingle",
                bands,
                col("inside").alias("at_home"),
                _posting().alias("guest"),
            )
            .join(block_counts, ["shingle", "band"])
            .filter(~(col("at_home") & col("inside")))
            .select(
                *bucket_keys,
                explode(sequence(lit(0), col("blocks") - 1)).alias("block"),
                "guest",
            )
        )
        return _join_candidates(probe_postings, index_blocks, [*bucket_keys, "block"])

    def _band(self, size: Column) -> Column:
        return floor(log(size) * _BANDS / max(-math.log(self.threshold), 0.01))


def _posting() -> Column:
    """Build a posting struct that sorts by size and then by id."""
    return struct("size", "id", "reach", "matches", "group")


def _in_index_prefix() -> Column:
    """Check whether a posting is early enough in its prefix to match a set at least as large."""
    return col("reach") >= col("size")


def _join_candidates(
    probe_postings: DataFrame, index_postings: DataFrame, join_keys: list[str]
) -> DataFrame:
    probe, indexed = col("guest"), col("host")
    sizes_compatible = (indexed["size"] <= probe["reach"]) & (
        probe["size"] <= indexed["reach"]
    )
    groups_differ = probe["group"] != indexed["group"]
    return (
        probe_postings.join(index_postings, join_keys)
        .filter(sizes_compatible & groups_differ)
        .select("guest", "host")
    )
