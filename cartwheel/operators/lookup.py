"""Skew-resistant joins against lookup tables with one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from cartwheel.operators.combine import broadcast_if_small, union_by_name

# Maximum row count for broadcasting an entire lookup table.
SMALL_TABLE_ROWS = 500_000

# A key is hot if it occurs this often in a 1% sample, which corresponds to about a thousand rows.
_SAMPLE_FRACTION = 0.01
_HOT_KEY_MIN_SAMPLES = 10
_MAX_HOT_KEYS = 10_000

# Maximum number of 64-bit words in a large table's key bitmap.
_BITMAP_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame, table: DataFrame, key: str, keep_unmatched: bool = False
) -> DataFrame:
    """Inner join `rows` to the narrow lookup `table`, or left join if `keep_unmatched` is set.

    A small table is broadcast. With a larger one, rows with a null or hot key still skip the
    shuffle, which would send them to one task; only their matching lookup rows are broadcast.
    Adaptive query execution does not help with duplicate rows: it measures skew in compressed
    bytes, and duplicates compress to almost nothing.

    Hot keys are detected by sampling, which affects only the join strategy, never the result.
    """
    how = "left" if keep_unmatched else "inner"
    if table.count() <= SMALL_TABLE_ROWS:
        return rows.join(broadcast(table), key, how)

    sample_counts = (
        rows.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    by_frequency = sample_counts.filter(col("count") >= _HOT_KEY_MIN_SAMPLES).orderBy(
        desc("count")
    )
    hot_keys = [row[key] for row in by_frequency.head(_MAX_HOT_KEYS)]

    is_hot = col(key).isin(hot_keys)
    hot_lookup = (
        broadcast_if_small(table.filter(is_hot)) if hot_keys else table.limit(0)
    )
    skip_shuffle = is_hot | col(key).isNull()
    return union_by_name(
        rows.filter(~skip_shuffle).join(table, key, how),
        rows.filter(skip_shuffle).join(hot_lookup, key, how),
    )


def sparse_lookup_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Run a left `lookup_join` on a numeric key, optimized for when most rows have no match.

    For a large table, a bitmap of key hashes is broadcast as a prefilter. Rows whose bit is unset
    cannot match and skip the shuffle; only the remaining candidates go through the exact join.
    """
    if table.count() <= SMALL_TABLE_ROWS:
        return rows.join(broadcast(table), key, "left")

    # Cast first: equal numbers have equal hashes only if they have the same type.
    key_hash = xxhash64(col(key).try_cast("double"))
    word_index = pmod(key_hash, lit(_BITMAP_WORDS)).alias("_word")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, 58)
    )
    bitmap = table.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    probed = rows.select("*", word_index).join(broadcast(bitmap), "_word", "left")
    may_match = col("_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    candidates, unmatched = (
        probed.filter(c).select(*rows.columns) for c in (may_match, ~may_match)
    )
    return union_by_name(
        lookup_join(candidates, table, key, keep_unmatched=True), unmatched
    )
