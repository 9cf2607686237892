"""Text quality filtering with count heuristics and a likelihood ratio, in Spark SQL functions only.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023): unigrams
and bigrams are hashed into buckets, and one multinomial is fitted to trusted texts and one to the
raw corpus. A text's score is the mean log ratio of the two over its n-grams, and a fixed threshold
replaces resampling. Fitting shuffles only bucket counts, and scoring needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    concat,
    explode,
    flatten,
    get,
    greatest,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from cartwheel.llm.text import WHITE_SPACE, text_or_empty, words
from cartwheel.operators.combine import semi_join

BUCKETS = 1 << 14
MIN_WORDS = 50

# In nats per n-gram. Text that is equally likely under the raw and trusted models scores 0.
MIN_SCORE = -0.25

# Alphanumeric runs and symbol runs. Case is preserved, since all-caps text signals low quality.
_TOKEN = r"[\p{L}\p{N}\p{M}]+|[^\s\p{L}\p{N}\p{M}]+"


def trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents that have a label where `quality` is 1 and `toxic` is null or not 1."""
    trusted_labels = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return semi_join(documents.select("doc_id", "text"), trusted_labels, "doc_id")


def fit_log_ratios(
    trusted_df: DataFrame,
    raw_df: DataFrame,
    text: str = "text",
    buckets: int = BUCKETS,
    prior: float = 2,
) -> list[float]:
    """Compute the log ratio of each bucket's probability in the trusted and raw corpora.

    Trusted counts are smoothed towards the raw distribution with `prior` pseudo-counts per bucket,
    so unseen n-grams keep a non-zero probability and an empty trusted set scores every text 0.
    Null texts are ignored, and duplicate rows are counted each time.
    """
    raw_counts = [count + 1 for count in _bucket_counts(raw_df, text, buckets)]
    trusted_counts = _bucket_counts(trusted_df, text, buckets)
    raw_total = sum(raw_counts)
    prior_weight = prior * buckets
    trusted_total = sum(trusted_counts) + prior_weight
    return [
        math.log((trusted_count * raw_total / raw_count + prior_weight) / trusted_total)
        for trusted_count, raw_count in zip(trusted_counts, raw_counts)
    ]


def quality_verdict(
    text: Column | str, log_ratios: Sequence[float], min_score: float = MIN_SCORE
) -> Column:
    """Return a struct of the `text_statistics` fields plus `base_failed`, `kept` and `score`.

    A text fails the base rules if it has fewer than `MIN_WORDS` words (including null and empty
    texts) or if most of its words are repeats. Any other text is kept if it scores at least
    `min_score`. The result depends only on the full text, so duplicates get the same result.
    """

    def build_verdict(metrics: Column) -> Column:
        counts = metrics["counts"]
        score = metrics["score"]
        base_failed = (counts["n_words"] < MIN_WORDS) | (
            2 * counts["n_repeat_words"] > counts["n_words"]
        )
        field_names = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        return struct(
            *[counts[name].alias(name) for name in field_names],
            base_failed.alias("base_failed"),
            (~base_failed & (score >= min_score)).alias("kept"),
            score.alias("score"),
        )

    score = mean_log_ratio(text, log_ratios)
    return _evaluate_once(
        struct(text_statistics(text).alias("counts"), score.alias("score")),
        build_verdict,
    )


def mean_log_ratio(text: Column | str, log_ratios: Sequence[float]) -> Column:
    """Return the text's mean log-likelihood ratio per n-gram, or 0 if it has no n-grams."""
    # Spark constant-folds this into one array; using a literal per bucket would take seconds.
    lookup_table = split(lit(",".join(map(repr, log_ratios))), ",").cast("array<float>")

    def compute_mean(features: Column) -> Column:
        total = aggregate(
            features, lit(0.0), lambda acc, bucket: acc + lookup_table[bucket]
        )
        return total / greatest(size(features), lit(1))

    return _evaluate_once(hashed_ngrams(text, len(log_ratios)), compute_mean)


def hashed_ngrams(text: Column | str, buckets: int) -> Column:
    """Return the hash buckets of the text's unigrams and bigrams."""

    def build_features(hashes: Column) -> Column:
        bigrams = zip_with(
            *_shifted_arrays(hashes, 2), lambda a, b: _bucket(buckets, a, b)
        )
        return concat(transform(hashes, lambda a: _bucket(buckets, a)), bigrams)

    return _evaluate_once(
        transform(_tokenize(text), lambda token: F.hash(token)), build_features
    )


def text_statistics(text: Column | str) -> Column:
    """Return a struct of counts, all 0 for a null or empty text.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols` (characters in
    `#*$%&|<>`), `n_dup_lines` (non-blank lines that duplicate an earlier line) and
    `n_repeat_words` (words covered by a trigram that occurs more than once).
    """
    full_text = text_or_empty(text)
    lines = F.filter(
        split(full_text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
    )

    def compute_counts(all_words: Column) -> Column:
        metrics = {
            "n_words": size(all_words),
            "word_chars": length(array_join(all_words, "")),
            "n_symbols": regexp_count(full_text, lit("[#*$%&|<>]")),
            "n_dup_lines": _evaluate_once(
                lines, lambda items: size(items) - _count_distinct(items)
            ),
            "n_repeat_words": _evaluate_once(
                _window_hashes(all_words), _count_repeated_words
            ),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in metrics.items()]
        )

    return _evaluate_once(words(text), compute_counts)


def _window_hashes(all_words: Column) -> Column:
    first_words = _shifted_arrays(all_words, 3)[0]
    return transform(
        first_words, lambda word, i: xxhash64(word, all_words[i + 1], all_words[i + 2])
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the word positions covered by duplicate windows, sorting to make duplicates adjacent.

    Longs sort far faster than structs, so each window is first sorted as a long that packs 32 hash
    bits with its start position. Only windows that collide there are then sorted by full hash.
    """

    def match_partial_hashes(a: Column, b: Column) -> Column:
        return when(shiftright(a.bitwiseXOR(b), 32) == 0, array(a, b))

    def unpack_key(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(windows[start].alias("hash"), start.alias("start"))

    def get_repeated_positions(a: Column, b: Column) -> Column:
        positions = [
            window["start"] + offset for window in (a, b) for offset in range(3)
        ]
        return when(a["hash"] == b["hash"], array(*positions))

    packed_keys = transform(
        windows, lambda window, start: shiftleft(window, 32).bitwiseOR(start)
    )
    candidates = transform(
        _collect_from_adjacent_pairs(packed_keys, match_partial_hashes), unpack_key
    )
    return size(_collect_from_adjacent_pairs(candidates, get_repeated_positions))


def _collect_from_adjacent_pairs(
    items: Column, selector: Callable[[Column, Column], Column]
) -> Column:
    """Sort `items` and union the arrays that `selector`, a `when`, returns for adjacent pairs."""

    def select_from_pairs(sorted_items: Column) -> Column:
        return zip_with(
            *_shifted_arrays(sorted_items, 2),
            lambda a, b: selector(a, b).otherwise(array()),
        )

    return array_distinct(flatten(_evaluate_once(sort_array(items), select_from_pairs)))


def _bucket_counts(df: DataFrame, text: str, buckets: int) -> list[int]:
    """Count `hashed_ngrams` buckets over exploded tokens, as array functions do not get codegen."""
    tokens = df.select(_tokenize(text).alias("tokens")).select(
        "*", posexplode_outer("tokens")
    )
    token_hash = F.hash("col")
    next_token = get("tokens", col("pos") + 1)
    bigram = when(
        next_token.isNotNull(), _bucket(buckets, token_hash, F.hash(next_token))
    )
    features = tokens.dropna(subset="pos").select(
        explode(array(_bucket(buckets, token_hash), bigram))
    )
    counts = dict(features.groupBy("col").count().collect())
    return [counts.get(bucket, 0) for bucket in range(buckets)]


def _tokenize(text: Column | str) -> Column:
    return regexp_extract_all(text_or_empty(text), lit(_TOKEN), 0)


def _bucket(
    buckets: int, first_hash: Column, second_hash: Column | None = None
) -> Column:
    """Return the bucket of a unigram or bigram, given its token hashes."""
    return pmod(
        first_hash if second_hash is None else F.hash(first_hash, second_hash), buckets
    )


def _shifted_arrays(items: Column, width: int) -> list[Column]:
    """Return `width` arrays, where array i holds item i of every sliding window of that width."""
    n_windows = greatest(size(items) - width + 1, lit(0))
    return [F.slice(items, start + 1, n_windows) for start in range(width)]


def _count_distinct(items: Column) -> Column:
    return size(array_distinct(items))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once; Spark would recompute it per reference."""
    return transform(array(value), func)[0]
