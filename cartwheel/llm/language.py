"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are stored slot by slot, one bit per language, so three lookups and two ANDs give
the bitmask of all languages that contain an n-gram. A text is assigned to the language with the
highest hit rate, after correcting for each filter's false positive rate.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    bit_or,
    col,
    desc,
    explode,
    expr,
    lit,
    shiftright,
    shiftrightunsigned,
)

from cartwheel.llm.text import (
    limit_arrow_batch_size,
    extend_hashes,
    lengths_to_offsets,
    run_sums,
    iter_slices,
    split_words,
    text_or_empty,
)
from cartwheel.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

# Eight languages take 2 MB, so the filters broadcast to the executors never exceed 64 MB.
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_SLOT_BITS = 21
_SLOTS = 1 << _SLOT_BITS
# The hash functions are three separate bit fields of an n-gram's 64-bit hash.
_SHIFTS = (0, _SLOT_BITS, 2 * _SLOT_BITS)


class LanguageFilters(NamedTuple):
    """Languages (most training data first), per-slot bitmasks and false positive rates."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def train_filters(
    labelled_df: DataFrame,
    text: str = "text",
    label: str = "lang",
    min_rate: float = 2e-6,
    max_rate_ratio: float = 4.0,
) -> LanguageFilters:
    """Build the filters from the n-gram counts of all labelled rows with at least one letter.

    An n-gram is added to a language's filter if its relative frequency is at least `min_rate` and
    no other language uses it over `max_rate_ratio` times as often. The first rule bounds the fill
    ratio; the second excludes quotations and mislabelled rows, which in a large corpus would
    otherwise add every n-gram to every language. Duplicate rows are counted each time.
    """
    limit_arrow_batch_size()
    examples = labelled_df.select(col(label).cast("string"), text_or_empty(text)).toDF(
        "lang", "text"
    )
    partial_counts = examples.dropna().mapInArrow(
        _count_ngrams, "lang string, gram long, n long"
    )
    with scratch_scope():
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams"
        )
        totals_df = counts.groupBy("lang").agg(F.sum("n").alias("total"))
        totals = dict(totals_df.orderBy(desc("total"), "lang").head(MAX_LANGUAGES + 1))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"{label} has more than {MAX_LANGUAGES} different values")
        masks = np.zeros((_SLOTS, len(totals) // 8 + bool(len(totals) % 8)), np.uint8)
        if totals:
            bits = _build_filter_bytes(
                counts, totals, min_rate, max_rate_ratio
            ).toArrow()
            masks[bits["slot"].to_numpy(), bits["byte"].to_numpy()] = bits[
                "bits"
            ].to_numpy()
    fill_ratios = np.array(
        [_language_bit(masks, lang_idx).mean() for lang_idx in range(len(totals))]
    )
    return LanguageFilters(list(totals), masks, fill_ratios ** len(_SHIFTS))


def identified_language(
    spark: SparkSession, filters: LanguageFilters, text: Column | str
) -> Column:
    """Return a struct of the predicted `lang` and its `score`, the fraction of n-grams matched.

    The whole text is used, ignoring case and non-letter characters. Ties go to the language with
    more training data. A text that is null or has no letters gets `und` with score 0, as does
    every text if the filters were trained on empty input.
    """
    limit_arrow_batch_size()
    broadcast_filters = spark.sparkContext.broadcast(tuple(filters))

    @arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        model = LanguageFilters(*broadcast_filters.value)
        return pa.concat_arrays(
            [_identify_languages(texts[chunk], model) for chunk in iter_slices(texts)]
        )

    return identify(text_or_empty(text))


def _build_filter_bytes(
    counts: DataFrame, totals: dict[str, int], min_rate: float, max_rate_ratio: float
) -> DataFrame:
    """Return the non-zero bytes of the filters as rows of `slot`, `byte` and `bits`."""
    lang_idx = (array_position(lit(list(totals)), col("lang")) - 1).cast("int")
    rate = col("n") / lit([float(total) for total in totals.values()])[lang_idx]
    slots = [
        shiftrightunsigned("gram", shift).bitwiseAND(_SLOTS - 1) for shift in _SHIFTS
    ]
    return (
        counts.select("gram", lang_idx.alias("number"), rate.alias("rate"))
        .filter(col("rate") >= min_rate)
        .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
        .filter(col("rate") * max_rate_ratio >= col("highest"))
        .select(explode(array(*slots).cast("array<int>")).alias("slot"), "number")
        .groupBy("slot", shiftright("number", 3).cast("byte").alias("byte"))
        .agg(bit_or(expr("shiftleft(1, number % 8)")).cast("short").alias("bits"))
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_slices(texts):
                words = split_words(texts[chunk])
                hashes, is_ngram, offsets = _hash_ngrams(words.vocabulary)
                word_counts = np.repeat(np.bincount(words.codes), np.diff(offsets))
                ngrams = pa.array(hashes[is_ngram].view(np.int64)).dictionary_encode()
                weights = np.broadcast_to(word_counts, is_ngram.shape)[is_ngram]
                counts = np.bincount(ngrams.indices.to_numpy(), weights).astype(
                    np.int64
                )
                languages = pa.repeat(language, len(counts))
                yield pa.record_batch(
                    {"lang": languages, "gram": ngrams.dictionary, "n": counts}
                )


def _identify_languages(texts: pa.Array, filters: LanguageFilters) -> pa.StructArray:
    words = split_words(texts)
    hashes, is_ngram, offsets = _hash_ngrams(words.vocabulary)

    def count_per_text(flags: np.ndarray) -> np.ndarray:
        per_word = run_sums(flags.sum(axis=0, dtype=np.uint8), offsets)
        return run_sums(per_word[words.codes], words.offsets)

    hit_masks = is_ngram[..., None] * np.uint8(0xFF)
    for shift in _SHIFTS:
        hit_masks = hit_masks & filters.masks.take(
            (hashes.view(np.int64) >> shift) & (_SLOTS - 1), axis=0
        )

    ngram_counts = count_per_text(is_ngram)
    best_idx = np.zeros(len(texts), np.int64)
    best_score = np.full(len(texts), -1.0)
    for lang_idx, false_positive_rate in enumerate(filters.false_positive_rates):
        hit_rate = count_per_text(_language_bit(hit_masks, lang_idx)) / np.maximum(
            ngram_counts, 1
        )
        score = np.clip(
            (hit_rate - false_positive_rate) / (1 - false_positive_rate), 0, 1
        )
        is_better = (ngram_counts > 0) & (score > best_score)
        best_idx[is_better], best_score[is_better] = lang_idx + 1, score[is_better]
    predictions = pa.array([UNDETERMINED, *filters.languages]).take(best_idx)
    return pa.StructArray.from_arrays(
        [predictions, np.maximum(best_score, 0)], ["lang", "score"]
    )


def _language_bit(masks: np.ndarray, number: int) -> np.ndarray:
    return (masks[..., number // 8] >> (number % 8)) & 1


def _hash_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the n-grams of each run of letters in the words, with a boundary marker at both ends.

    Return the hashes indexed by length and position, a mask of valid n-grams, and word offsets.
    """
    lowered = pc.utf8_lower(vocabulary)
    offsets = lengths_to_offsets(pc.utf8_length(lowered).to_numpy() + 1)
    joined = " ".join(
        ["", *lowered.to_numpy(zero_copy_only=False), " " * _MAX_NGRAM_LENGTH]
    )
    characters = np.frombuffer(joined.encode("utf-32-le"), "<U1")
    is_letter = np.char.isalpha(characters)
    code_points = (characters.view(np.uint32) * is_letter).astype(np.uint64)

    size = offsets[-1]
    hashes = [extend_hashes(np.zeros(size, np.uint64), code_points[:size])]
    for last_pos in range(1, _MAX_NGRAM_LENGTH):
        hashes.append(
            extend_hashes(hashes[-1], code_points[last_pos : last_pos + size])
        )
    is_ngram = [
        is_letter[:size],
        is_letter[:size] | is_letter[1 : size + 1],
        is_letter[1 : size + 1],
    ]
    for inner_pos in range(2, _MAX_NGRAM_LENGTH - 1):
        is_ngram.append(is_ngram[-1] & is_letter[inner_pos : inner_pos + size])
    return np.stack(hashes), np.stack(is_ngram), offsets
