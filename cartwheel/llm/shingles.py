"""Word shingle sets, ordered by document frequency for adaptive prefix filtering.

Each shingle is represented by its 64-bit hash. For two texts of a million words each, there is a
one in ten million chance that a collision changes their overlap, and then only by one.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from cartwheel.llm.text import (
    limit_arrow_batch_size,
    extend_hashes,
    iter_slices,
    split_words,
)

# The frequency sketch is aggregated in stripes. Its 4 million counters take 16 MB per executor.
_STRIPES = 64
_COUNTERS = 1 << 22

# Cost model parameters, in units of one posting. They affect join performance, not the result.
_MAX_MATCHES = 8
_SHINGLES_VERIFIED_PER_POSTING = 8
_RANDOM_CANDIDATES_PER_SHINGLE = 0.05
_PASS_RATE_PER_EXTRA_MATCH = 0.3


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's `width`-word shingles.

    Texts must be non-null, and ASCII letters are lowercased. A text with fewer than `width` words
    produces one shingle, and a text with no words produces none.
    """
    for text_slice in iter_slices(texts):
        words = split_words(pc.ascii_lower(texts[text_slice]))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[words.codes]
        remaining = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
            len(word_hashes)
        )
        hashes = np.zeros(len(word_hashes), np.uint64)
        for step in range(width):
            np.copyto(
                hashes,
                extend_hashes(hashes, np.roll(word_hashes, -step)),
                where=remaining > step,
            )
        for start, end in pairwise(words.offsets.tolist()):
            shingles = np.sort(
                hashes[start:end][: max(end - start - width + 1, 1)].view(np.int64)
            )
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )


def shingle_overlap(left: Column | str, right: Column | str, width: int) -> Column:
    """Return a struct of two texts' shingle intersection (`common`) and union (`total`) sizes."""

    @arrow_udf("common long, total long")
    def count_overlap(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        counts = []
        for a, b in zip(
            shingle_sets(left_texts, width), shingle_sets(right_texts, width)
        ):
            common = len(np.intersect1d(a, b, assume_unique=True))
            counts.append((common, len(a) + len(b) - common))
        return pa.array(counts, pa.struct({"common": pa.int64(), "total": pa.int64()}))

    return count_overlap(left, right)


def build_signatures(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compute the shingle set `size`, `fingerprint`, `prefix` and `matches` per `id` and `text`.

    The prefix holds the set's rarest shingles. If two sets meet the similarity threshold, their
    prefixes share at least as many shingles as the lower of their `matches` values.
    """
    limit_arrow_batch_size()
    counts = _document_frequencies(texts.select("text"), width)
    noise = int(np.median(counts))
    broadcast_counts = texts.sparkSession.sparkContext.broadcast(counts)

    @arrow_udf("size long, fingerprint binary, prefix array<long>, matches int")
    def signature_udf(texts: pa.Array) -> pa.Array:
        sizes = []
        fingerprints = []
        prefixes = []
        matches = []
        for shingles in shingle_sets(texts, width):
            frequencies = broadcast_counts.value[shingles & (_COUNTERS - 1)]
            order = np.argsort(frequencies, kind="stable")
            length, min_matches = adaptive_prefix(
                frequencies[order].clip(noise) - noise, threshold
            )
            sizes.append(len(shingles))
            fingerprints.append(xxhash.xxh3_128_digest(shingles))
            prefixes.append(shingles[order[:length]])
            matches.append(min_matches)
        fields = {
            "size": pa.array(sizes, pa.int64()),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "matches": pa.array(matches, pa.int32()),
        }
        return pa.record_batch(fields).to_struct_array()

    return texts.select("id", signature_udf("text").alias("signature")).select(
        "id", "signature.*"
    )


def adaptive_prefix(frequencies: np.ndarray, threshold: Fraction) -> tuple[int, int]:
    """Return the lowest-cost prefix length and the prefix overlap that it guarantees.

    `frequencies` estimates how many other texts contain each of the set's shingles, rarest first.
    Each extra prefix shingle costs one posting plus one join row per text that contains it. It also
    raises the required overlap by one, which prunes most false positives before verification.
    """
    size = len(frequencies)
    if not size:
        return 0, 1
    min_len = size - math.ceil(threshold * size) + 1
    filter_costs = np.cumsum(
        1.0 + frequencies[min_len - 1 : min_len - 1 + _MAX_MATCHES]
    )
    false_positives = (
        np.count_nonzero(frequencies[:min_len])
        + _RANDOM_CANDIDATES_PER_SHINGLE * min_len
    )
    candidates = false_positives * _PASS_RATE_PER_EXTRA_MATCH ** np.arange(
        len(filter_costs)
    )
    extra = int(
        np.argmin(
            filter_costs + candidates * (1 + size / _SHINGLES_VERIFIED_PER_POSTING)
        )
    )
    return min_len + extra, 1 + extra


def _document_frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Estimate shingle document frequencies, bucketed by the low bits of the shingle hash.

    Bucket collisions are safe because the join is exact as long as all sets use the same ordering.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_COUNTERS, np.uint32)
        for batch in batches:
            for shingles in shingle_sets(batch["text"], width):
                counts[shingles & (_COUNTERS - 1)] += 1
        yield _compress_stripes(dict(enumerate(counts.reshape(_STRIPES, -1))))

    def sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = defaultdict(np.int64)
        for batch in batches:
            for stripe, counts in _decompress_stripes(batch):
                sums[stripe] += counts
        yield _compress_stripes(sums)

    schema = "stripe long, counts binary"
    stripes = (
        texts.mapInArrow(count_partition, schema)
        .repartition("stripe")
        .mapInArrow(sum_stripes, schema)
    )
    total = np.zeros((_STRIPES, _COUNTERS // _STRIPES), np.uint32)
    for stripe, counts in _decompress_stripes(stripes.toArrow()):
        total[stripe] = counts
    return total.ravel()


def _compress_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero = {
        n: c.clip(0, 2**32 - 1).astype(np.uint32) for n, c in stripes.items() if c.any()
    }
    counts = pa.array(
        [zlib.compress(counts, 1) for counts in nonzero.values()], pa.binary()
    )
    return pa.record_batch(
        {"stripe": pa.array(list(nonzero), pa.int64()), "counts": counts}
    )


def _decompress_stripes(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    for stripe, counts in zip(batch["stripe"], batch["counts"]):
        yield stripe.as_py(), np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
