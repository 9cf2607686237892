"""Word tokenization, as Spark expressions and as array operations within a task.

A word is a sequence of characters other than ASCII whitespace. Null text is treated as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_remove, coalesce, lit, make_valid_utf8, split

WHITE_SPACE = r"\x20\x09-\x0D"

# Approximate amount of text a task processes at a time. Bounds the size of its temporary arrays.
SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size() -> None:
    """Limit Arrow batches to a few slices, unless the session already sets a limit.

    With Spark's defaults, a batch of texts takes tens of megabytes, with several copies off-heap.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, 3 * SLICE_BYTES)


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def words(text: Column | str) -> Column:
    """Split the text into an array of words, preserving their order."""
    return array_remove(split(text_or_empty(text), f"[{WHITE_SPACE}]+"), "")


class Words(NamedTuple):
    """Dictionary-encoded words, where text i is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(texts: pa.Array) -> Words:
    """Tokenize and dictionary-encode non-null texts so each distinct word is processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return Words(offsets, encoded.indices.to_numpy(), encoded.dictionary)


def iter_slices(texts: pa.Array) -> Iterator[slice]:
    """Group non-null texts into slices of about `SLICE_BYTES` without splitting any text."""
    slice_ids = (
        lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // SLICE_BYTES
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment defined by `offsets`. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Update each unsigned 64-bit sequence hash with one more item, using the SplitMix64 mixer."""
    mixed = hashes + items + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed
