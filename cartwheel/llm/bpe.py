"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via the vocabulary.

Merging is the expensive part of BPE, and a corpus has far fewer distinct words than total words. So
Spark splits the texts, each distinct word is encoded once, and the ids are joined back by position.

Word frequencies are extremely skewed, so the join is split in two. A bounded number of the most
common words is broadcast. Only occurrences of the remaining words are shuffled, and none of those
can be a hot key.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    count,
    explode,
    floor,
    log2,
    octet_length,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from cartwheel.llm.staging import staged
from cartwheel.llm.text import (
    Words,
    limit_arrow_batch_size,
    lengths_to_offsets,
    iter_slices,
    split_words,
    text_or_empty,
    words,
)
from cartwheel.sources.scratch import release

# Word count and byte length limits for the broadcast table: typically 20 MB, at most 90 MB.
MAX_COMMON_WORDS = 1 << 19
_MAX_COMMON_WORD_LENGTH = 32

_TEXT_BATCH_SIZE = 128
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a `tokenizers` file from `folder`, which defaults to `$TOKENIZER_DIR`.

    Words can be encoded independently only if the tokenizer discards the whitespace between them,
    as those with end-of-word markers do. Raises `ValueError` if the tokenizer does not, or if it
    has its own decoder.
    """
    tokenizer = Tokenizer.from_file(
        str(Path(folder or os.environ["TOKENIZER_DIR"], name))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pretokenized_encoding = tokenizer.encode(
        ["a", "b", "."], is_pretokenized=True, add_special_tokens=False
    )
    raw_encoding = tokenizer.encode(" a\tb \n.", add_special_tokens=False)
    if pretokenized_encoding.ids != raw_encoding.ids or tokenizer.decoder is not None:
        raise ValueError(f"{name} does not work word by word")
    return tokenizer


def encode_documents(
    documents: DataFrame, tokenizer: Tokenizer, max_common_words: int = MAX_COMMON_WORDS
) -> DataFrame:
    """Return each row's `doc_id` and the token `ids` of its full `text`, adding no special tokens.

    Text that is null or has no words yields no ids. Each input row produces one output row, even if
    its id is null or duplicated. Other columns are ignored, and empty input gives empty output.
    """
    limit_arrow_batch_size()
    key = struct("doc_id", xxhash64("text").alias("text_hash"))
    texts = documents.select(key.alias("key"), text_or_empty("text").alias("text"))
    word_table = staged(_build_word_table(texts, tokenizer), "words")
    is_common = _is_common_word(word_table, max_common_words)
    common_words = (
        word_table.filter(is_common).toArrow().sort_by([("uses", "descending")])
    )
    common_words_bc = documents.sparkSession.sparkContext.broadcast(
        common_words.drop("uses").combine_chunks()
    )

    rare_occurrences = texts.select(
        "key", posexplode(_rare_words(common_words_bc)).alias("position", "word")
    )
    encoded_occurrences = staged(
        rare_occurrences.join(word_table.filter(~is_common), "word").drop(
            "word", "uses"
        ),
        "rare-uses",
    )
    ordered_ids = sort_array(collect_set(struct("position", "ids")))["ids"]
    rare_ids = staged(
        encoded_occurrences.groupBy("key").agg(ordered_ids.alias("rare")), "rare-words"
    )
    release(word_table, encoded_occurrences)

    word_ranks = texts.select("key", _compress_ranks(common_words_bc).alias("ranks"))
    return word_ranks.join(rare_ids, "key", "left").select(
        "key.doc_id", _assemble_token_ids(common_words_bc).alias("ids")
    )


def decode_ids(spark: SparkSession, tokenizer: Tokenizer, ids: Column | str) -> Column:
    """Decode an array of ids into space-separated tokens, including special tokens.

    The id-to-token table is only as large as the vocabulary, so it is broadcast and looked up within
    each array to avoid a shuffle. Null and unknown ids are skipped; a null array stays null.
    """
    limit_arrow_batch_size()
    vocabulary = tokenizer.get_vocab(with_added_tokens=True)
    token_table = pa.record_batch(
        {"id": list(vocabulary.values()), "piece": list(vocabulary)}
    )
    token_table_bc = spark.sparkContext.broadcast(token_table)

    def decode_batch(id_arrays: pa.Array) -> pa.Array:
        indices = pc.index_in(id_arrays.flatten(), value_set=token_table_bc.value["id"])
        has_match = indices.is_valid().to_numpy(zero_copy_only=False)
        offsets = lengths_to_offsets(has_match)[
            lengths_to_offsets(id_arrays.value_lengths().fill_null(0).to_numpy())
        ]
        tokens = token_table_bc.value["piece"].take(indices.drop_null())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_arrays.is_null()), " "
        )

    @arrow_udf("string")
    def decode(id_arrays: pa.Array) -> pa.Array:
        return _apply_in_batches(decode_batch, id_arrays)

    return decode(ids)


def _build_word_table(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct `word` with its frequency (`uses`) and token `ids`."""
    spark = texts.sparkSession
    tokenizer_json_bc = spark.sparkContext.broadcast(tokenizer.to_str())

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Tokenizer.from_str(tokenizer_json_bc.value)
        # Disable the cache: the words are distinct, and each task's cache would leak worker memory.
        encoder.model._resize_cache(0)
        for batch in batches:
            tokens = encoder.encode(
                batch.to_pylist(), is_pretokenized=True, add_special_tokens=False
            )
            lengths = np.bincount(
                np.array(tokens.word_ids, np.int64), minlength=len(batch)
            )
            yield pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), pa.array(tokens.ids, pa.int32())
            )

    occurrences = texts.select(explode(words("text")).alias("word"))
    return (
        occurrences.groupBy("word")
        .agg(count("*").alias("uses"))
        .withColumn("ids", encode("word"))
    )


def _is_common_word(word_table: DataFrame, limit: int) -> Column:
    """Build a predicate that selects at most `limit` of the most frequent short words."""
    is_short = octet_length("word") <= _MAX_COMMON_WORD_LENGTH
    frequency_bucket = floor(8 * log2("uses"))
    histogram = word_table.filter(is_short).groupBy(frequency_bucket).count().collect()
    for bucket, n_words in sorted(histogram, reverse=True):
        limit -= n_words
        if limit < 0:
            return is_short & (frequency_bucket > bucket)
    return is_short


def _iter_word_ranks(
    texts: pa.Array, common_words: pa.Table
) -> Iterator[tuple[Words, np.ndarray]]:
    """Yield the words in each slice of `texts` with their ranks in `common_words` (-1 if rare)."""
    batches = [split_words(texts[batch_slice]) for batch_slice in iter_slices(texts)]
    vocabularies = pa.chunked_array([batch.vocabulary for batch in batches])
    ranks = (
        pc.index_in(vocabularies, value_set=common_words["word"])
        .fill_null(-1)
        .to_numpy()
    )
    for batch in batches:
        yield batch, ranks[batch.codes]
        ranks = ranks[len(batch.vocabulary) :]


def _rare_words(common_words_bc: Broadcast) -> Column:
    """Return the words of `text` that are not in the broadcast table, in their original order."""

    @arrow_udf("array<string>")
    def extract_rare_words(texts: pa.Array) -> pa.Array:
        results = []
        for batch, ranks in _iter_word_ranks(texts, common_words_bc.value):
            rare_words = batch.vocabulary.take(batch.codes[ranks < 0])
            results.append(
                pa.ListArray.from_arrays(
                    lengths_to_offsets(ranks < 0)[batch.offsets], rare_words
                )
            )
        return pa.concat_arrays(results)

    return extract_rare_words("text")


def _compress_ranks(common_words_bc: Broadcast) -> Column:
    """Compress the word ranks of `text` with zlib, so only a third of the text's size is shuffled."""

    @arrow_udf("binary")
    def compress(texts: pa.Array) -> pa.Array:
        compressed_ranks = []
        for batch, ranks in _iter_word_ranks(texts, common_words_bc.value):
            byte_planes = ranks.view(np.uint8).reshape(-1, 4).T
            compressed_ranks += [
                zlib.compress(byte_planes[:, start:end].tobytes(), 1)
                for start, end in pairwise(batch.offsets)
            ]
        return pa.array(compressed_ranks, pa.binary())

    return compress("text")


def _assemble_token_ids(common_words_bc: Broadcast) -> Column:
    """Assemble a text's token ids: look up common words by `ranks` and fill in the rest from `rare`."""

    def assemble_batch(compressed_ranks: pa.Array, rare_ids: pa.Array) -> pa.Array:
        byte_planes = [
            np.frombuffer(zlib.decompress(blob.as_py()), np.uint8)
            for blob in compressed_ranks
        ]
        ranks = np.concatenate(
            [planes.reshape(4, -1).T.ravel() for planes in byte_planes]
        ).view(np.int32)
        id_chunks = [*common_words_bc.value["ids"].chunks, rare_ids.flatten()]
        ids_by_rank = pa.concat_arrays(
            [chunk.cast(_TOKEN_IDS_TYPE) for chunk in id_chunks]
        )
        ranks[ranks < 0] = np.arange(len(common_words_bc.value), len(ids_by_rank))
        ids_per_word = ids_by_rank.take(ranks)
        word_offsets = lengths_to_offsets(
            np.array([len(planes) // 4 for planes in byte_planes])
        )
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(word_offsets), ids_per_word.values
        )

    @arrow_udf("array<int>")
    def assemble(compressed_ranks: pa.Array, rare_ids: pa.Array) -> pa.Array:
        return _apply_in_batches(assemble_batch, compressed_ranks, rare_ids)

    return assemble("ranks", "rare")


def _apply_in_batches(func: Callable[..., pa.Array], *columns: pa.Array) -> pa.Array:
    slices = (
        slice(start, start + _TEXT_BATCH_SIZE)
        for start in range(0, len(columns[0]), _TEXT_BATCH_SIZE)
    )
    return pa.concat_arrays(
        [func(*[column[batch_slice] for column in columns]) for batch_slice in slices]
    )
