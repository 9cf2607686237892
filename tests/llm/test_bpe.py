"""Test that word-by-word BPE encoding matches the tokenizer's output for whole texts."""

import random
from hashlib import sha256

import pytest

from cartwheel.llm import bpe, queries
from cartwheel.sources.tables import small_table
from tests.llm.corpus import (
    create_documents_df,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_rows, rows

FRAGMENTS = [*" \t\n\r\x0b\x0c\x1c\x85  ​\0", *"aAİΣςß'sé1.!中🍐", "́", "가"]
FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "'ll",
    " the ",
]


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.load_tokenizer("word_bpe_49k.json")


@pytest.mark.parametrize(
    "common_words", [0, 50, bpe.MAX_COMMON_WORDS], ids=["none", "some", "all"]
)
def test_encode_and_decode_match_tokenizer_for_any_common_word_limit(
    spark, tokenizer, common_words
):
    rng = random.Random(0)
    records = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(30)))) for n in range(600)
    ]
    records += [
        (None, "one text"),
        (None, "another"),
        (-1, None),
        (-2, prose(0, 100_000)),
    ]
    records += [
        (-3, "rare twin"),
        (-3, "rare twin"),
        (-3, "same id"),
        (-4, "ab" * 20_000),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, records))
    encoded_df = bpe.encode_documents(docs_df, tokenizer, common_words)
    decoded_df = encoded_df.withColumn("text", bpe.decode_ids(spark, tokenizer, "ids"))

    expected_ids = [
        (n, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in records
    ]
    expected = [
        (n, ids, tokenizer.decode(ids, skip_special_tokens=False))
        for n, ids in expected_ids
    ]
    assert sorted(collect_rows(decoded_df), key=repr) == sorted(expected, key=repr)


def test_corpus_digests_match_tokenizer(spark, usual, tokenizer):
    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        return len(ids), *[sha256(text.encode()).hexdigest() for text in texts]

    expected = sorted(
        (doc["doc_id"], *compute_digests(doc["text"]))
        for doc in read_stored_rows(usual, "documents")
    )
    assert rows(queries.bpe_round_trip(spark, usual)) == expected


def test_handles_unknown_ids_null_arrays_and_empty_input(spark, tokenizer):
    ids_df = small_table(
        spark, [([320, None, -1, 10**6, 49407],), (None,), ([],)], "ids array<int>"
    )
    actual = collect_rows(
        ids_df.coalesce(1).select(bpe.decode_ids(spark, tokenizer, "ids"))
    )
    assert actual == [("a</w> <|endoftext|>",), (None,), ("",)]
    assert bpe.encode_documents(create_documents_df(spark, []), tokenizer).isEmpty()


def test_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="word by word"):
        bpe.load_tokenizer("byte_bpe_50k.json")
