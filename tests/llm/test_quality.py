"""Test text statistics against a brute-force reference and quality verdicts against held-out labels."""

import math
import random
import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import array, col, inline

from cartwheel.llm import quality, queries
from cartwheel.sources.tables import read_table, small_table
from tests.llm.corpus import (
    apply_to_texts,
    create_documents_df,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "ab ",
        "A",
        "\n",
        "\n",
        "\r",
        "\t",
        "#|",
        "🍐",
        " ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)]
    texts += [None, "", " \n \n", "a a a a", prose(0, 200_000), "x\n" * 100_000]
    assert apply_to_texts(spark, quality.text_statistics, texts) == list(
        map(counts, texts)
    )


def test_quality_rules_match_reference_without_python_udfs_or_shuffle(spark, usual):
    result_df = queries.quality_rules(spark, usual)
    expected = sorted(
        (doc["doc_id"], *counts(doc["text"]))
        for doc in read_stored_rows(usual, "documents")
    )
    actual = rows(result_df)
    assert [row[:7] for row in actual] == [
        (*e, e[1] < 50 or 2 * e[5] > e[1]) for e in expected
    ]
    assert all(
        kept == (not failed and score >= -0.25) for *_, failed, kept, score in actual
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_quality_verdict_matches_held_out_labels(spark, usual):
    documents_df, labels_df = (
        read_table(spark, usual, name) for name in ("documents", "labels")
    )
    is_train = col("doc_id") % 2 == 0
    log_ratios = quality.fit_log_ratios(
        quality.trusted_documents(documents_df, labels_df.where(is_train)), documents_df
    )
    verdict = inline(array(quality.quality_verdict("text", log_ratios)))
    predictions_df = documents_df.join(labels_df.where(~is_train), "doc_id").select(
        "quality", verdict
    )
    confusion_counts = Counter(
        rows(predictions_df.where("NOT base_failed"), "quality", "kept")
    )
    assert confusion_counts.keys() == {(0, False), (1, True)}


def test_score_is_mean_log_ratio_of_two_multinomials(spark):
    texts = [prose(n, 30) for n in range(6)] + ["BUY!! NOW!! " * 9, None]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts))
    )
    log_ratios = quality.fit_log_ratios(
        documents_df.where("doc_id < 3"), documents_df, buckets=64, prior=1
    )
    features = apply_to_texts(spark, partial(quality.hashed_ngrams, buckets=64), texts)
    assert [len(doc_features) for doc_features in features] == [59] * 6 + [71, 0]

    raw_counts = Counter(sum(features, list(range(64))))
    trusted_counts = Counter(sum(features[:3], []))
    raw_probs = [raw_counts[bucket] / raw_counts.total() for bucket in range(64)]
    target_probs = [
        (trusted_counts[b] + 64 * raw_probs[b]) / (trusted_counts.total() + 64)
        for b in range(64)
    ]
    expected = [
        sum(math.log(target_probs[b] / raw_probs[b]) for b in f) / (len(f) or 1)
        for f in features
    ]
    scores = apply_to_texts(
        spark, partial(quality.mean_log_ratio, log_ratios=log_ratios), texts
    )
    assert scores == pytest.approx(expected, abs=1e-6)


def test_only_base_rules_apply_without_trusted_documents(spark):
    def make_distinct_words(count):
        return " ".join(map(str, range(count)))

    texts = [
        None,
        make_distinct_words(49),
        make_distinct_words(50),
        "x " * 30 + make_distinct_words(30),
        "x " * 31 + make_distinct_words(30),
    ]
    for raw_records in ([], enumerate(texts)):
        log_ratios = quality.fit_log_ratios(
            create_documents_df(spark, []), create_documents_df(spark, raw_records)
        )
        verdicts = apply_to_texts(
            spark, partial(quality.quality_verdict, log_ratios=log_ratios), texts
        )
        assert [verdict.kept for verdict in verdicts] == [
            False,
            False,
            True,
            True,
            False,
        ]


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, None),
        (3, 1, 1),
        (4, 0, 0),
        (5, None, 0),
        (None, 1, 0),
    ]
    labels_df = small_table(spark, labels, "doc_id bigint, quality int, toxic int")
    documents_df = create_documents_df(
        spark, [(doc_id, "text") for doc_id in (None, *range(7))]
    )
    assert rows(quality.trusted_documents(documents_df, labels_df), "doc_id") == [
        (1,),
        (2,),
    ]
