"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from cartwheel.llm import jaccard, queries
from cartwheel.llm.shingles import adaptive_prefix
from tests.llm.corpus import (
    create_documents_df,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_pairs(records, width, threshold_pct):
    shingle_sets = sorted((doc_id, shingles(text, width)) for doc_id, text in records)
    return [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in itertools.combinations(shingle_sets, 2)
        if x and 100 * min(len(x), len(y)) >= threshold_pct * max(len(x), len(y))
        if 100 * len(x & y) >= threshold_pct * len(x | y)
    ]


def brute_force_groups(records, width, threshold_pct):
    groups = {doc_id: {doc_id} for doc_id, _ in records}
    for a, b, _ in brute_force_pairs(records, width, threshold_pct):
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles(text, width)), min(groups[doc_id]))
        for doc_id, text in records
    )


def generate_near_duplicates(seed):
    """Generate texts by randomly editing a few base texts, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [
        prose(n, length).split() for n, length in enumerate([1, 2, 7, 12, 60, 60, 150])
    ]
    for _ in range(350):
        words = list(rng.choice([texts[4], texts[6], rng.choice(texts)]))
        for _ in range(rng.randrange(4)):
            pos = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[pos : pos + rng.randrange(4)] = prose(
                rng.random(), rng.randrange(4)
            ).split()
        texts.append(words)
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard, "POSTINGS_PER_BLOCK", 10)
    records = generate_near_duplicates(width)
    groups_df = jaccard.similarity_groups(
        create_documents_df(spark, records), width, percent / 100
    )
    assert rows(groups_df) == brute_force_groups(records, width, percent)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    records = sorted(generate_near_duplicates(9))
    canonical_docs = {}
    for doc_id, text in records:
        canonical_docs.setdefault(shingles(text, 3), (doc_id, text))
    pairs_df, duplicates_df = jaccard.similar_pairs(
        create_documents_df(spark, records), 3, 0.85
    )
    assert rows(pairs_df) == brute_force_pairs(canonical_docs.values(), 3, 85)
    canonical_id_pairs = [
        (doc_id, canonical_docs[shingles(text, 3)][0])
        for doc_id, text in records
        if text
    ]
    assert rows(duplicates_df) == [
        pair for pair in canonical_id_pairs if pair[0] != pair[1]
    ]


def test_corpus_groups_match_brute_force(spark, usual):
    records = [
        (doc["doc_id"], doc["text"]) for doc in read_stored_rows(usual, "documents")
    ]
    assert rows(queries.jaccard_join(spark, usual)) == brute_force_groups(
        records, 3, 90
    )


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    words = prose(0, 400).split()
    comparison_counts = []
    original_staged = jaccard.staged

    def stage_and_count(df, purpose):
        staged_df = original_staged(df, purpose)
        comparison_counts.append(staged_df.count() if purpose == "compared" else 0)
        return staged_df

    monkeypatch.setattr(jaccard, "staged", stage_and_count)
    records = [
        (n, " ".join([*words[: n % 400], f"x{n}", *words[n % 400 :]]))
        for n in range(2000)
    ]
    groups_df = jaccard.similarity_groups(create_documents_df(spark, records))
    assert set(rows(groups_df, "component_id")) == {(0,)} and sum(
        comparison_counts
    ) < 3 * len(records)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    twelve_words = "a b c d e f g h i j k l"
    long_text = " ".join(map(str, range(200_000)))
    records = [
        (1, None),
        (2, ""),
        (3, " \t"),
        (4, "Hi  there"),
        (5, "hi\nTHERE"),
        (6, "hi"),
    ]
    records += [
        (7, "É"),
        (8, "é"),
        (9, "hi there"),
        (10, twelve_words),
        (11, twelve_words[:-2]),
    ]
    records += [
        (12, twelve_words[4:]),
        (2**62, long_text),
        (-(2**62), long_text + " end"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*records, (None, "hi"), (5, "hi there")])
    )
    expected = [
        (None, 1, None),
        *sorted([*brute_force_groups(records, 3, 90), (5, 1, 4)]),
    ]
    assert (11, 9, 10) in expected and (12, 8, 12) in expected
    assert rows(jaccard.similarity_groups(docs_df, 3, 0.9)) == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 100)
    records = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (5, None),
        (6, None),
        (None, text),
    ]
    docs_df = with_conflicting_columns(create_documents_df(spark, records))
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (3, text),
        (5, None),
        (6, None),
    ]


def test_adaptive_prefix_grows_with_verification_cost_but_excludes_frequent_shingles():
    threshold = Fraction(9, 10)
    short_prefix, long_prefix = (
        adaptive_prefix(np.zeros(size), threshold) for size in (10, 5000)
    )
    assert (
        short_prefix == (2, 1)
        and long_prefix[1] > 4
        and long_prefix[0] == 500 + long_prefix[1]
    )
    assert adaptive_prefix(np.repeat([0, 10**6], [502, 4498]), threshold) == (502, 2)
