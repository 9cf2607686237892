"""Test that packing preserves all tokens, meets all constraints and picks the best-fit compatible bin."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from cartwheel.llm import queries
from cartwheel.llm.packing import best_fit, pack_documents
from tests.llm.corpus import (
    create_documents_df,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import rows


def assert_valid_packing(chunks, capacity, max_per_source):
    bins = defaultdict(list)
    for chunk in chunks:
        bins[chunk.bin_id].append(chunk)
    assert not any(chunk.n_tokens for chunk in bins.pop(None, []))
    for bin_chunks in bins.values():
        offset = 0
        for chunk in sorted(bin_chunks, key=lambda chunk: chunk.bin_offset):
            assert chunk.bin_offset == offset
            offset += chunk.n_tokens
        assert offset <= capacity and len(
            {chunk.cluster for chunk in bin_chunks}
        ) == len(bin_chunks)
        assert (
            max(Counter(c.source for c in bin_chunks if c.source).values(), default=0)
            <= max_per_source
        )
    return bins


@pytest.mark.parametrize("per_source", [1, 3, None])
def test_assigns_each_chunk_to_best_fit_compatible_bin(per_source):
    rng = random.Random(per_source or 0)
    chunks = [
        (
            rng.randint(1, 20),
            rng.choice([0, 1, 1, 2, 4]),
            rng.choice([0, 1, 1 << rng.randrange(90)]),
        )
        for _ in range(400)
    ]
    bins, expected = [], []
    for size, source, cluster in chunks:
        candidates = [
            (-sum(chunk[0] for chunk in bin_chunks), bin_id)
            for bin_id, bin_chunks in enumerate([*bins, []])
            if sum(chunk[0] for chunk in bin_chunks) + size <= 50
            and not any(cluster & chunk[2] for chunk in bin_chunks)
            and sum(bool(source & chunk[1]) for chunk in bin_chunks)
            < (per_source or 999)
        ]
        negated_offset, bin_id = min(candidates)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))
        expected.append((bin_id, -negated_offset))
    assert list(best_fit(*zip(*chunks), 50, per_source)) == expected


def test_packs_all_corpus_tokens_within_one_bin_of_unconstrained_best_fit(spark, usual):
    chunks = queries.best_fit_packing(spark, usual).collect()
    bins = assert_valid_packing(chunks, 2048, 4)
    tokens_per_doc = Counter()
    for chunk in chunks:
        tokens_per_doc[chunk.doc_id] += chunk.n_tokens
        assert chunk.doc_offset == 2048 * chunk.piece_no
    assert tokens_per_doc == {
        doc["doc_id"]: len(doc["text"].split())
        for doc in read_stored_rows(usual, "documents")
    }

    unconstrained_gaps = []
    for size in sorted((chunk.n_tokens for chunk in chunks), reverse=True):
        if best_gap := min(
            [gap for gap in unconstrained_gaps if gap >= size], default=0
        ):
            unconstrained_gaps.remove(best_gap)
        unconstrained_gaps.append((best_gap or 2048) - size)
    assert len(bins) <= len(unconstrained_gaps) + 1


def test_spreads_skewed_source_and_cluster_across_shards(spark):
    records = [
        (n, prose(n * (n % 3), 3 + n % 3 * (n % 17)), "aa", f"s{n % 9 % 6}")
        for n in range(900)
    ]
    docs_df = create_documents_df(spark, records + [records[1]] * 300)
    packed_df = pack_documents(docs_df, 64, 2, pieces_per_shard=100)
    assert_valid_packing(packed_df.collect(), 64, 2)
    shard_sizes = Counter(bin_id >> 32 for (bin_id,) in rows(packed_df, "bin_id"))
    assert shard_sizes.total() == 1200 and max(shard_sizes.values()) < 150
    assert rows(
        pack_documents(docs_df.repartition(5), 64, 2, pieces_per_shard=100)
    ) == rows(packed_df)


def test_handles_edge_case_rows(spark):
    records = [
        (1, None),
        (2, " \n"),
        (None, "a b", None, None),
        (3, "x"),
        (3, "x"),
        (4, "w " * 250_001),
    ]
    packed_df = pack_documents(
        with_conflicting_columns(create_documents_df(spark, records)), 100_000
    )
    assert_valid_packing(packed_df.collect(), 100_000, 4)
    assert rows(packed_df, "doc_id", "copy_no", "doc_offset", "n_tokens") == [
        (None, 0, 0, 2),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 1),
        (3, 1, 0, 1),
        (4, 0, 0, 100_000),
        (4, 0, 100_000, 100_000),
        (4, 0, 200_000, 50_001),
    ]
    assert pack_documents(create_documents_df(spark, [])).isEmpty()


def test_accepts_custom_size_and_cluster_columns(spark):
    docs_df = create_documents_df(spark, [(n, "same") for n in range(1, 5)])
    packed_df = pack_documents(
        docs_df, 10, None, size=col("doc_id"), cluster=col("doc_id") % 2
    )
    assert rows(packed_df, "doc_id", "bin_id", "bin_offset") == [
        (1, 1, 2),
        (2, 1, 0),
        (3, 0, 4),
        (4, 0, 0),
    ]
