"""Test nearest-neighbour search with the permutation index against brute-force search."""

import math

import numpy as np
import pytest

from cartwheel.llm import queries
from cartwheel.llm.neighbours import InvertedFile, build_index, nearest_neighbours
from cartwheel.sources.tables import small_table
from tests.llm.corpus import read_stored_rows, with_conflicting_columns
from tests.support import get_data_dir, rows


def create_vectors_df(spark, records):
    return with_conflicting_columns(
        small_table(spark, records, "vec_id bigint, embedding array<double>")
    )


def test_recall_and_scores_against_brute_force(spark):
    data_dir = get_data_dir("sf0.1")
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_stored_rows(data_dir, "embeddings")
    }
    unit_vectors = {n: vector / np.linalg.norm(vector) for n, vector in vectors.items()}
    actual = rows(queries.similar_embeddings(spark, data_dir))
    query_ids = [n for n in sorted(unit_vectors) if n % 50 == 0]
    assert [row[:2] for row in actual] == [
        (n, rank) for n in query_ids for rank in range(1, 6)
    ]
    assert [row[3] for row in actual] == pytest.approx(
        [unit_vectors[r[0]] @ unit_vectors[r[2]] for r in actual], 1e-12
    )
    exact_neighbours = {
        (query_id, n)
        for query_id in query_ids
        for _, n in sorted(
            (-unit_vectors[query_id] @ unit_vectors[n], n)
            for n in unit_vectors
            if n != query_id
        )[:5]
    }
    assert len(exact_neighbours & {(row[0], row[2]) for row in actual}) >= 0.95 * len(
        exact_neighbours
    )


def test_inverted_file_computes_footrule_distance():
    rng = np.random.default_rng(0)
    query, *rankings = [rng.permutation(30)[:6].tolist() for _ in range(200)]

    def get_rank(pivot, ranking):
        return ranking.index(pivot) if pivot in ranking else 6

    expected = [
        sum(abs(get_rank(p, query) - get_rank(p, r)) for p in range(30))
        for r in rankings
    ]
    assert (
        InvertedFile(np.array(rankings), 30).footrule(np.array(query)).tolist()
        == expected
    )


def test_spreads_duplicate_vectors_across_shards_and_breaks_ties_by_lowest_id(spark):
    points = np.random.default_rng(1).normal(size=(900, 8))
    points[::3] = points[0]
    vectors_df = create_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors_df, vectors_per_shard=100)
    assert max(count for _, count in rows(index.entries.groupBy("shard").count())) < 150
    neighbours_df = nearest_neighbours(
        index, vectors_df.filter("vec_id % 150 = 3"), 3, 10, queries_per_block=2
    )
    assert rows(neighbours_df, "query_id", "vec_id") == [
        (query_id, n)
        for query_id in range(3, 900, 150)
        for n in ((0, 6, 9) if query_id == 3 else (0, 3, 6))
    ]


def test_ignores_invalid_vectors(spark):
    valid_records = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (2, [1e300, 1e300]),
        (3, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = create_vectors_df(
        spark,
        [*valid_records, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])],
    )
    actual = rows(nearest_neighbours(build_index(vectors_df), vectors_df))
    assert [row[:3] for row in actual] == [
        (1, 1, 2),
        (1, 2, 3),
        (2, 1, 1),
        (2, 2, 3),
        (3, 1, 2),
        (3, 2, 1),
    ]
    assert [row[3] for row in actual[:2]] == pytest.approx([math.sqrt(0.5), -1])


@pytest.mark.parametrize("records", [[], [(0, [1.0, 2.0])]], ids=["none", "one"])
def test_returns_no_rows_with_fewer_than_two_vectors(spark, records):
    vectors_df = create_vectors_df(spark, records)
    assert nearest_neighbours(build_index(vectors_df), vectors_df).isEmpty()
