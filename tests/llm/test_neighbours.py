import math

import numpy as np
import pytest

from casemart.llm.forest import Forest
from casemart.llm.neighbours import ForestSettings, measure_recall, nearest_neighbours
from tests.compare import assert_rows_equal
from tests.llm.corpora import make_documents_df, with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def scattered(random) -> np.ndarray:
    return random.normal(size=(3000, 24)) * random.lognormal(0, 0.5, size=(3000, 1))


def clustered(random) -> np.ndarray:
    return (
        random.normal(size=(30, 24))[random.integers(30, size=3000)]
        + random.normal(size=(3000, 24)) * 0.2
    )


def a_third_equal(random) -> np.ndarray:
    vectors = random.normal(size=(3000, 24))
    vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize("make", [scattered, clustered, a_third_equal])
def test_recall_against_brute_force(spark, uncoalesced, make):
    matrix = make(np.random.default_rng(0)).astype(np.float32).astype(np.float64)
    vectors_df = make_documents_df(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = nearest_neighbours(
        vectors_df, queries_df, 10, ForestSettings(leaf_size=48, sample_rows=1500)
    )
    rows = result_df.orderBy("query_id", "rank").collect()

    ground_truth = set()
    for query_id in range(0, len(matrix), 20):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        ground_truth.update(
            (query_id, vec_id)
            for vec_id in [
                idx for idx in np.argsort(-scores, kind="stable") if idx != query_id
            ][:10]
        )
        actual = [(-row.score, row.vec_id) for row in rows if row.query_id == query_id]
        assert len(set(actual)) == 10 and actual == sorted(
            (-scores[vec_id], vec_id) for _, vec_id in actual
        )
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in rows}) / len(
        ground_truth
    )
    assert (
        recall >= 0.9
        and measure_recall(result_df, vectors_df, queries_df, 10) == recall
    )


def test_traversal_covers_all_leaves_and_clustered_data_needs_few_visits():
    sample = clustered(np.random.default_rng(1))
    sample /= np.linalg.norm(sample, axis=1, keepdims=True)
    forest = Forest.grow(sample, 1.0, trees=4, depth=5)
    visit_order = list(forest.visits(sample[0]))
    assert (
        sorted(visit_order) == list(range(128))
        and visit_order[:4] == forest.leaves_of(sample[:1])[0].tolist()
    )
    assert forest.visits_needed(sample, 10, 0.95) <= 8


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, -1.0]),
        (3, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
        (6, [0.0, 1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    vectors_df = with_clashing_columns(make_documents_df(spark, rows, VECTOR_SCHEMA))
    result_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 or vec_id >= 10 or vec_id is null")
    )
    assert_rows_equal(
        result_df, [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 6, 0.0), (0, 4, 4, -1.0)]
    )


def test_identical_vectors_spanning_multiple_blocks(spark):
    vectors_df = make_documents_df(
        spark, [(vec_id, [1.0, 2.0]) for vec_id in range(6000)], VECTOR_SCHEMA
    )
    result_df = (
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 2 = 1"), 2)
        .groupBy("rank", "vec_id", "score")
        .count()
    )
    assert_rows_equal(result_df, [(1, 0, 5.0, 3000), (2, 1, 5.0, 2999), (2, 2, 5.0, 1)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors_df = make_documents_df(spark, rows, VECTOR_SCHEMA)
    result_df = nearest_neighbours(vectors_df, vectors_df)
    assert result_df.count() == 0 and result_df.columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
