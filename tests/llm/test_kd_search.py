import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from daymark.llm.kd_search import Box, TreeSearch, quantize, top_inner_products
from tests.datasets import values
from tests.llm.samples import make_embeddings_df


def brute_force_knn(
    queries: dict, candidates: dict, k: int, skip_own_id: bool = True
) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates.items()
            if vec_id != query_id or not skip_own_id
        )
        rows += [
            (query_id, n + 1, vec_id, -score)
            for n, (score, vec_id) in enumerate(ranked[:k])
        ]
    return rows


def search(spark, queries, candidates, **options) -> list[tuple]:
    dfs = (make_embeddings_df(spark, rows, "long") for rows in (queries, candidates))
    return values(top_inner_products(*dfs, **options))


@pytest.mark.parametrize(
    "width, largest, options",
    [
        (3, 2, {"shard_rows": 15, "block_rows": 10, "leaf_rows": 2}),
        (24, 1000, {"shard_rows": 150, "leaf_rows": 16, "skip_own_id": False}),
        (3, 10**9, {"shard_rows": 200, "leaf_rows": 16}),
        (3, 10**5, {"shard_rows": 200, "leaf_rows": 16}),
    ],
)
def test_search_matches_brute_force(spark, width, largest, options):
    matrix = np.random.default_rng(1).integers(-largest, largest + 1, (400, width))
    matrix[::3] = matrix[0]
    candidates = dict(enumerate(matrix.tolist(), start=-50))
    queries = {
        vec_id: vector for vec_id, vector in candidates.items() if vec_id % 16 == 0
    }
    expected = brute_force_knn(queries, candidates, 5, options.get("skip_own_id", True))
    assert (
        search(spark, queries.items(), candidates.items(), k=5, **options) == expected
    )


def test_tree_prunes_most_comparisons_in_low_dimensions():
    points = np.random.default_rng(2).integers(-1000, 1000, (20_000, 3)).astype(float)
    tree_search = TreeSearch(points, points[:50], np.full(50, -1), k=5)
    tree_search.run(Box.around(points, np.arange(len(points)), leaf_rows=32))
    assert np.array_equal(tree_search.scores, -np.sort(-points[:50] @ points.T)[:, :5])
    assert tree_search.comparisons < 0.02 * 50 * len(points)


def test_duplicate_vectors_are_pruned_by_id():
    points = np.random.default_rng(3).integers(-100, 100, (30_000, 3)).astype(float)
    points[::3] = 500
    root = Box.around(points, np.arange(len(points)), leaf_rows=32)
    tree_search = TreeSearch(points, points[:1], np.array([0]), k=5)
    tree_search.run(root)
    assert (
        tree_search.rows.tolist() == [[3, 6, 9, 12, 15]]
        and tree_search.comparisons < 500
    )

    # Another shard already found five duplicates; only two here beat its fifth on the ID tie-break.
    bounded_search = TreeSearch(points, points[:1], np.array([0]), k=5)
    bounded_search.raise_floors(np.array([0]), tree_search.floors, np.array([7]))
    bounded_search.run(root)
    assert bounded_search.rows.tolist() == [[3, 6, -1, -1, -1]]


@pytest.mark.parametrize("number", [np.float32, float, object])
def test_ties_are_broken_by_lowest_row_index_at_every_rank(number):
    rng = np.random.default_rng(4)
    for _ in range(100):
        num_points, k, leaf_rows = rng.integers(1, [50, 12, 8]).tolist()
        matrix = rng.integers(-1, 2, (num_points, 2))
        points = matrix.astype(number)
        vectors = dict(enumerate(matrix.tolist()))
        tree_search = TreeSearch(points, points, np.arange(num_points), k)
        tree_search.run(Box.around(points, np.arange(num_points), leaf_rows))
        hit_indices = np.argwhere(tree_search.rows >= 0)
        actual = [
            (query, n + 1, tree_search.rows[query, n], tree_search.scores[query, n])
            for query, n in hit_indices
        ]
        assert actual == brute_force_knn(vectors, vectors, k)


def test_handles_edge_cases_and_empty_input(spark):
    valid_vectors = {1: [1, 2], 2: [3], 3: [], 4: [0, 0, 5], 5: [1, 1]}
    dirty_rows = [
        (None, [9, 9]),
        (6, None),
        (7, [9, None]),
        (5, [2, 2]),
        (5, None),
        (1, [1, 2]),
    ]
    rows = [*valid_vectors.items(), *dirty_rows]
    assert search(spark, rows, rows) == brute_force_knn(
        valid_vectors, valid_vectors, 10
    )
    assert search(spark, rows, []) == search(spark, [], rows) == []
    assert search(spark, rows[:1], rows[:1]) == []


def test_score_overflowing_long_raises(spark):
    with pytest.raises(PythonException, match="Overflow"):
        search(spark, [(1, [2**40])], [(2, [2**40])])


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [[0.001, -0.0001, 1.0], [1.0, math.nan], [-math.inf], [None], None]
    df = make_embeddings_df(spark, enumerate(vectors), "float")
    quantized = values(df.select("vec_id", quantize("embedding")))
    assert [vector for _, vector in quantized] == [
        [1, -1, 1024],
        None,
        None,
        None,
        None,
    ]
    with pytest.raises(TypeError, match="quantize"):
        top_inner_products(df, df)
