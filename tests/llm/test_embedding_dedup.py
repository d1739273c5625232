import math

import numpy as np
import pytest

from daymark.llm.embedding_dedup import PrincipalAxes, find_near_duplicate_vectors
from tests.datasets import values
from tests.llm.samples import make_embeddings_df, reference_components


def brute_force_dedup(matrix: np.ndarray, threshold: float) -> list[tuple]:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(matrix), dtype=bool
    )
    roots = reference_components(range(len(matrix)), np.argwhere(adjacency).tolist())
    return [
        (vec_id, adjacency[vec_id].sum(), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id in roots
    ]


@pytest.mark.parametrize(
    "count, width, threshold, block_rows",
    [(3000, 32, 0.9, 10_000), (600, 32, 0.9, 50), (600, 3, 0.999, 20), (40, 1, 0.5, 7)],
)
def test_edge_counts_and_components_match_brute_force(
    spark, count, width, threshold, block_rows
):
    rng = np.random.default_rng(width)
    centroids = rng.normal(size=(count // 4, width)) * np.linspace(2, 0.2, width)
    # With this much noise, many pairs within a cluster fall just above or below the threshold.
    matrix = centroids[rng.integers(len(centroids), size=count)]
    matrix += 0.4 * rng.normal(size=matrix.shape)
    matrix[::30], matrix[1::50] = matrix[0], 3 * matrix[0]

    df = make_embeddings_df(spark, enumerate(matrix.tolist()))
    result_df = find_near_duplicate_vectors(
        df, threshold, block_values=block_rows * width
    )
    assert values(result_df) == brute_force_dedup(matrix, threshold)


def test_tiles_in_dense_cluster_count_all_duplicates(spark):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(600, 16))
    matrix[::2] = matrix[0] + 0.02 * rng.normal(size=(300, 16))
    matrix[::10] = matrix[0]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(matrix.tolist())), block_values=640
    )
    assert values(result_df) == brute_force_dedup(matrix, 0.9)


def test_principal_axes_capture_variance_not_mean_offset(spark):
    matrix = np.random.default_rng(6).normal(size=(500, 4)) * [0.1, 0.1, 1, 0.1] + [
        3,
        0,
        0,
        0,
    ]
    df = make_embeddings_df(spark, enumerate(matrix.tolist())).selectExpr(
        "embedding AS vector"
    )
    axes = PrincipalAxes.fit(df, width=4)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    assert abs(axes.basis[2, 0]) > 0.99
    assert axes.variances == pytest.approx((unit_vectors @ axes.basis).var(axis=0))


def test_bounds_are_checked_earlier_when_variance_is_concentrated():
    uniform_variances = np.full(64, 1 / 64)
    decaying_variances = 0.5 ** np.arange(1, 65)
    assert PrincipalAxes(np.eye(64), uniform_variances).stage_ends(0.9) == [32]
    assert PrincipalAxes(np.eye(64), decaying_variances).stage_ends(0.9) == [8, 16, 32]
    assert PrincipalAxes(np.eye(1), np.ones(1)).stage_ends(0.9) == []


def test_grouping_is_transitive_and_threshold_is_inclusive(spark):
    df = make_embeddings_df(
        spark, [(3, [1.0, 0.0]), (2, [4.0, 3.0]), (1, [3.0, 4.0]), (0, [-1.0, 0.0])]
    )
    assert values(find_near_duplicate_vectors(df, threshold=0.8)) == [
        (0, 0, 0, True),
        (1, 1, 1, True),
        (2, 2, 1, False),
        (3, 1, 1, False),
    ]


def test_handles_edge_cases_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    similar_rows = [
        (10, [1.0]),
        (11, [1e300, 0.0, 1e290]),
        (12, [1e-300, -0.0]),
        (13, [1e-300, 0.0]),
    ]
    bad_id_rows = [(10, [1.0]), (11, None), (None, [1.0])]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(
            spark, [*enumerate(invalid_vectors), *similar_rows, *bad_id_rows]
        )
    )
    assert values(result_df) == [
        (vec_id, 0, vec_id, True) for vec_id in range(len(invalid_vectors))
    ] + [(vec_id, 3, 10, vec_id == 10) for vec_id, _ in similar_rows]
    assert find_near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []


def test_handles_large_groups_of_exact_and_near_duplicates(spark, any_grouping):
    vectors = [
        [[-0.0, 1.0], [1.0, vec_id / 1000], None][vec_id % 3] for vec_id in range(90)
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors)), block_values=20
    )
    assert values(result_df, "vec_id", "n_links", "component_id") == [
        (vec_id, 29, vec_id % 3) if vec_id % 3 < 2 else (vec_id, 0, vec_id)
        for vec_id in range(90)
    ]
