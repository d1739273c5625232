"""Near-duplicate embedding detection: a tiled cosine self-join that never materializes pairs.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and
concentrates the variance in the leading components. Each tile accumulates partial dot products
over those components first. The remaining components contribute at most the product of their norms
(Cauchy-Schwarz), so a vector can be pruned as soon as none of its pairs can reach the threshold.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daymark.llm.arrays import lengths_to_offsets
from daymark.llm.components import UnionFind, connected_components
from daymark.llm.skew import skew_join
from daymark.llm.vectors import as_matrix, is_finite, deduplicate_vectors_by_id
from daymark.session import ship_library
from daymark.sources.storage import materialize

_NUM_AXIS_BUCKETS = 1024
_TILE_ROWS = 512
# The first stage aims to cover a cumulative variance of this multiple of (1 - threshold).
_FIRST_STAGE_LEAD = 5
_MIN_STAGE_WIDTH = 8
# Allows for rounding error in the bounds, which are computed in single precision.
_COSINE_TOLERANCE = 1e-3


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = 1 << 22,
) -> DataFrame:
    """Cluster vectors by linking pairs with double-precision cosine similarity >= `threshold`.

    Returns one row per integer id with `n_links` (the number of direct neighbors), `component_id`
    (the minimum id in its connected component) and `kept` (true for that minimum id).

    Null vectors, zero vectors and vectors with a null or non-finite component have no links. Exact
    duplicates are linked, and are compared only once. Shorter vectors are zero-padded. Rows with a
    null id are dropped, duplicate ids keep their smallest valid vector, and other columns are
    ignored. Each task holds two blocks of about `block_values` vector components each.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    is_valid = is_finite(vector_column) & F.exists(vector_column, lambda x: x != 0)
    vector = F.when(is_valid, F.col(vector_column))
    digest = F.unhex(F.sha2(F.col("vector").cast("string"), 256))
    vectors_df = deduplicate_vectors_by_id(embeddings, id_column, vector)
    vectors_df = materialize(vectors_df.withColumn("digest", digest))
    distinct_df = materialize(
        vectors_df.dropna()
        .groupBy("digest")
        .agg(F.first("vector"), F.min("id"), F.count("*"))
        .toDF("digest", "vector", "node", "copies")
    )
    edges_df = materialize(
        _compare_all_blocks(distinct_df.drop("digest"), threshold, block_values)
    )
    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    clusters_df = (
        distinct_df.join(link_counts_df, "node", "left")
        .join(connected_components(edges_df), "node", "left")
        .select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        )
    )
    component_id = F.coalesce("component_id", "id")
    return skew_join(vectors_df.drop("vector"), clusters_df, "digest", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (F.col("id") == component_id).alias("kept"),
    )


def _scale_vectors(
    vectors: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, losslessly rescaled so that squaring cannot overflow."""
    matrix = as_matrix(vectors, width).astype(float)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _normalize_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    matrix, norms = _scale_vectors(pa.chunked_array([vectors]), width)
    return matrix / norms[:, None]


@dataclass(frozen=True)
class PrincipalAxes:
    """Orthonormal PCA basis of the unit vectors, with columns in descending order of variance.

    Embeddings from the same model often share a large mean that does not help to distinguish
    them, so the axes are computed from mean-centered data.
    """

    basis: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, rows: DataFrame, width: int) -> "PrincipalAxes":
        """Fit PCA on the entire `vector` column of `rows`, collecting only one moment matrix."""
        size = width + 1

        def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            moments = np.zeros((size, size))
            for batch in batches:
                # Append a constant 1 so that the last row accumulates the sums and the count.
                augmented = np.insert(
                    _normalize_vectors(batch["vector"], width), width, 1, axis=1
                )
                moments += augmented.T @ augmented
            cells = np.flatnonzero(np.tril(moments))
            yield pa.record_batch({"cell": cells, "value": moments.ravel()[cells]})

        ship_library(rows.sparkSession)
        partial_sums_df = rows.select("vector").mapInArrow(
            sum_moments, "cell long, value double"
        )
        sums = (
            partial_sums_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
        )
        moments = np.zeros(size * size)
        moments[sums["cell"].to_numpy()] = sums["value"].to_numpy()
        means = moments.reshape(size, size)[:, :-1] / max(moments[-1], 1)
        variances, basis = np.linalg.eigh(
            means[:-1] - np.outer(means[-1], means[-1]), UPLO="L"
        )
        return cls(basis[:, ::-1].copy(), variances[::-1].copy())

    def stage_ends(self, threshold: float) -> list[int]:
        """Return the component offset at which each pruning stage ends, excluding the last stage.

        A typical pair's upper bound is 1 minus the cumulative variance, so checking bounds before
        the first offset would prune too few pairs to justify the cost.
        """
        width = len(self.variances)
        cutoff = np.count_nonzero(
            np.cumsum(self.variances) < _FIRST_STAGE_LEAD * (1 - threshold)
        )
        first_end = min(max(int(cutoff) + 1, _MIN_STAGE_WIDTH), math.ceil(width / 2))
        return [
            first_end << n for n in range(width.bit_length()) if first_end << n < width
        ]


def _compare_all_blocks(
    distinct_df: DataFrame, threshold: float, block_values: int
) -> DataFrame:
    """Return each linked node's link count and minimum connected node within each block pair.

    Vectors are range-partitioned into equal-sized blocks along the first principal axis. The axis
    has a fixed number of buckets (`slab`), and rows within a bucket are distributed by hash so that
    dense clusters do not cause skew. Each row is compared only with blocks that are close enough
    along the axis to contain a match.
    """
    width = distinct_df.agg(F.max(F.size("vector"))).first()[0] or 1
    axes = PrincipalAxes.fit(distinct_df, width)
    first_axis = axes.basis[:, 0].copy()

    @F.arrow_udf("int")
    def assign_bucket(vectors: pa.Array) -> pa.Array:
        buckets = (
            (_normalize_vectors(vectors, width) @ first_axis + 1)
            * _NUM_AXIS_BUCKETS
            / 2
        )
        return pa.array(np.clip(buckets, 0, _NUM_AXIS_BUCKETS - 1).astype(np.int32))

    bucketed_df = materialize(distinct_df.withColumn("slab", assign_bucket("vector")))
    bucket_sizes = np.zeros(_NUM_AXIS_BUCKETS, np.int64)
    for bucket, size in bucketed_df.groupBy("slab").count().collect():
        bucket_sizes[bucket] = size
    # Split even small inputs into enough block pairs to use all cores.
    min_blocks = math.isqrt(
        4 * distinct_df.sparkSession.sparkContext.defaultParallelism
    )
    block_rows = max(
        min(block_values // width, math.ceil(bucket_sizes.sum() / min_blocks)), 1
    )
    starts = F.from_json(
        F.lit(json.dumps(lengths_to_offsets(bucket_sizes).tolist())), "array<long>"
    )

    def get_block(position: Column) -> Column:
        return F.floor(position / block_rows)

    bucket = F.col("slab")
    radius = math.ceil(_max_axis_distance(threshold) * _NUM_AXIS_BUCKETS / 2)
    block = get_block(
        starts[bucket] + F.pmod(F.xxhash64("node"), starts[bucket + 1] - starts[bucket])
    )
    first = get_block(starts[F.greatest(bucket - radius, F.lit(0))])
    last = get_block(starts[F.least(bucket + radius + 1, F.lit(_NUM_AXIS_BUCKETS))] - 1)
    return (
        bucketed_df.select(
            "*", block.alias("own"), F.explode(F.sequence(first, last)).alias("other")
        )
        .select(
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            "own",
            "node",
            "copies",
            "vector",
        )
        .groupBy("low", "high")
        .applyInArrow(
            lambda rows: _compare_blocks(rows, axes, threshold),
            "node long, links long, root long",
        )
    )


def _max_axis_distance(threshold: float) -> float:
    """Return the maximum distance between two linked unit vectors along any axis."""
    return math.sqrt(2 - 2 * threshold) + _COSINE_TOLERANCE


@dataclass(frozen=True)
class _Side:
    """The vectors on one side of a tile, sorted along the first principal axis.

    Each stage stores its components, its suffix norm (the norm of all later components) and the
    previous stage's suffix norm, which is negated in `as_right`. A single matrix multiplication
    then adds the stage's dot products to the bounds and replaces the previous product of suffix
    norms with the current one.
    """

    rows: np.ndarray
    as_left: list[np.ndarray]
    as_right: list[np.ndarray]

    @classmethod
    def all_of(
        cls, rotated: np.ndarray, rows: np.ndarray, ends: list[int]
    ) -> Iterator["_Side"]:
        rows = rows[np.argsort(rotated[rows, 0])]
        for start in range(0, len(rows), _TILE_ROWS):
            tile_rows = rows[start : start + _TILE_ROWS]
            zeros = np.zeros(len(tile_rows), rotated.dtype)
            suffix_norms = [
                np.linalg.norm(rotated[tile_rows, end:], axis=1) for end in ends
            ]
            parts = np.split(rotated[tile_rows], ends, axis=1)
            stages = list(zip(parts, [*suffix_norms, zeros], [zeros, *suffix_norms]))
            yield cls(
                tile_rows,
                [
                    np.column_stack([part, norm, prev_norm])
                    for part, norm, prev_norm in stages
                ],
                [
                    np.column_stack([part, norm, -prev_norm])
                    for part, norm, prev_norm in stages
                ],
            )

    def gap_to(self, other: "_Side") -> float:
        coords = self.as_left[0][:, 0]
        other_coords = other.as_left[0][:, 0]
        return max(coords[0] - other_coords[-1], other_coords[0] - coords[-1])


def _prune_candidates(
    left: _Side, right: _Side, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return each side's unpruned rows and their cosines, accurate to `_COSINE_TOLERANCE`."""
    left_idx = np.arange(len(left.rows))
    right_idx = np.arange(len(right.rows))
    bounds = None
    for left_stage, right_stage in zip(left.as_left, right.as_right):
        delta = left_stage[left_idx] @ right_stage[right_idx].T
        bounds = delta if bounds is None else np.add(bounds, delta, out=delta)
        is_candidate = bounds.max(axis=1) >= threshold - _COSINE_TOLERANCE
        # Copying the tile is only worthwhile when most of its rows are pruned.
        if 2 * np.count_nonzero(is_candidate) < len(left_idx):
            left_idx = left_idx[is_candidate]
            bounds = bounds[is_candidate]
            is_candidate = (
                bounds.max(axis=0, initial=-1) >= threshold - _COSINE_TOLERANCE
            )
            right_idx = right_idx[is_candidate]
            bounds = bounds[:, is_candidate]
        if not len(left_idx):
            break
    return left.rows[left_idx], right.rows[right_idx], bounds


def _compare_blocks(rows: pa.Table, axes: PrincipalAxes, threshold: float) -> pa.Table:
    rows = rows.sort_by("node")
    nodes = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    vectors, norms = _scale_vectors(rows["vector"], len(axes.basis))
    rotated = (vectors @ axes.basis / norms[:, None]).astype(np.float32)
    stage_ends = axes.stage_ends(threshold)
    low_sides, high_sides = (
        list(
            _Side.all_of(
                rotated, np.flatnonzero(pc.equal(rows["own"], rows[block])), stage_ends
            )
        )
        for block in ("low", "high")
    )
    is_same_block = rows["low"][0] == rows["high"][0]

    link_counts = np.zeros(len(rows), np.int64)
    union_find = UnionFind(len(rows))
    for i, left in enumerate(low_sides):
        for right in low_sides[i:] if is_same_block else high_sides:
            if left.gap_to(right) > _max_axis_distance(threshold):
                continue
            left_idx, right_idx, approx_cosines = _prune_candidates(
                left, right, threshold
            )
            if not len(left_idx):
                continue
            if (
                left is not right
                and approx_cosines.min() >= threshold + _COSINE_TOLERANCE
            ):
                # Fast path for dense clusters: every pair matches regardless of rounding error.
                link_counts[left_idx] += copies[right_idx].sum()
                link_counts[right_idx] += copies[left_idx].sum()
                members = np.append(left_idx, right_idx)
                union_find.join(members, np.full_like(members, members.min()))
                continue
            cosines = (
                vectors[left_idx]
                @ vectors[right_idx].T
                / np.outer(norms[left_idx], norms[right_idx])
            )
            is_linked = cosines >= threshold
            if left is right:
                is_linked &= left_idx[:, None] < right_idx
            link_counts[left_idx] += is_linked @ copies[right_idx]
            link_counts[right_idx] += copies[left_idx] @ is_linked
            # Most pairs in a cluster are already connected, so only union those that are not.
            roots = union_find.roots()
            src, dst = np.nonzero(
                is_linked & (roots[left_idx, None] != roots[right_idx])
            )
            union_find.join(left_idx[src], right_idx[dst])
    result = pa.table(
        {"node": nodes, "links": link_counts, "root": nodes[union_find.roots()]}
    )
    return result.filter(link_counts > 0)
