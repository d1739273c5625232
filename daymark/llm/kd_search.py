"""Exact top-k maximum inner product search, using one KD-tree per candidate shard.

Shards are searched in batches of increasing size. Each query uses its k-th best hit from earlier
batches as a lower bound, which prunes tree nodes and filters out lower-scoring hits before the
shuffle. That hit's id also prunes ties, which avoids comparing and shuffling every duplicate of a
frequent vector.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daymark.llm.vectors import as_matrix, is_finite, deduplicate_vectors_by_id
from daymark.operators.frames import create_small_dataframe
from daymark.session import ship_library
from daymark.sources.storage import materialize

_HITS_SCHEMA = "query_id long, id long, score long"
_BATCH_GROWTH_FACTOR = 16


def quantize(vector: Column | str, scale: int = 1024) -> Column:
    """Quantize each component x to floor(scale * x). Return null if any is null or non-finite."""
    quantized = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(vector), quantized)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    leaf_rows: int = 256,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, or all if there are fewer.

    Both inputs need an integer id and an integer vector (see `quantize`), so scores are exact; a
    hit whose score overflows a long raises an error. The output has `query_id`, a 1-based `rank`,
    the candidate id and `score`. Ties are broken by ascending id. `skip_own_id` excludes the
    candidate with the same id as the query.

    Rows with a null id, vector or component are dropped. Duplicate ids keep their smallest vector.
    Shorter vectors are zero-padded. Other columns are ignored.

    Each task holds about `shard_rows` candidates and `block_rows` queries. Both inputs are
    hash-partitioned by id, so duplicate vectors don't cause skew and neither input is broadcast.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    ship_library(spark)
    queries, query_count, query_width = _prepare_vectors(
        queries, id_column, vector_column
    )
    candidates, count, width = _prepare_vectors(candidates, id_column, vector_column)
    num_shards = math.ceil(count / shard_rows)
    num_blocks = math.ceil(query_count / block_rows)
    width = max(width, query_width)

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, width, k, skip_own_id, leaf_rows)

    def explode_range(start: int, stop: int) -> Column:
        return F.explode(F.sequence(F.lit(start), F.lit(stop - 1)).cast("array<long>"))

    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    top_k_df = create_small_dataframe(spark, [], f"{_HITS_SCHEMA}, rank int")
    batch_start = 0
    while num_blocks and batch_start < num_shards:
        batch_end = min(max(batch_start * _BATCH_GROWTH_FACTOR, 1), num_shards)
        top_k_df = materialize(top_k_df) if batch_start else top_k_df
        lower_bounds_df = top_k_df.where(F.col("rank") == k).select(
            "query_id", "score", "id"
        )
        query_df = (
            queries.join(lower_bounds_df.toDF("id", "floor", "floor_id"), "id", "left")
            .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(num_blocks)))
            .withColumn("shard", explode_range(batch_start, batch_end))
        )
        batch_df = (
            candidates.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(num_shards)))
            .where(F.col("shard").between(batch_start, batch_end - 1))
            .withColumn("block", explode_range(0, num_blocks))
        )
        cogrouped = query_df.groupBy("shard", "block").cogroup(
            batch_df.groupBy("shard", "block")
        )
        hits_df = cogrouped.applyInArrow(search, _HITS_SCHEMA).unionByName(
            top_k_df.drop("rank")
        )
        top_k_df = hits_df.withColumn("rank", F.row_number().over(window)).where(
            F.col("rank") <= k
        )
        batch_start = batch_end
    return top_k_df.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> tuple[DataFrame, int, int]:
    """Return the valid vectors deduplicated by id, their count and their maximum dimension."""
    dtype = df.schema[vector_column].dataType.simpleString()
    if dtype not in (
        "array<tinyint>",
        "array<smallint>",
        "array<int>",
        "array<bigint>",
    ):
        raise TypeError(f"{vector_column} is {dtype}; quantize it to integers first")
    vector = F.when(is_finite(vector_column), F.col(vector_column).cast("array<long>"))
    valid_df = materialize(deduplicate_vectors_by_id(df, id_column, vector).dropna())
    count, width = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    return valid_df, count, width or 1


@dataclass(frozen=True)
class Box:
    """A KD-tree node with sorted row indices and the min and max corners of their bounding box."""

    rows: np.ndarray
    corners: np.ndarray
    children: tuple["Box", ...]

    @classmethod
    def around(cls, points: np.ndarray, rows: np.ndarray, leaf_rows: int) -> "Box":
        """Build a tree by median splits on the widest dimension, with up to `leaf_rows` per leaf."""
        subset = points[rows]
        corners = np.array([subset.min(axis=0), subset.max(axis=0)])
        if len(rows) <= leaf_rows:
            return cls(rows, corners.ravel(), ())
        order = np.argsort(subset[:, np.argmax(corners[1] - corners[0])], kind="stable")
        children = (
            cls.around(points, np.sort(h), leaf_rows)
            for h in np.array_split(rows[order], 2)
        )
        return cls(rows, corners.ravel(), tuple(children))


class TreeSearch:
    """Batched best-first search of a KD-tree, using each query's k-th best hit as a lower bound.

    A row remains a candidate if its score exceeds the query's lower bound in `floors`, or if it
    equals that bound and its row index is at most the query's entry in `floor_rows`.
    """

    def __init__(
        self, points: np.ndarray, queries: np.ndarray, excluded_rows: np.ndarray, k: int
    ):
        self._points = points
        self._queries = queries
        self._own_rows = excluded_rows
        self._k = k
        # A box's upper bound uses the min corner for negative query components, else the max corner.
        self._signed = np.hstack([np.minimum(queries, 0), np.maximum(queries, 0)])
        self.floors = np.full(len(queries), -np.inf, points.dtype)
        self.floor_rows = np.full(len(queries), -1)
        self.scores = np.full((len(queries), k), -np.inf, points.dtype)
        self.rows = np.full((len(queries), k), -1)
        self.comparisons = 0

    def raise_floors(
        self, query_idx: np.ndarray, scores: np.ndarray, rows: np.ndarray
    ) -> None:
        """Tighten lower bounds. Each query must have k hits at least as good as its (score, row)."""
        better = np.flatnonzero(self._can_count(query_idx, scores, rows))
        self.floors[query_idx[better]], self.floor_rows[query_idx[better]] = (
            scores[better],
            rows[better],
        )

    def run(self, root: Box) -> None:
        all_query_idx = np.arange(len(self._queries))
        self._start_floors(root, all_query_idx)
        # Nodes in the heap have disjoint rows, so the first row index is a unique tie-breaker.
        heap = [(0, root.rows[0], root, all_query_idx, self._signed @ root.corners)]
        while heap:
            _, first_row, node, query_idx, bounds = heapq.heappop(heap)
            query_idx = query_idx[self._can_count(query_idx, bounds, first_row)]
            if len(query_idx) and not node.children:
                self._keep_best(node, query_idx)
            elif len(query_idx):
                for child, bounds in zip(
                    node.children, self._child_bounds(node, query_idx)
                ):
                    heapq.heappush(
                        heap, (-bounds.max(), child.rows[0], child, query_idx, bounds)
                    )

    def _can_count(
        self, query_idx: np.ndarray, scores: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        bounds = self.floors[query_idx]
        return (scores > bounds) | (
            (scores == bounds) & (rows <= self.floor_rows[query_idx])
        )

    def _child_bounds(self, node: Box, query_idx: np.ndarray) -> list[np.ndarray]:
        signed = self._signed[query_idx]
        return [signed @ child.corners for child in node.children]

    def _start_floors(self, node: Box, query_idx: np.ndarray) -> None:
        """Initialize each query's lower bound to the k-th best score in a greedily chosen node."""
        if node.children and len(node.rows) > 2 * self._k + 1:
            left_bounds, right_bounds = self._child_bounds(node, query_idx)
            self._start_floors(node.children[0], query_idx[left_bounds >= right_bounds])
            self._start_floors(node.children[1], query_idx[left_bounds < right_bounds])
        elif len(node.rows) >= self._k:
            kth_scores = np.partition(self._score(node, query_idx), -self._k, axis=1)[
                :, -self._k
            ]
            self.raise_floors(
                query_idx, kth_scores, np.full(len(query_idx), node.rows[-1])
            )

    def _score(self, node: Box, query_idx: np.ndarray) -> np.ndarray:
        scores = self._queries[query_idx] @ self._points[node.rows].T
        excluded_rows = self._own_rows[query_idx]
        col = np.searchsorted(node.rows[:-1], excluded_rows)
        has_self_match = node.rows[col] == excluded_rows
        scores[has_self_match, col[has_self_match]] = -np.inf
        self.comparisons += scores.size
        return scores

    def _keep_best(self, leaf: Box, query_idx: np.ndarray) -> None:
        scores = self._score(leaf, query_idx)
        active = np.flatnonzero(
            self._can_count(query_idx, scores.max(axis=1), leaf.rows[0])
        )
        query_idx = query_idx[active]
        scores = scores[active]
        hit, col = np.divmod(
            np.flatnonzero(scores >= self.floors[query_idx, None]), len(leaf.rows)
        )
        is_candidate = self._can_count(query_idx[hit], scores[hit, col], leaf.rows[col])
        hit, col = hit[is_candidate], col[is_candidate]

        hit_queries = np.append(np.repeat(query_idx, self._k), query_idx[hit])
        scores = np.append(self.scores[query_idx], scores[hit, col])
        rows = np.append(self.rows[query_idx], leaf.rows[col])
        order = np.lexsort((rows, -scores, hit_queries))
        top_k = order[
            np.searchsorted(hit_queries[order], query_idx)[:, None] + np.arange(self._k)
        ]
        self.scores[query_idx], self.rows[query_idx] = scores[top_k], rows[top_k]
        self.raise_floors(
            query_idx, self.scores[query_idx, -1], self.rows[query_idx, -1]
        )


def _search_shard(
    query_block: pa.Table,
    shard: pa.Table,
    width: int,
    k: int,
    skip_own_id: bool,
    leaf_rows: int,
) -> pa.Table:
    if not len(query_block) or not len(shard):
        return pa.table(
            dict.fromkeys(("query_id", "id", "score"), pa.array([], pa.int64()))
        )
    # Sort by id so that breaking ties by row index is equivalent to breaking them by id.
    shard = shard.sort_by("id")
    ids = shard["id"].to_numpy()
    query_ids = query_block["id"].to_numpy()
    points = as_matrix(shard["vector"], width)
    queries = as_matrix(query_block["vector"], width)
    # Floats are exact only while every sum fits in the mantissa; otherwise use Python integers.
    max_score = (
        np.abs(queries.astype(float)) @ np.abs(points.astype(float)).max(axis=0)
    ).max()
    dtype = np.float32 if max_score < 2**24 else float if max_score < 2**52 else object
    points = points.astype(dtype)
    queries = queries.astype(dtype)

    excluded_rows = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
    excluded_rows[(ids[excluded_rows] != query_ids) | (not skip_own_id)] = -1
    search = TreeSearch(points, queries, excluded_rows, k)
    lower_bounds = query_block.select(["floor", "floor_id"]).drop_null()
    search.raise_floors(
        np.flatnonzero(query_block["floor"].is_valid()),
        lower_bounds["floor"].to_numpy().astype(dtype),
        np.searchsorted(ids, lower_bounds["floor_id"]) - 1,
    )
    search.run(Box.around(points, np.arange(len(points)), leaf_rows))
    query_idx, rank_idx = np.nonzero(search.rows >= 0)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "id": ids[search.rows[query_idx, rank_idx]],
            "score": search.scores[query_idx, rank_idx].astype(np.int64),
        }
    )
