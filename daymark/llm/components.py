"""Cluster near duplicates by finding the connected components of their similarity graph."""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymark.llm.skew import skew_join
from daymark.session import ship_library
from daymark.sources.storage import materialize

EDGE_SCHEMA = "node long, root long"

_BATCHES_PER_MERGE = 100


class UnionFind:
    """Task-local disjoint sets over `range(size)`, with vectorized unions."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def roots(self) -> np.ndarray:
        """Return each element's root, which is the smallest member of its set."""
        while not np.array_equal(
            grandparent := self._parent[self._parent], self._parent
        ):
            self._parent = grandparent
        return self._parent

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            roots = self.roots()
            left, right = roots[left], roots[right]
            unmerged = np.flatnonzero(left != right)
            left, right = left[unmerged], right[unmerged]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )

    def links(self, nodes: np.ndarray) -> pa.Table:
        """Return an `EDGE_SCHEMA` table mapping each non-root node in `nodes` to its root."""
        roots = nodes[self.roots()]
        return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the smallest node in its component as `root`. Roots have no row.

    `edges` is an undirected edge list with `EDGE_SCHEMA`. Large-star and small-star steps
    (Kiveris et al., 2014) alternate until every component is a star. The edge count never grows,
    and each iteration is written to shared storage, so a lost executor costs at most one iteration.
    No step collects a whole component: edges are partitioned by their larger node, and a skew join
    handles the roots of large components.
    """
    ship_library(edges.sparkSession)
    edges = edges.select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    ).where(F.col("node") != F.col("root"))
    while True:
        partitioned_edges = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(partitioned_edges.mapInArrow(_merge_stars, EDGE_SCHEMA))
        if _is_star_forest(edges):
            return edges.distinct()
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        edges = skew_join(edges, parents, "root", "left").select(
            "node", F.coalesce("above", "root").alias("root")
        )


def _merge_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node reachable within each chunk of this partition's edges."""
    batches = iter(batches)
    while chunk := list(islice(batches, _BATCHES_PER_MERGE)):
        edges = pa.Table.from_batches(chunk)
        nodes, endpoints = np.unique(
            np.append(edges["node"], edges["root"]), return_inverse=True
        )
        union_find = UnionFind(len(nodes))
        union_find.join(endpoints[: len(edges)], endpoints[len(edges) :])
        yield from union_find.links(nodes).to_batches()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node has exactly one root and no root has a parent."""
    assignments = edges.select(F.explode(F.array("node", "root")).alias("node"), "root")
    has_conflict = (F.min("root") != F.max("root")).alias("in_dispute")
    return assignments.groupBy("node").agg(has_conflict).where("in_dispute").isEmpty()
