"""Sample distinct SentencePiece segmentations of each text, and decode them.

Adding Gumbel noise to the log probability of every segmentation and keeping the top k samples k
of them without replacement (Kool, van Hoof and Welling, 2019). A* search finds those k without
enumerating the rest: its agenda (a priority queue) holds sets of segmentations, each keyed by the
maximum perturbed score of its members, which can be sampled from the set's total probability alone
(Maddison, Tarlow and Minka, 2014). The lattice's forward sums give these totals exactly, so the
search runs backward from the end of a text, and every set popped from the agenda yields one sample.
"""

import heapq
import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm.arrays import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from daymark.llm.lattice import Lattice, Vocabulary
from daymark.llm.tasks import column_type, map_slices, sanitize_text
from daymark.session import ship_library

# The lattice and its paths use about 100 times as much memory as the input text.
_SLICE_BYTES = 1 << 20
# With fewer segments left, a vectorized step costs more than finishing each one individually.
_MIN_SEGMENTS_PER_STEP = 32


def sample_segmentations(
    documents: DataFrame,
    vocabulary: Vocabulary,
    samples: int = 3,
    alpha: float = 1.0,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `samples` distinct segmentations of each full text, or all of them if fewer exist.

    A segmentation is sampled in proportion to the product of its piece probabilities raised to the
    power `alpha`; a lower `alpha` gives more diverse samples. Sampling is deterministic given `seed`,
    the row's id and its text, so reruns and task retries return the same rows. No shuffle is needed.

    Returns the id and:
    - `sample`: the 1-based index in sampling order.
    - `ids`: the piece ids.
    - `log_prob`: the natural log of the segmentation's probability, given the text.
    - `log_inclusion`: the log probability of exceeding the highest perturbed score not sampled.
      Weighting samples by exp(log_prob - log_inclusion) gives unbiased estimates of expectations
      over all segmentations.
    - `round_trip`: whether the ids decode back to the text. Always true with byte fallback.

    Null or empty text yields one sample with no ids. A null id seeds the sampler like any other id,
    duplicate rows get identical samples, and other columns are ignored.
    """
    if samples < 1 or alpha <= 0:
        raise ValueError("samples and alpha must be positive")
    vocab_bc = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def sample_batch(batch: pa.RecordBatch) -> list:
        lattice = Lattice(vocab_bc.value, batch["text"], alpha)
        searches = _Sampler(lattice).search(
            batch["key"].to_numpy().view(np.uint64), samples
        )
        paths = [path for search in searches for path in search.found]
        row_idx = np.repeat(
            np.arange(len(batch)), [len(search.found) for search in searches]
        )
        ids = list_array(
            np.concatenate(
                [lattice.edge_piece.take(path.edges[::-1]) for path in paths]
            ),
            lengths_to_offsets([len(path.edges) for path in paths]),
        )
        return [
            batch["id"].take(row_idx),
            [i + 1 for search in searches for i in range(len(search.found))],
            ids,
            [path.log_prob for path in paths],
            [
                search.log_inclusion(path)
                for search in searches
                for path in search.found
            ],
            pc.equal(
                _decode(vocab_bc.value, ids),
                batch["text"].cast(pa.large_binary()).take(row_idx),
            ),
        ]

    input_df = documents.select(
        F.col(id_column).alias("id"),
        F.xxhash64(F.lit(seed), F.col(id_column).cast("string")).alias("key"),
        sanitize_text(text_column).alias("text"),
    )
    schema = f"""id {column_type(input_df, "id")}, sample int, ids array<int>, log_prob double,
        log_inclusion double, round_trip boolean"""
    sampled_df = map_slices(input_df, sample_batch, schema, slice_bytes=_SLICE_BYTES)
    return sampled_df.withColumnRenamed("id", id_column)


def decode_pieces(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of piece ids to text, returning null for a null array.

    Control pieces, nulls and out-of-vocabulary ids are skipped. Byte pieces that don't form
    valid UTF-8 decode to the replacement character.
    """
    spark = SparkSession.active()
    ship_library(spark)
    vocab_bc = spark.sparkContext.broadcast(vocabulary)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        piece_ids, offsets = flatten_lists(id_lists)
        in_vocab = pc.and_(
            pc.greater_equal(piece_ids, 0),
            pc.less(piece_ids, len(vocab_bc.value.surfaces)),
        )
        texts = _decode(
            vocab_bc.value, list_array(pc.if_else(in_vocab, piece_ids, None), offsets)
        )
        return pc.if_else(id_lists.is_valid(), texts, None).cast(pa.binary())

    return F.make_valid_utf8(F.arrow_udf(decode_batch, "binary")(ids).cast("string"))


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    piece_ids, offsets = flatten_lists(id_lists)
    data, piece_offsets = flatten_bytes(vocabulary.surface_array.take(piece_ids))
    texts = binary_array(data, piece_offsets[offsets])
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


@dataclass(slots=True)
class _Path:
    """A sampled segmentation, stored as lattice edges from the end of the text to the start."""

    edges: np.ndarray
    log_prob: float
    # The step where this path branches from an earlier one, and the edges already explored there.
    fork: int
    spent: tuple[int, ...]
    # For i >= fork: negative log probability of the paths in its set that share its first i steps.
    cost: np.ndarray


@dataclass(order=True, slots=True)
class _Hypothesis:
    """The set of segmentations that branch from `path` at a step in `range(low, high)`."""

    negated_score: float
    path: _Path = field(compare=False)
    low: int
    high: int


class _SearchState:
    """The A* agenda and sampled paths for one text."""

    def __init__(self, sampler: "_Sampler", key: int):
        self._sampler = sampler
        self._agenda: list[_Hypothesis] = []
        self.random = np.random.default_rng(key)
        self.found: list[_Path] = []
        # Path prefix of the current set. The initial empty prefix matches all segmentations.
        self.beginning = np.zeros(0, np.int32)
        self._score = self.random.gumbel()
        self._spent = ()
        self._fork_share = 1.0

    def complete(self, suffix: np.ndarray) -> None:
        """Record the current set's best path and push the rest of the set onto the agenda."""
        edges = np.concatenate([self.beginning, suffix])
        cost = np.zeros(len(edges) + 1)
        self._sampler.edge_cost.take(edges).cumsum(out=cost[1:])
        path = _Path(
            edges, 0.0 - cost[-1], max(len(self.beginning) - 1, 0), self._spent, cost
        )
        if self._spent:
            cost[path.fork] = cost[path.fork + 1] + math.log(self._fork_share)
        self.found.append(path)
        self._push(path, path.fork, len(edges))

    def pop(self) -> bool:
        """Pop the top hypothesis and narrow it to its best path's fork. Return False if none remain."""
        if not self._agenda:
            return False
        best = heapq.heappop(self._agenda)
        path, self._score = best.path, -best.negated_score
        low_cost = path.cost[best.low]
        high_cost = path.cost[best.high]
        threshold = low_cost - math.log1p(
            self.random.random() * math.expm1(low_cost - high_cost)
        )
        threshold = min(threshold, math.nextafter(high_cost, -math.inf))
        fork = (
            best.low
            + int(path.cost[best.low : best.high].searchsorted(threshold, "right"))
            - 1
        )
        self._push(path, best.low, fork)
        self._push(path, fork + 1, best.high)

        self._spent = (
            int(path.edges[fork]),
            *(path.spent if fork == path.fork else ()),
        )
        self.beginning = path.edges[: fork + 1].copy()
        self.beginning[fork], self._fork_share = self._sampler.other_edge(
            self._spent, self.random
        )
        return True

    def _push(self, path: _Path, low: int, high: int) -> None:
        """Push a set scored by its Gumbel-perturbed log probability, truncated at the current score."""
        low_cost = path.cost[low]
        high_cost = path.cost[high]
        if high_cost > low_cost:
            score = (
                math.log(-math.expm1(low_cost - high_cost))
                - low_cost
                + self.random.gumbel()
            )
            negated_score = float(np.logaddexp(-self._score, -score))
            heapq.heappush(self._agenda, _Hypothesis(negated_score, path, low, high))

    def log_inclusion(self, path: _Path) -> float:
        margin = (
            path.log_prob + self._agenda[0].negated_score if self._agenda else math.inf
        )
        return (
            margin
            if margin < -40
            else math.log(-math.expm1(-math.exp(min(margin, 40))))
        )


class _Sampler:
    """Runs the searches for all texts in a lattice in lockstep to vectorize backward sampling."""

    def __init__(self, lattice: Lattice):
        self._lattice = lattice
        self.edge_cost = lattice.edge_costs()
        self._edge_share = np.exp(-self.edge_cost.astype(np.float32))
        # Each node's last edge absorbs any probability mass lost to rounding.
        self._edge_share[lattice.first_edge[lattice.layers[1] + 1 :] - 1] = np.inf

    def search(self, keys: np.ndarray, samples: int) -> list[_SearchState]:
        searches = [_SearchState(self, key) for key in keys.tolist()]
        self._complete(dict(enumerate(searches)))
        for _ in range(samples - 1):
            self._complete(
                {
                    text_idx: search
                    for text_idx, search in enumerate(searches)
                    if search.pop()
                }
            )
        return searches

    def other_edge(
        self, explored: tuple[int, ...], rng: np.random.Generator
    ) -> tuple[int, float]:
        """Sample a new edge into the same node as `explored`. Return it and its sampling probability."""
        first_edge = self._lattice.first_edge
        next_node = first_edge.searchsorted(explored[0], "right")
        edges = [
            e
            for e in range(first_edge[next_node - 1], first_edge[next_node])
            if e not in explored
        ]
        costs = [self.edge_cost[edge] for edge in edges]
        _, cost, edge = min(
            (cost - rng.gumbel(), cost, e) for cost, e in zip(costs, edges)
        )
        return edge, 1 / sum(math.exp(cost - other_cost) for other_cost in costs)

    def _complete(self, searches: dict[int, _SearchState]) -> None:
        offsets = self._lattice.text_offsets.tolist()
        cursors, spans = offsets[:-1], {}
        uniforms = np.empty(offsets[-1] + 1, np.float32)
        for text_idx, search in searches.items():
            prefix_length = self._lattice.edge_length.take(search.beginning).sum()
            cursors[text_idx] = offsets[text_idx + 1] - int(prefix_length)
            spans[text_idx] = slice(offsets[text_idx] + 1, cursors[text_idx] + 1)
            search.random.random(dtype=np.float32, out=uniforms[spans[text_idx]])
        path_edges = self._descend(np.array(cursors), uniforms)
        for text_idx, search in searches.items():
            edges = path_edges[spans[text_idx]]
            search.complete(edges.compress(edges >= 0)[::-1])

    def _descend(self, cursors: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Sample each text backward from its cursor. Return the edge ending at each position.

        When a set is split by its next edge, one subset inherits its score and so stays on top of
        the agenda. That subset is sampled by edge probability, for all segments at once.
        """
        lattice = self._lattice
        limits = np.repeat(cursors, np.diff(lattice.text_segments))
        positions = np.minimum(lattice.segment_offsets[1:], limits)
        depths = np.maximum(positions - lattice.segment_offsets[:-1], 0)
        nodes = lattice.layers[depths] + lattice.segment_lane
        path_edges = np.full(len(uniforms), -1, np.int32)
        while True:
            active = np.flatnonzero(nodes >= lattice.layers[1])
            nodes = nodes[active]
            positions = positions[active]
            if len(nodes) < _MIN_SEGMENTS_PER_STEP:
                break
            path_edges[positions] = edges = self._draw_edges(nodes, uniforms[positions])
            nodes = lattice.edge_start[edges]
            positions = positions - lattice.edge_length[edges]
        for node, position in zip(nodes.tolist(), positions.tolist()):
            self._finish_segment(node, position, uniforms, path_edges)
        return path_edges

    def _finish_segment(
        self, node: int, end: int, uniforms: np.ndarray, path_edges: np.ndarray
    ) -> None:
        """Sample an incoming edge for each node in the segment up to `node`, then backtrack from it."""
        layers = self._lattice.layers
        depth = int(layers.searchsorted(node, "right")) - 1
        span = slice(end - depth + 1, end + 1)
        edges = self._draw_edges(
            layers[1 : depth + 1] + node - layers[depth], uniforms[span]
        )
        lengths = self._lattice.edge_length[edges].tolist()
        path_indices = []
        while depth:
            path_indices.append(depth - 1)
            depth -= lengths[depth - 1]
        path_edges[span][path_indices] = edges[path_indices]

    def _draw_edges(self, nodes: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
        """Select an incoming edge for each node by inverse transform sampling from `uniforms`."""
        edges = self._lattice.first_edge.take(nodes)
        residuals = uniforms - self._edge_share[edges]
        pending = np.flatnonzero(residuals >= 0)
        residuals = residuals[pending]
        while len(pending):
            edges[pending] = candidates = edges[pending] + 1
            residuals -= self._edge_share[candidates]
            still_pending = np.flatnonzero(residuals >= 0)
            pending = pending[still_pending]
            residuals = residuals[still_pending]
        return edges
