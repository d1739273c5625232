"""SentencePiece vocabulary and segmentation lattice for a batch of texts."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece

from daymark.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
)

_SPACE = 0x20
# This byte never occurs in UTF-8, so no piece can match across it.
_BOUNDARY_BYTE = 0xFF


@dataclass(frozen=True)
class Vocabulary:
    """Pieces with unigram probabilities. All fields except `byte_ids` are indexed by piece id."""

    surfaces: tuple[bytes, ...]
    log_probs: np.ndarray
    # False for control, unknown and byte pieces, which are not matched against the text.
    is_ordinary: np.ndarray
    # Byte-fallback piece ids, used for out-of-vocabulary characters.
    byte_ids: np.ndarray

    @classmethod
    def from_file(cls, model_path: str) -> "Vocabulary":
        """Load a SentencePiece model. Its normalization rules, if any, are not applied to texts.

        Unigram model scores are log probabilities and are used unchanged. BPE model scores are
        integers that encode the merge order, most frequent first, so the piece of rank r is
        assigned a probability proportional to 1 / r (Zipf's law). Byte pieces are assigned the
        probability of the rarest piece. In a model without byte fallback, each byte of an
        out-of-vocabulary character maps to the unknown piece.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
        ids = range(model.get_piece_size())
        surfaces = [b""] * len(ids)
        is_ordinary = np.zeros(len(ids), bool)
        byte_ids = np.full(256, model.unk_id(), np.int32)
        for piece_id in ids:
            piece = model.id_to_piece(piece_id)
            if model.is_byte(piece_id):
                surfaces[piece_id] = bytes.fromhex(piece[3:5])
                byte_ids[int(piece[3:5], 16)] = piece_id
            elif model.is_unknown(piece_id):
                surfaces[piece_id] = "\N{REPLACEMENT CHARACTER}".encode()
            elif not (model.is_control(piece_id) or model.is_unused(piece_id)):
                surfaces[piece_id] = piece.replace("▁", " ").encode()
                is_ordinary[piece_id] = True

        scores = np.array([model.get_score(piece_id) for piece_id in ids])[is_ordinary]
        is_bpe = np.all(scores == np.round(scores))
        if is_bpe:
            scores = -np.log1p(np.argsort(np.argsort(-scores, kind="stable")))
        log_probs = np.full(len(ids), -np.inf)
        log_probs[is_ordinary], log_probs[byte_ids] = scores, scores.min()
        if is_bpe:
            log_probs -= np.logaddexp.reduce(log_probs)
        return cls(tuple(surfaces), log_probs, is_ordinary, byte_ids)

    @cached_property
    def surface_array(self) -> pa.Array:
        return pa.array(self.surfaces, pa.large_binary())

    @cached_property
    def matcher(self) -> "_Matcher":
        return _Matcher(self)


class _Matcher:
    """A trie of reversed pieces, stored as a transition table to match all positions at once."""

    def __init__(self, vocabulary: Vocabulary):
        self.byte_ids = vocabulary.byte_ids
        self.lengths = np.ones(len(vocabulary.surfaces), np.int16)
        self.is_character = np.zeros(len(vocabulary.surfaces), bool)
        transitions = {}
        piece_by_state = {}
        byte_pairs = set()
        for piece_id in np.flatnonzero(vocabulary.is_ordinary).tolist():
            surface, state = vocabulary.surfaces[piece_id], 0
            for byte in reversed(surface):
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_by_state[state] = piece_id
            byte_pairs.update(pairwise(surface))
            self.lengths[piece_id] = len(surface)
            self.is_character[piece_id] = len(surface.decode()) == 1
        self.steps = np.zeros((len(transitions) + 1) << 8, np.int32)
        self.steps[list(transitions)] = list(transitions.values())
        self.piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self.piece_at[list(piece_by_state)] = list(piece_by_state.values())
        self.is_cut = np.ones(1 << 16, bool)
        self.is_cut[[left << 8 | right for left, right in byte_pairs]] = False

    def segment_bounds(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return segment offsets, splitting between texts and at byte pairs found in no piece."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.is_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def edges(
        self, nodes: np.ndarray, last_byte: np.ndarray, prev_node: np.ndarray
    ) -> list[tuple]:
        """Return pieces ending at `nodes` as (ends, starts, ids) groups, each with unique ends."""
        matches = []
        has_char_piece = np.zeros(len(last_byte), bool)
        ends = nodes
        starts = nodes
        states = np.zeros(len(nodes), np.int32)
        while len(ends):
            states = self.steps.take(states << 8 | last_byte[starts])
            active = np.flatnonzero(states > 0)
            ends = ends[active]
            starts = prev_node[starts[active]]
            states = states[active]
            pieces = self.piece_at.take(states)
            hits = np.flatnonzero(pieces >= 0)
            matches.append((ends[hits], starts[hits], pieces[hits]))
        for ends, _, pieces in matches:
            has_char_piece[ends[self.is_character.take(pieces)]] = True
        oov_nodes = nodes[~has_char_piece[nodes]]
        return [
            (oov_nodes, prev_node[oov_nodes], self.byte_ids[last_byte[oov_nodes]]),
            *matches,
        ]


class Lattice:
    """All segmentations of a batch of texts, weighted by the product of their piece probabilities.

    As in SentencePiece, each non-empty text is prefixed with a space. Texts are split into segments
    (usually words) at boundaries that no piece can cross, and identical segments share nodes.
    A node is a position in a segment. Nodes are numbered in layers by their offset from the start
    of the segment, so each step of the forward algorithm processes one layer across all segments.
    Probabilities are raised to the power `alpha`.
    """

    def __init__(self, vocabulary: Vocabulary, texts: pa.Array, alpha: float = 1.0):
        data, offsets = flatten_bytes(texts)
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], _SPACE)
        self.text_offsets = offsets + lengths_to_offsets(is_nonempty)
        self.segment_offsets = vocabulary.matcher.segment_bounds(
            data, self.text_offsets
        )
        self.text_segments = np.searchsorted(self.segment_offsets, self.text_offsets)

        last_byte, prev_node = self._number_nodes(
            binary_array(data, self.segment_offsets)
        )
        non_start_nodes = np.arange(self.layers[1], self.layers[-1])
        self._index_edges(
            vocabulary.matcher.edges(non_start_nodes, last_byte, prev_node)
        )
        self.edge_length = vocabulary.matcher.lengths.take(self.edge_piece)
        self.weigh(alpha * vocabulary.log_probs)

    def weigh(self, log_probs: np.ndarray) -> None:
        """Set the edge weights from piece log probabilities and recompute the forward scores."""
        self.edge_weight = log_probs.take(self.edge_piece)
        self.forward = self._forward_recursion()

    def _number_nodes(self, segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Assign node ids by layer, and return each node's preceding byte and predecessor node."""
        encoded = segments.dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        layer_sizes = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1]
        self.layers = lengths_to_offsets(layer_sizes)
        self.segment_lane = np.argsort(longest_first).take(encoded.indices.to_numpy())

        depth = offsets_to_row_indices(self.layers)
        nodes = np.arange(self.layers[-1])
        last_byte = data[offsets[longest_first][nodes - self.layers[depth]] + depth - 1]
        last_byte[: layer_sizes[0]] = _BOUNDARY_BYTE
        return last_byte, nodes - layer_sizes[depth - 1]

    def _index_edges(self, edge_groups: list[tuple]) -> None:
        """Store each node's incoming edges contiguously (CSR layout), longest piece first."""
        in_degree = np.zeros(self.layers[-1], np.int16)
        for ends, _, _ in edge_groups:
            in_degree[ends] += 1
        self.first_edge = lengths_to_offsets(in_degree)
        self.edge_start = np.empty(self.first_edge[-1], np.int32)
        self.edge_piece = np.empty(self.first_edge[-1], np.int32)
        cursor = self.first_edge.copy()
        for ends, starts, pieces in reversed(edge_groups):
            slots = cursor[ends]
            self.edge_start[slots], self.edge_piece[slots], cursor[ends] = (
                starts,
                pieces,
                slots + 1,
            )

    def _forward_recursion(self) -> np.ndarray:
        """Return each node's forward score: the log total weight of paths from its segment start."""
        forward = np.zeros(self.layers[-1])
        edge_layers = self.first_edge[self.layers]
        local_offsets = self.first_edge[:-1] - np.repeat(
            edge_layers[:-1], np.diff(self.layers)
        )
        for (low, start), (high, end) in pairwise(
            zip(self.layers[1:].data, edge_layers[1:].data)
        ):
            incoming_scores = (
                forward.take(self.edge_start[start:end]) + self.edge_weight[start:end]
            )
            forward[low:high] = np.logaddexp.reduceat(
                incoming_scores, local_offsets[low:high]
            )
        return forward

    def _last_nodes(self) -> np.ndarray:
        return self.layers[np.diff(self.segment_offsets)] + self.segment_lane

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of the total weight of all segmentations of each text."""
        return row_sums(self.forward[self._last_nodes()], self.text_segments)

    def expected_uses(self) -> np.ndarray:
        """Return expected counts by piece id across all texts, under the segmentation posterior."""
        node_counts = np.bincount(self._last_nodes(), minlength=self.layers[-1]).astype(
            float
        )
        edge_counts = np.exp(-self.edge_costs())
        edge_end = offsets_to_row_indices(self.first_edge)
        for end, start in pairwise(self.first_edge[self.layers[:0:-1]].tolist()):
            edge_counts[start:end] *= node_counts.take(edge_end[start:end])
            np.add.at(node_counts, self.edge_start[start:end], edge_counts[start:end])
        return np.bincount(self.edge_piece, edge_counts)

    def edge_costs(self) -> np.ndarray:
        """Return each edge's negative log probability, conditioned on its end node."""
        incoming_scores = self.forward.take(self.edge_start) + self.edge_weight
        return np.repeat(self.forward, np.diff(self.first_edge)) - incoming_scores
