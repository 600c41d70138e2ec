"""SentencePiece vocabulary and segmentation lattice for a batch of texts."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from spokehouse.llm.arrays import binary_column, flat_bytes, sizes_to_offsets

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "▁"


class PieceVocabulary:
    """The pieces of a SentencePiece model, with their byte sequences and log probabilities.

    Unigram models store these probabilities. BPE models store only merge ranks, which roughly follow frequency, so
    their probabilities are estimated with Zipf's law. Texts are encoded without normalisation, so the model must
    have byte fallback.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(model.is_byte, self.byte_ids.tolist())):
            raise ValueError(f"{model_file} has no byte fallback")
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self._spellings = {
            id_: model.id_to_piece(id_).replace(_SPACE_MARK, " ").encode()
            for id_ in ids
            if not any(is_special(id_) for is_special in special_checks)
        }
        surfaces = self._spellings | {
            id_: bytes([byte]) for byte, id_ in enumerate(self.byte_ids.tolist())
        }
        self._surfaces = pa.array([surfaces.get(id_, b"") for id_ in ids])
        self.lengths = pc.binary_length(self._surfaces).to_numpy()
        self.prefix = (
            " " if model.encode("a", out_type=str)[0].startswith(_SPACE_MARK) else ""
        )

        scores = np.array([model.get_score(id_) for id_ in ids])
        zipf_logits = -np.log(np.arange(1, len(ids) + 1))
        are_merge_ranks = (scores == scores.round()).all()
        self.log_probabilities = (
            zipf_logits - np.logaddexp.reduce(zipf_logits)
            if are_merge_ranks
            else scores
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, skipping control ids, null elements and out-of-vocabulary ids."""
        flat_ids = ids.flatten()
        in_vocabulary = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.lengths))
        )
        data, offsets = flat_bytes(
            self._surfaces.take(pc.if_else(in_vocabulary, flat_ids, None))
        )
        decoded = binary_column(
            data, offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
        )
        unprefixed = pc.binary_replace_slice(decoded, 0, len(self.prefix), b"")
        return pc.if_else(
            ids.is_valid(),
            pc.if_else(pc.starts_with(decoded, self.prefix), unprefixed, decoded),
            None,
        )

    def unit_offsets(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets that split texts into roughly word-sized units, at byte pairs that occur in no piece."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._never_adjacent.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def matches(
        self, data: np.ndarray, bytes_left: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each piece length, yield the start positions and ids of matching pieces that fit in `bytes_left`."""
        transitions, piece_by_state = self._trie
        positions = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        depth = 0
        while len(positions):
            states = transitions.take(
                states << 8 | data[depth:].take(positions)
            ).astype(np.int64)
            pieces = piece_by_state.take(states)
            depth = depth + 1
            matched = np.flatnonzero(pieces >= 0)
            yield positions.take(matched), pieces.take(matched)
            active = np.flatnonzero((states > 0) & (bytes_left.take(positions) > depth))
            positions = positions.take(active)
            states = states.take(active)

    @cached_property
    def _never_adjacent(self) -> np.ndarray:
        table = np.ones(2**16, bool)
        table[
            [
                left << 8 | right
                for piece in self._spellings.values()
                for left, right in pairwise(piece)
            ]
        ] = False
        return table

    @cached_property
    def _trie(self) -> tuple[np.ndarray, np.ndarray]:
        """The transition table, indexed by state and byte (0 if none), and the id of the piece ending in each state."""
        prefixes = sorted(
            {
                piece[:end]
                for piece in self._spellings.values()
                for end in range(len(piece) + 1)
            }
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        transitions = np.zeros(len(states) << 8, np.min_scalar_type(len(states)))
        transitions[
            [states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        ] = range(1, len(states))
        piece_by_state = np.full(len(states), -1, np.int32)
        piece_by_state[[states[piece] for piece in self._spellings.values()]] = list(
            self._spellings
        )
        return transitions, piece_by_state


class Lattice:
    """All segmentations of a batch of texts, weighted by the product of their piece probabilities raised to `alpha`.

    No piece crosses a unit boundary, so one small lattice is built per distinct unit and shared by all occurrences.
    Each node is a byte position in a unit, and its outgoing edges are the pieces that start there. A node's edges
    partition [0, 1): each has a lower bound, `floor`, and a `width` equal to its probability given the node.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: pa.Array, alpha: float):
        prefixes = pc.if_else(pc.equal(texts, ""), "", vocabulary.prefix)
        data, self.text_offsets = flat_bytes(
            pc.binary_join_element_wise(prefixes, texts.cast(pa.string()), "")
        )
        boundaries = vocabulary.unit_offsets(data, self.text_offsets)
        units = binary_column(data, boundaries).dictionary_encode()
        distinct_data, offsets = flat_bytes(units.dictionary)
        self._unit_places = boundaries[:-1]
        self._unit_nodes = offsets.take(units.indices.to_numpy())

        bytes_left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(distinct_data)
        )
        self._add_edges(vocabulary, distinct_data, bytes_left)
        self._weigh_edges(alpha * vocabulary.log_probabilities, offsets)

    def walk(self, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Trace one path per text, at each byte reached following the edge whose interval contains that byte's draw.

        Returns the edges of all paths and the offsets of each text within them.
        """
        selected_edges = np.full(len(draws), -1, np.int32)
        positions = self._unit_places
        nodes = self._unit_nodes
        while len(positions):
            edges = self._first_edge.take(nodes)
            node_draws = draws.take(positions)
            pending = np.flatnonzero(node_draws >= self._ceiling.take(edges))
            while len(pending):
                edges[pending] = next_edges = edges.take(pending) + 1
                pending = pending[
                    node_draws.take(pending) >= self._ceiling.take(next_edges)
                ]
            selected_edges[positions] = edges
            nodes = self._target.take(edges)
            active = np.flatnonzero(nodes >= 0)
            positions = (positions + self.length.take(edges)).take(active)
            nodes = nodes.take(active)
        starts = np.flatnonzero(selected_edges >= 0)
        return selected_edges.take(starts).astype(np.int64), np.searchsorted(
            starts, self.text_offsets
        )

    def rivals(self, edge: int) -> range:
        """Return all edges with the same source node as `edge`, including `edge` itself."""
        node = self._first_edge.searchsorted(edge, side="right")
        return range(self._first_edge[node - 1], self._first_edge[node])

    def _add_edges(
        self, vocabulary: PieceVocabulary, data: np.ndarray, bytes_left: np.ndarray
    ) -> None:
        """Add an edge per matching piece, longest (most likely) first. Nodes without a match use byte fallback."""
        matches = list(vocabulary.matches(data, bytes_left))
        degrees = np.zeros(len(data), np.int16)
        for nodes, _ in matches:
            degrees[nodes] += 1
        self._degrees = np.maximum(degrees, 1)
        self._first_edge = sizes_to_offsets(self._degrees)
        self.piece, last_free = (
            np.repeat(vocabulary.byte_ids.take(data), self._degrees),
            self._first_edge[1:] - 1,
        )
        for nodes, pieces in matches:
            edges = last_free.take(nodes)
            self.piece[edges], last_free[nodes] = pieces, edges - 1
        self.length = vocabulary.lengths.take(self.piece)
        sources = np.repeat(np.arange(len(data), dtype=np.int32), self._degrees)
        self._target = np.where(
            self.length < bytes_left.take(sources), sources + self.length, -1
        )

    def _weigh_edges(self, log_weights: np.ndarray, offsets: np.ndarray) -> None:
        """Compute edge probabilities in one backward pass over all units, summing the path weights from each node."""
        self.floor, self._ceiling = np.zeros(len(self.piece)), np.ones(len(self.piece))
        log_backward = np.zeros(offsets[-1] + 1)
        nodes, unit_starts = offsets[1:] - 1, offsets[:-1]
        while len(nodes):
            edges = self._first_edge.take(nodes)
            degrees = self._degrees.take(nodes)
            log_totals = log_weights.take(self.piece.take(edges)) + log_backward.take(
                self._target.take(edges)
            )
            partial_sums = []
            pending = np.flatnonzero(degrees > 1)
            while len(pending):
                edge = edges.take(pending) + len(partial_sums) + 1
                log_subtotals = log_totals.take(pending)
                log_weight = log_weights.take(
                    self.piece.take(edge)
                ) + log_backward.take(self._target.take(edge))
                log_totals[pending] = np.logaddexp(log_subtotals, log_weight)
                partial_sums.append((pending, edge, log_subtotals))
                pending = pending[degrees.take(pending) > len(partial_sums) + 1]
            for pending, edge, log_subtotals in partial_sums:
                self.floor[edge] = self._ceiling[edge - 1] = np.exp(
                    log_subtotals - log_totals.take(pending)
                )
            log_backward[nodes] = log_totals
            is_active = nodes > unit_starts
            nodes = nodes[is_active] - 1
            unit_starts = unit_starts[is_active]
        self.width = self._ceiling - self.floor
