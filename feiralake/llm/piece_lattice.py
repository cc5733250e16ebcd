"""Sample SentencePiece segmentations using forward filtering and backward sampling.

Text is split between adjacent bytes that never occur together in a piece. This yields units,
roughly words, with independent lattices. The forward pass therefore runs once per distinct unit in
a batch, and only the backward pass runs per occurrence. Both passes are vectorised across units.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from feiralake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_bytes,
    mix64,
    offsets_to_row_indices,
    to_bytes,
    to_lists,
)

# SentencePiece's marker for a space within a piece.
SPACE_MARK = "▁"

# Limits memory usage on very long texts.
_UNITS_PER_LATTICE = 250_000


@dataclass(frozen=True)
class Vocabulary:
    """The byte sequence and log probability of each piece, indexed by piece ID.

    `text_ids` lists the regular pieces, and `byte_ids` maps each byte value to its fallback piece.
    """

    spellings: list[bytes]
    log_probs: np.ndarray
    text_ids: list[int]
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> "Vocabulary":
        """Load a SentencePiece model. Byte fallback is required for lossless decoding.

        Unigram scores are log probabilities. BPE scores are integer merge ranks, so BPE pieces are
        assigned a Zipf distribution over that order instead.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        if not all(map(model.is_byte, byte_ids)):
            raise ValueError(f"{model_file} has no byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        text_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        piece_bytes = [b""] * len(model)
        for value, piece_id in enumerate(byte_ids):
            piece_bytes[piece_id] = bytes([value])
        for piece_id in text_ids:
            piece_bytes[piece_id] = (
                model.id_to_piece(piece_id).replace(SPACE_MARK, " ").encode()
            )
        scores = np.array([model.get_score(piece_id) for piece_id in text_ids])
        if np.array_equal(scores, scores.round()):
            zipf = 1 / np.arange(1, len(text_ids) + 1)
            scores = np.log(zipf / zipf.sum())
        log_probs = np.full(len(model), scores.min())
        log_probs[text_ids] = scores
        return cls(piece_bytes, log_probs, text_ids, np.array(byte_ids))

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.Array:
        """Sample piece IDs for each text, weighting segmentations by `probability ** alpha`."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, offsets = to_bytes(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        unit_offsets = np.flatnonzero(is_boundary)

        # Each random draw depends only on the row's seed and the offset within that row's text.
        rng_streams = mix64(seeds) - offsets[:-1].view(np.uint64) * GOLDEN_GAMMA
        rng_streams = np.repeat(
            rng_streams, np.diff(unit_offsets.searchsorted(offsets))
        )
        units = from_bytes(data, unit_offsets)
        piece_by_end = np.full(len(data) + 1, -1, np.int32)
        for chunk_start in range(0, len(units), _UNITS_PER_LATTICE):
            chunk = slice(chunk_start, chunk_start + _UNITS_PER_LATTICE)
            encoded_units = units[chunk].dictionary_encode()
            lattice = _Lattice(self, *to_bytes(encoded_units.dictionary), alpha)
            steps = lattice.sample_backward(
                encoded_units.indices, unit_offsets[1:][chunk], rng_streams[chunk]
            )
            for ends, piece_ids in steps:
                piece_by_end[ends] = piece_ids
        ends = np.flatnonzero(piece_by_end >= 0)
        return to_lists(
            piece_by_end[ends],
            ends.searchsorted(offsets, side="right"),
            texts.is_null(),
        )

    def decode(self, piece_ids: pa.Array) -> pa.Array:
        """Decode each list of piece IDs to bytes, skipping control, null and unknown IDs."""
        ids = piece_ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        clamped_ids = np.minimum(ids, len(self.spellings))
        data, piece_offsets = to_bytes(self._spelling_array.take(clamped_ids))
        counts = piece_ids.value_lengths().fill_null(0).to_numpy()
        decoded = from_bytes(data, piece_offsets[lengths_to_offsets(counts)]).cast(
            pa.binary()
        )
        without_prefix = pc.binary_replace_slice(decoded, 0, 1, "")
        trimmed = pc.if_else(pc.starts_with(decoded, " "), without_prefix, decoded)
        return pc.if_else(piece_ids.is_valid(), trimmed, None)

    def matches(
        self, data: np.ndarray, limits: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the start offsets and IDs of matching pieces for each byte length, starting at 1.

        A piece starting at `i` must end at or before `limits[i]`. Out-of-vocabulary characters use
        byte fallback.
        """
        transitions, piece_by_state = self._trie
        by_length = []
        is_covered = np.zeros(len(data), bool)
        char_widths = (
            1 + (data >= 0xC0).astype(np.int8) + (data >= 0xE0) + (data >= 0xF0)
        )
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int64)
        while len(starts) or not by_length:
            length = len(by_length) + 1
            states = (
                transitions.get_indexer(states << 8 | data[starts + (length - 1)]) + 1
            )
            piece_ids = piece_by_state[states]
            terminal = np.flatnonzero(piece_ids >= 0)
            match_starts = starts[terminal]
            by_length.append((match_starts, piece_ids[terminal]))
            char_starts = match_starts[char_widths[match_starts] == length]
            is_covered[char_starts[:, None] + np.arange(length)] = True
            active = np.flatnonzero((states > 0) & (starts + length < limits[starts]))
            starts, states = starts[active], states[active]
        unmatched = np.flatnonzero(~is_covered)
        starts, piece_ids = by_length[0]
        by_length[0] = (
            np.append(starts, unmatched),
            np.append(piece_ids, self.byte_ids[data[unmatched]]),
        )
        return by_length

    @cached_property
    def _trie(self) -> tuple[pd.Index, np.ndarray]:
        """The trie's transitions and the piece ID of each state.

        Transitions are keyed by `state << 8 | byte`, and transition n leads to state n + 1.
        """
        transitions, piece_by_state = {}, {}
        for piece_id in self.text_ids:
            state = 0
            for byte in self.spellings[piece_id]:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_by_state[state] = piece_id
        return pd.Index(transitions), np.array(
            [piece_by_state.get(i, -1) for i in range(len(transitions) + 1)]
        )

    @cached_property
    def _joinable(self) -> np.ndarray:
        """A lookup table of the byte pairs that can occur within a single piece or character."""
        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for pair in {
            pair for piece_bytes in self.spellings for pair in pairwise(piece_bytes)
        }:
            joinable[pair] = True
        return joinable.ravel()

    @cached_property
    def _spelling_array(self) -> pa.Array:
        return pa.array([*self.spellings, b""], pa.large_binary())


class _Lattice:
    """Lattices for a batch of units, with each edge's probability conditioned on its end node.

    Node 0 is the shared start node. Every other node marks the end of a byte, numbered in order of
    depth within its unit. Edges are sorted by end node, longest first, so each depth is a
    contiguous slice.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        offsets: np.ndarray,
        alpha: float,
    ):
        unit_indices = offsets_to_row_indices(offsets)
        depth = np.arange(len(data)) - offsets[unit_indices]
        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
        )
        node_after = np.empty(len(data), np.int32)
        node_after[depth_order] = np.arange(1, len(data) + 1)
        node_before = np.where(depth > 0, np.roll(node_after, 1), 0)
        self._last_node = node_after[offsets[1:] - 1]

        matches = vocabulary.matches(data, offsets[1:][unit_indices])
        targets = [node_after[starts + i] for i, (starts, _) in enumerate(matches)]
        self._first_edge = lengths_to_offsets(
            np.bincount(np.concatenate(targets), minlength=len(data) + 1)
        )
        self._source, self._piece, self._length = np.empty(
            (3, self._first_edge[-1]), np.int32
        )
        write_offsets = self._first_edge[1:].copy()
        for length, ((starts, piece_ids), nodes) in enumerate(
            zip(matches, targets), start=1
        ):
            write_offsets[nodes] = edges = write_offsets[nodes] - 1
            self._source[edges], self._piece[edges] = node_before[starts], piece_ids
            self._length[edges] = length
        scores = alpha * vocabulary.log_probs[self._piece]
        self._chance = self._filter_forward(
            scores, lengths_to_offsets(np.bincount(depth)) + 1
        )

    def _filter_forward(
        self, scores: np.ndarray, depth_offsets: np.ndarray
    ) -> np.ndarray:
        in_degree = np.diff(self._first_edge)
        # Nodes inside an in-vocabulary character have no incoming edges.
        reachable = np.flatnonzero(in_degree)
        edge_offsets = lengths_to_offsets(in_degree[reachable])
        log_totals = np.zeros(len(in_degree))
        for low, high in pairwise(np.unique(reachable.searchsorted(depth_offsets))):
            edges = slice(edge_offsets[low], edge_offsets[high])
            scores[edges] += log_totals[self._source[edges]]
            totals = np.logaddexp.reduceat(
                scores[edges], edge_offsets[low:high] - edges.start
            )
            log_totals[reachable[low:high]] = totals
        edge_probs = np.exp(scores - np.repeat(log_totals, in_degree))
        # Each node's last edge absorbs any probability mass left over from rounding.
        edge_probs[edge_offsets[1:] - 1] = np.inf
        return edge_probs

    def sample_backward(
        self, units: pa.Array, ends: np.ndarray, rng_streams: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Sample backward from the `ends` of `units`, yielding piece end offsets and IDs per step."""
        nodes = self._last_node[units.to_numpy()]
        while len(nodes):
            draws = (
                mix64(rng_streams + ends.view(np.uint64) * GOLDEN_GAMMA) >> 11
            ).view(np.int64) * 2.0**-53
            edges = self._choose_edges(nodes, draws)
            yield ends, self._piece[edges]
            nodes = self._source[edges]
            active = np.flatnonzero(nodes)
            nodes = nodes[active]
            rng_streams = rng_streams[active]
            ends = ends[active] - self._length[edges[active]]

    def _choose_edges(self, nodes: np.ndarray, draws: np.ndarray) -> np.ndarray:
        edges = self._first_edge[nodes]
        draws -= self._chance[edges]
        pending = np.flatnonzero(draws >= 0)
        while len(pending):
            edges[pending] = next_edges = edges[pending] + 1
            draws[pending] = residuals = draws[pending] - self._chance[next_edges]
            pending = pending[residuals >= 0]
        return edges
