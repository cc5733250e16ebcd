"""Sliding-window SimHash fingerprints and multi-index hashing for Hamming distance search."""

from itertools import combinations

import numpy as np

from feiralake.llm.arrays import lengths_to_offsets, expand_ranges

MAX_WEIGHT = 8
_BLOCKS, _BLOCK_BITS = 4, 16


class WindowHasher:
    """Computes the 64-bit SimHash of any window of hashed features using prefix sums."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray, max_window_size: int):
        # Store each vote as MAX_WEIGHT +/- weight to keep it unsigned. Several counters can then be
        # summed as one 64-bit word; their carries cancel when two prefix sums are subtracted.
        self._counter = np.min_scalar_type(2 * MAX_WEIGHT * max_window_size)
        weights = np.minimum(weights, MAX_WEIGHT).astype(self._counter)[:, None]
        votes = (
            np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(self._counter)
        )
        votes *= 2 * weights
        votes += MAX_WEIGHT - weights
        self._totals = np.zeros(
            (len(hashes) + 1, 8 * self._counter.itemsize), np.uint64
        )
        np.cumsum(votes.view(np.uint64), axis=0, out=self._totals[1:])

    def fingerprints(self, window_size: int) -> np.ndarray:
        """Return the fingerprint of each window of `window_size` features, by start position."""
        votes = (self._totals[window_size:] - self._totals[:-window_size]).view(
            self._counter
        )
        return np.packbits(votes > MAX_WEIGHT * window_size).view(np.uint64)


class HammingIndex:
    """Finds all indexed fingerprints within `radius` bits of a query (Norouzi et al., 2012).

    Two fingerprints within the radius differ by at most `radius // 4` bits in at least one of their
    four blocks, so each block is indexed under every value within that Hamming distance.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        flip_masks = [
            sum(1 << bit for bit in bits)
            for distance in range(radius // _BLOCKS + 1)
            for bits in combinations(range(_BLOCK_BITS), distance)
        ]
        self._tables = []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ np.array(flip_masks, np.uint16)).ravel()
            counts = np.bincount(keys, minlength=1 << _BLOCK_BITS)
            entries = np.argsort(keys, kind="stable") // len(flip_masks)
            self._tables.append(
                (
                    counts > 0,
                    lengths_to_offsets(counts).astype("i4"),
                    entries.astype("i4"),
                )
            )

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all (query index, fingerprint index) pairs within the Hamming radius."""
        matches = set()
        for block, (occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            hits = np.flatnonzero(occupied.take(block))
            starts = offsets[block[hits]]
            ends = offsets[1:][block[hits]]
            rows, positions = expand_ranges(starts, ends - starts)
            query_indices = hits[rows]
            candidates = entries[positions]
            in_radius = (
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[candidates]
                )
                <= self._radius
            )
            matches.update(
                zip(query_indices[in_radius].tolist(), candidates[in_radius].tolist())
            )
        return matches


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T
