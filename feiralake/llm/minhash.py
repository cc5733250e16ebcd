"""b-bit MinHash signatures (Li and König, 2010) and pairwise comparison within a document tile."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feiralake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    row_sums,
    offsets_to_row_indices,
    to_lists,
    to_structs,
)
from feiralake.llm.words import hash_shingles, split_words

SKETCH_SCHEMA = "n_shingles long, signature array<long>, bands array<long>"

# Pairs estimated up to this many standard errors below the threshold are still compared exactly.
ESTIMATE_MARGIN = 5
_SHINGLES_PER_MATMUL = 4096


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Each text is represented by its set of `shingle_words`-word shingles, ASCII lower-cased and
    stored as 64-bit hashes. Two texts match if their Jaccard similarity is at least `min_percent`
    percent. With the defaults, LSH banding and the similarity estimate have a combined false
    negative rate below 1 in 100,000 for pairs exactly at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_minima: int = 5
    bits: int = 2

    @property
    def minima(self) -> int:
        return self.bands * self.band_minima

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
        words = split_words(pc.ascii_lower(texts))
        shingles, offsets = hash_shingles(
            words.hashes(), words.bounds, self.shingle_words
        )
        is_first = np.ones(len(shingles), bool)
        for start, end in pairwise(offsets):
            doc_shingles = shingles[start:end]
            doc_shingles.sort()
            is_first[start + 1 : end] = doc_shingles[1:] != doc_shingles[:-1]
        return shingles[is_first], lengths_to_offsets(row_sums(is_first, offsets))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return each text's distinct shingle count, packed signature and LSH band keys."""
        shingles, offsets = self.shingle_sets(texts)
        min_hashes = self._minima(shingles, offsets)
        band_keys = min_hashes.reshape(len(texts), self.bands, self.band_minima).sum(
            axis=2
        )
        return to_structs(
            n_shingles=np.diff(offsets),
            signature=_to_list_array(self._pack_low_bits(min_hashes)),
            bands=_to_list_array(band_keys),
        )

    def estimates(self, signatures: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity from packed signatures.

        The estimate corrects for chance collisions in the low bits of different MinHash values.
        """
        n_docs = len(signatures)
        mismatches = np.zeros((n_docs, n_docs), np.int32)
        for planes in signatures.view(np.uint64).reshape(n_docs, self.bits, -1).T:
            differences = planes[:, :, None] ^ planes[:, None, :]
            mismatches += np.bitwise_count(np.bitwise_or.reduce(differences))
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.minima - collision_prob) / (1 - collision_prob)

    @property
    def min_estimate(self) -> float:
        threshold = self.min_percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = (match_prob * (1 - match_prob) / self.minima) ** 0.5 / (
            1 - collision_prob
        )
        return threshold - ESTIMATE_MARGIN * std_error

    def links(self, texts: pa.Array) -> np.ndarray:
        """Return an adjacency matrix of texts whose exact Jaccard similarity meets the threshold."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        overlap = _intersection_sizes(shingles, offsets)
        return (overlap > 0) & (
            100 * overlap >= self.min_percent * (sizes[:, None] + sizes - overlap)
        )

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's minimum per permutation, rehashed to make its low bits uniform."""
        seeds = mix64(np.arange(1, self.minima + 1, dtype=np.uint64) * GOLDEN_GAMMA)
        values = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.zeros((len(offsets) - 1, self.minima), np.uint64)
        for column, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[non_empty, column] = np.minimum.reduceat(permuted, starts)
        return mix64(min_hashes + seeds)

    def _pack_low_bits(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of the MinHash values into 64-bit words, lowest bit plane first."""
        low_bytes = np.pad(
            min_hashes.astype(np.uint8), [(0, 0), (0, -self.minima % 64)]
        )
        planes = [np.packbits(low_bytes >> bit & 1, axis=1) for bit in range(self.bits)]
        return np.hstack(planes).view(np.uint64)


def find_clusters(adjacency: np.ndarray) -> list[np.ndarray]:
    """Return the connected components with two or more nodes in a symmetric adjacency matrix."""
    clusters = []
    unvisited = adjacency.sum(axis=1) > adjacency.diagonal()
    while unvisited.any():
        layers = [np.flatnonzero(unvisited)[:1]]
        while len(layers[-1]):
            unvisited[layers[-1]] = False
            layers.append(np.flatnonzero(adjacency[layers[-1]].any(axis=0) & unvisited))
        clusters.append(np.concatenate(layers))
    return clusters


def _intersection_sizes(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute intersection sizes for all pairs of different sets by incidence matrix products."""
    n_docs = len(offsets) - 1
    order = np.argsort(shingles)
    _, doc_freqs = np.unique(shingles, return_counts=True)
    doc_indices = offsets_to_row_indices(offsets)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    column_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    overlap = np.zeros((n_docs, n_docs), np.int64)
    for start in range(0, len(column_offsets) - 1, _SHINGLES_PER_MATMUL):
        chunk = column_offsets[start : start + _SHINGLES_PER_MATMUL + 1]
        incidence = np.zeros((n_docs, len(chunk) - 1), np.float32)
        incidence[doc_indices[chunk[0] : chunk[-1]], offsets_to_row_indices(chunk)] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    n_rows, n_cols = matrix.shape
    return to_lists(matrix.ravel().view(np.int64), np.arange(n_rows + 1) * n_cols)
