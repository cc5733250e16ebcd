"""Vectorized word tokenization, word hashing and shingle hashing for batches of texts."""

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from feiralake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    from_bytes,
    mix64,
    expand_ranges,
    row_sums,
    offsets_to_row_indices,
    to_bytes,
)

NON_SPACE = r"[^\x20\x09-\x0D]"

_LOW_BYTES = np.array([(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans in the byte buffer `data`. Text `i` has the spans `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = from_bytes(self.data, offsets)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2)).view(
            pa.large_string()
        )


def split_words(texts: pa.Array, char_class: str = NON_SPACE) -> Words:
    """Split each text into maximal runs of the regex character class `char_class`."""
    data, offsets = to_bytes(texts)
    in_word = _char_class_byte_mask(data, char_class)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) >> 3
    span_indices, positions = expand_ranges(starts, chunk_counts, step=8)
    remaining = ends[span_indices] - positions
    chunks = uint64_view[positions] & _LOW_BYTES.take(remaining, mode="clip")
    return row_sums(
        mix64(mix64(chunks) + remaining.view(np.uint64)),
        lengths_to_offsets(chunk_counts),
    )


def hash_shingles(
    word_hashes: np.ndarray, offsets: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's word shingles in order, returning the hashes and their per-text offsets.

    A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    word_counts = np.diff(offsets)
    padding = shingle_size - 1
    length = len(word_hashes) + padding * len(word_counts)
    padded = np.zeros(length + padding, np.uint64)
    padded[np.arange(len(word_hashes)) + padding * offsets_to_row_indices(offsets)] = (
        word_hashes
    )
    rolling_hashes = np.zeros(length, np.uint64)
    for shift in range(shingle_size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + length]
    shingle_counts = np.maximum(word_counts - padding, word_counts > 0)
    _, starts = expand_ranges(
        offsets[:-1] + padding * np.arange(len(word_counts)), shingle_counts
    )
    return mix64(rolling_hashes[starts]), lengths_to_offsets(shingle_counts)


def _char_class_byte_mask(data: np.ndarray, char_class: str) -> np.ndarray:
    lookup = _char_class_lookup_table(char_class)
    mask = lookup.take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    mask[non_ascii] = np.repeat(
        lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return mask


@cache
def _char_class_lookup_table(char_class: str) -> np.ndarray:
    """Build a boolean lookup table of `char_class` membership, indexed by code point."""
    code_points = np.arange(0x110000, dtype="<u4")
    all_chars = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    lookup = np.zeros(len(code_points), bool)
    for match in regex.finditer(f"{char_class}+", all_chars):
        lookup[match.start() : match.end()] = True
    return lookup
