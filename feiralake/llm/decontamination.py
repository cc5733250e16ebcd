"""Benchmark decontamination: detect test items that have leaked into training documents.

Each document shingle is looked up in an inverted index of benchmark items. The index uses prefix
filtering: it stores enough of an item's highest-weight shingles that the rest cannot reach the
threshold, so there are no false negatives. A sliding window then locates the best match in each
candidate document. A second index of passages detects verbatim excerpts, however little of the
item they cover. Documents are never shuffled; the benchmark is broadcast in size-limited shards.
"""

from collections import Counter, defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    getbit,
    inline,
    lit,
    log1p,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from feiralake.llm.arrays import expand_ranges, to_lists
from feiralake.llm.runtime import stage_to_scratch, text_udf
from feiralake.llm.words import Words, hash_shingles, split_words
from feiralake.operators.joins import lookup_join, null_safe_join
from feiralake.operators.rows import union_all

WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"

_DOCUMENT_KEY = ["doc_id", "version"]
_DIGITS = 9
_MATCH_ARROW_TYPE = pa.struct(
    {"item": pa.int64(), "first_word": pa.int64(), "similarity": pa.float64()}
)
_MATCHES_SCHEMA = "array<struct<item: long, first_word: long, similarity: double>>"


@dataclass(frozen=True)
class LeakSearchConfig:
    """Thresholds and search parameters for leak detection.

    Words are lowercased sequences of letters and digits. A window's similarity is its weighted
    containment: the fraction of the item's distinct shingles it contains, by weight. Shingles are
    weighted by inverse frequency across items (IDF), which down-weights shared templates.
    To allow for insertions, a window is padded on each side by `slack` times the item's length.

    A verbatim match of `passage_words` consecutive words is a leak regardless of similarity, unless
    it is template text: its mean shingle weight is under half that of a shingle unique to one item.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    slack: float = 0.5
    passage_words: int = 13

    @property
    def passage_size(self) -> int:
        """Passage length in words: at least one shingle, as passages are weighted by shingle."""
        return max(self.passage_words, self.shingle_words)

    def window_size(self, item_length: int) -> int:
        return item_length + 2 * ceil(self.slack * item_length)

    def shingles(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        hashes, offsets = hash_shingles(
            words.hashes(), words.bounds, self.shingle_words
        )
        return to_lists(hashes.view(np.int64), offsets)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per matching pair of document and `benchmark` item (`item_id`, `text`).

    Each row has `doc_id`, `version` (a hash of the document text), `item_id`, and the `similarity`
    and `first_word` of the best window, trimmed to its overlap with the item. Ties go to the
    earliest window. Passage-only matches have a similarity below the threshold. The corpus is
    scanned once per `shard_bytes` of benchmark text; the shard size does not affect the result.

    Null texts and texts without words never match. Items shorter than a shingle must match in full.
    Items with identical text are all reported, rows are deduplicated, and null ids are preserved.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select("item_id", make_valid_utf8("text").alias("text"))
    benchmark = benchmark.withColumn("item", xxhash64("text"))

    def match_shard(shard: pa.Table) -> DataFrame:
        finder = spark.sparkContext.broadcast(_LeakFinder(shard, config))
        match_udf = text_udf(
            spark, lambda texts: finder.value.matches(texts), _MATCHES_SCHEMA
        )
        version = xxhash64("text").alias("version")
        shard_matches = stage_to_scratch(
            docs.select("doc_id", version, inline(match_udf("text")))
        )
        finder.unpersist()
        return shard_matches

    matches = union_all(
        map(match_shard, _iter_shards(_weighted_items(benchmark, config), shard_bytes))
    )
    leaks = lookup_join(matches, benchmark.select("item", "item_id"), "item")
    return leaks.select(
        "doc_id", "version", "item_id", "similarity", "first_word"
    ).distinct()


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Return `doc_id`, a `contaminated` flag and `leaks` sorted by item for each row of `docs`."""
    leaks = sort_array(collect_list(struct("item_id", "similarity", "first_word")))
    leaks_by_doc = (
        find_leaks(docs, benchmark, config)
        .groupBy(*_DOCUMENT_KEY)
        .agg(leaks.alias("leaks"))
    )
    return null_safe_join(
        _pack_rows(docs), stage_to_scratch(leaks_by_doc), _DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the documents matched by `find_leaks`, leaving all other rows unchanged."""
    contaminated_keys = stage_to_scratch(
        find_leaks(docs, benchmark, config).select(*_DOCUMENT_KEY)
    )
    return null_safe_join(
        _pack_rows(docs), contaminated_keys, _DOCUMENT_KEY, "anti"
    ).select("row.*")


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a struct alongside its join keys to avoid column name collisions."""
    return docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("version")
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), WORD_CHARACTERS)


def _weighted_items(benchmark: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return each distinct text with its distinct shingles and their IDF weights.

    Texts without words are dropped. `full_weight` is the weight of a shingle unique to one item.
    """
    shingle_udf = text_udf(benchmark.sparkSession, config.shingles, "array<long>")
    items = stage_to_scratch(
        benchmark.select("item", "text")
        .distinct()
        .withColumn("all", shingle_udf("text"))
    )
    item_shingles = items.select(
        "item", explode(array_distinct("all")).alias("shingle")
    )
    item_count = items.count()
    weights = item_shingles.groupBy("shingle").agg(
        log1p(item_count / count("*")).alias("weight")
    )
    weighted_shingles = sort_array(collect_list(struct("shingle", "weight"))).alias(
        "shingles"
    )
    per_item = (
        lookup_join(item_shingles, weights, "shingle")
        .groupBy("item")
        .agg(weighted_shingles)
    )
    per_item = per_item.withColumn("full_weight", log1p(lit(item_count)))
    return stage_to_scratch(items.drop("all").join(per_item, "item"))


def _iter_shards(items: DataFrame, max_bytes: int, bit: int = 0) -> Iterator[pa.Table]:
    """Recursively partition items by hash bit until each shard fits `max_bytes` or has one item."""
    item_count, total_bytes = items.agg(count("*"), F.sum(octet_length("text"))).first()
    if item_count <= 1 or total_bytes <= max_bytes:
        yield items.toArrow()
    else:
        for bit_value in (0, 1):
            partition = items.where(getbit("item", lit(bit)) == bit_value)
            yield from filter(len, _iter_shards(partition, max_bytes, bit + 1))


class _CandidateIndex:
    """Inverted index from hashes to items, used to generate candidate (text, item) pairs."""

    def __init__(self, hashes_by_item: dict[int, np.ndarray]):
        hashes = np.concatenate([np.empty(0, np.int64), *hashes_by_item.values()])
        items = np.repeat(
            list(hashes_by_item),
            [len(item_hashes) for item_hashes in hashes_by_item.values()],
        )
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._items = items[order]
        self._occupied = np.zeros(32 << len(hashes).bit_length(), bool)
        self._occupied[hashes & (len(self._occupied) - 1)] = True

    def search(self, hashes: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """Return all (text index, item index) pairs that share a hash."""
        positions = np.flatnonzero(self._occupied[hashes & (len(self._occupied) - 1)])
        nearest = self._hashes.take(
            self._hashes.searchsorted(hashes[positions]), mode="clip"
        )
        positions = positions[nearest == hashes[positions]]
        text_indices, hit_hashes = np.unique(
            [offsets.searchsorted(positions, "right") - 1, hashes[positions]], axis=1
        )
        starts, ends = (
            self._hashes.searchsorted(hit_hashes, side) for side in ("left", "right")
        )
        rows, entries = expand_ranges(starts, ends - starts)
        return set(zip(text_indices[rows].tolist(), self._items[entries].tolist()))


class _LeakFinder:
    """Matches texts against one benchmark shard. Indexes are built lazily on each worker."""

    def __init__(self, items: pa.Table, config: LeakSearchConfig):
        words = _tokenize(items["text"].combine_chunks())
        shingles = items["shingles"].combine_chunks()
        self._search = config
        self._keys = items["item"].to_pylist()
        self._item_words = words
        self._item_lengths = words.counts
        self._full_weights = items["full_weight"].to_numpy()
        self._shingle_bounds = shingles.offsets.to_numpy()
        self._shingles, self._weights = (
            field.to_numpy() for field in shingles.values.flatten()
        )

    def matches(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        hashes = words.hashes()
        sizes = {self._search.passage_size, *self._indexes}
        shingles_by_size = {
            size: _shingle_hashes(hashes, words.bounds, size) for size in sizes
        }
        passage_matches = self._passages.search(
            *shingles_by_size[self._search.passage_size]
        )
        candidates = (
            index.search(*shingles_by_size[size])
            for size, index in self._indexes.items()
        )
        matches_by_text = [[] for _ in range(len(texts))]
        for text_idx, item_idx in sorted(passage_matches.union(*candidates)):
            shingles, offsets = shingles_by_size[self._shingle_size(item_idx)]
            similarity, start = self._best_window(
                item_idx, shingles[offsets[text_idx] : offsets[text_idx + 1]]
            )
            if (
                similarity >= self._search.min_similarity
                or (text_idx, item_idx) in passage_matches
            ):
                matches_by_text[text_idx].append(
                    (self._keys[item_idx], start, similarity)
                )
        return pa.array(matches_by_text, pa.list_(_MATCH_ARROW_TYPE))

    def _best_window(
        self, item_idx: int, text_shingles: np.ndarray
    ) -> tuple[float, int]:
        """Return the similarity and first word index of the window that best matches the item."""
        item_shingles, weights = self._weighted[item_idx]
        max_span = self._search.window_size(
            self._item_lengths[item_idx]
        ) - self._shingle_size(item_idx)
        shingle_ids = item_shingles.searchsorted(text_shingles)
        positions = np.flatnonzero(
            item_shingles.take(shingle_ids, mode="clip") == text_shingles
        )
        normalized_weights = (weights / weights.sum()).tolist()
        window = deque()
        counts = Counter()
        window_weight = 0.0
        best = (0.0, 0)
        for position, shingle_id in zip(
            positions.tolist(), shingle_ids[positions].tolist()
        ):
            window.append((position, shingle_id))
            window_weight += 0 if counts[shingle_id] else normalized_weights[shingle_id]
            counts[shingle_id] += 1
            while window[0][0] < position - max_span or counts[window[0][1]] > 1:
                _, evicted_id = window.popleft()
                counts[evicted_id] -= 1
                window_weight -= (
                    0 if counts[evicted_id] else normalized_weights[evicted_id]
                )
            if (similarity := round(window_weight, _DIGITS)) > best[0]:
                best = (similarity, window[0][0])
        return best

    def _shingle_size(self, item_idx: int) -> int:
        return min(int(self._item_lengths[item_idx]), self._search.shingle_words)

    def _item_runs(self, item_idx: int, size: int) -> np.ndarray:
        start, end = self._item_words.bounds[item_idx : item_idx + 2]
        return _shingle_hashes(
            self._item_hashes[start:end], np.array([0, end - start]), size
        )[0]

    @cached_property
    def _item_hashes(self) -> np.ndarray:
        return self._item_words.hashes()

    @cached_property
    def _weighted(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Sorted shingles and weights per item. An item below the shingle size is one shingle."""
        weighted_shingles = []
        for item_idx, length in enumerate(self._item_lengths.tolist()):
            item_slice = slice(*self._shingle_bounds[item_idx : item_idx + 2])
            is_short = length < self._search.shingle_words
            shingles = (
                self._item_runs(item_idx, length)
                if is_short
                else self._shingles[item_slice]
            )
            weighted_shingles.append((shingles, self._weights[item_slice]))
        return weighted_shingles

    @cached_property
    def _indexes(self) -> dict[int, _CandidateIndex]:
        """Prefix-filtered candidate indexes, keyed by shingle size.

        Any window that meets the threshold contains at least one of the item's indexed shingles.
        """
        prefixes_by_size = defaultdict(dict)
        threshold = self._search.min_similarity - 10**-_DIGITS
        for item_idx, (shingles, weights) in enumerate(self._weighted):
            order = np.argsort(weights)
            in_prefix = np.cumsum(weights[order]) >= threshold * weights.sum()
            prefixes_by_size[self._shingle_size(item_idx)][item_idx] = shingles[order][
                in_prefix
            ]
        return {
            size: _CandidateIndex(prefixes)
            for size, prefixes in prefixes_by_size.items()
        }

    @cached_property
    def _passages(self) -> _CandidateIndex:
        """Index of all item passages, excluding template text."""
        size = self._search.passage_size
        shingle_words = self._search.shingle_words
        hashes_by_item = {}
        for item_idx in np.flatnonzero(self._item_lengths >= size).tolist():
            shingles, weights = self._weighted[item_idx]
            weights_by_position = weights[
                shingles.searchsorted(self._item_runs(item_idx, shingle_words))
            ]
            mean_weights = sliding_window_view(
                weights_by_position, size - shingle_words + 1
            ).mean(axis=1)
            is_distinctive = (
                np.round(mean_weights / self._full_weights[item_idx], _DIGITS) >= 0.5
            )
            hashes_by_item[item_idx] = self._item_runs(item_idx, size)[is_distinctive]
        return _CandidateIndex(hashes_by_item)


def _shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all `size`-word shingles, signed to match Spark, and their offsets."""
    shingles, offsets = hash_shingles(word_hashes, offsets, size)
    return shingles.view(np.int64), offsets
