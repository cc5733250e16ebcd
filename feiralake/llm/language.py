"""Word-based language identification with character n-gram backoff.

Words seen in training are scored by their log frequency in each language. Out-of-vocabulary words
use the mean log frequency of their longest known n-grams (HeLI; Jauhiainen et al., 2016).
"""

from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    floor,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

from feiralake.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    to_bytes,
    to_lists,
    to_structs,
)
from feiralake.llm.runtime import stage_to_scratch, text_udf
from feiralake.llm.words import Words, hash_spans, split_words
from feiralake.operators.rows import union_all

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Pseudocount for a feature unseen in a language, relative to the largest language's total count.
SMOOTHING_COUNT = 0.2

_WHOLE_WORD = 0
_SAMPLING_LEVELS_PER_HALVING = 16
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Frequencies:
    """Sparse table of per-language gains: a feature's log frequency minus the unseen baseline."""

    features: pd.Index
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def from_counts(
        cls, hashes: np.ndarray, language_ids: np.ndarray, counts: np.ndarray
    ):
        totals = np.bincount(language_ids, counts)
        gains = np.log(
            counts / totals[language_ids] * totals.max(initial=1) / SMOOTHING_COUNT
        )
        order = np.argsort(hashes)
        features, entry_counts = np.unique(hashes, return_counts=True)
        return cls(
            pd.Index(features),
            lengths_to_offsets(entry_counts),
            language_ids[order],
            gains[order],
        )

    def mean_gains(
        self, hashes: np.ndarray, word_ids: np.ndarray, shape: tuple
    ) -> np.ndarray:
        """Return the mean gain of each word's known features per language, or 0 if it has none."""
        feature_ids = self.features.get_indexer(hashes)
        word_ids = word_ids[feature_ids >= 0]
        feature_ids = feature_ids[feature_ids >= 0]
        rows, entries = expand_ranges(
            self.bounds[feature_ids],
            self.bounds[feature_ids + 1] - self.bounds[feature_ids],
        )
        flat_indices = word_ids[rows] * shape[1] + self.languages[entries]
        sums = np.bincount(
            flat_indices, self.gains[entries], shape[0] * shape[1]
        ).reshape(shape)
        return sums / np.maximum(np.bincount(word_ids, minlength=shape[0]), 1)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and frequency tables indexed by n-gram length, with whole words at 0."""

    languages: list[str]
    frequencies: list[Frequencies]

    def predict(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        nonempty_rows = np.flatnonzero(words.counts)
        if self.languages and len(nonempty_rows):
            encoded_words = words.strings().dictionary_encode()
            word_ids = encoded_words.indices.to_numpy()
            row_starts = words.bounds[nonempty_rows]
            gains = self._word_gains(encoded_words.dictionary).T
            logits = np.array(
                [
                    np.add.reduceat(lang_gains.take(word_ids), row_starts)
                    for lang_gains in gains
                ]
            )
            # Words in a text are highly correlated, so divide by the square root of the word count.
            logits /= np.sqrt(words.counts[nonempty_rows])
            labels[nonempty_rows] = np.array(self.languages, object)[
                logits.argmax(axis=0)
            ]
            scores[nonempty_rows] = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        return to_structs(lang_pred=pa.array(labels, pa.string()), score=scores)

    def _word_gains(self, words: pa.Array) -> np.ndarray:
        gains = np.zeros((len(words), len(self.languages)))
        unscored = np.arange(len(words))
        for length in (_WHOLE_WORD, *range(MAX_NGRAM_LENGTH, 0, -1)):
            word_ids, hashes = _extract_features(words.take(unscored), length)
            shape = (len(unscored), len(self.languages))
            gains[unscored] = mean_gains = self.frequencies[length].mean_gains(
                hashes, word_ids, shape
            )
            unscored = unscored[~mean_gains.any(axis=1)]
        return gains


def train_language_model(
    docs: DataFrame, max_training_bytes: int = 24 << 20
) -> LanguageModel:
    """Train on the `text` and `lang` columns of `docs`, skipping rows where either is null.

    The model is broadcast, so training uses a sample of whole documents capped at
    `max_training_bytes`, split evenly across languages. Sampling is deterministic by text hash, and
    sampled texts are deduplicated. If no sample fits a language's budget, the smallest available
    one is used.
    """
    spark = docs.sparkSession
    is_valid = col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    labelled_docs = docs.where(is_valid).select(col("lang").cast("string"), "text")
    sample = _training_sample(labelled_docs, max_training_bytes)
    words = explode(text_udf(spark, _word_lists, "array<string>")("text")).alias(
        "feature"
    )
    word_counts = stage_to_scratch(
        sample.select("lang", words).groupBy("lang", "feature").count()
    )
    ngram_counts = (
        _count_ngrams(word_counts, length) for length in range(1, MAX_NGRAM_LENGTH + 1)
    )
    whole_word_counts = word_counts.withColumn("length", lit(_WHOLE_WORD))
    return _build_model(union_all([whole_word_counts, *ngram_counts]).toArrow())


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of each full `text`, and its probability `score`.

    Null texts, texts without letters, and all texts under an empty model get `und` and a score of
    0. Ties are broken alphabetically. Rows are classified independently. Existing `lang_pred` and
    `score` columns are overwritten, other columns are preserved, and empty input stays empty.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    predict_udf = text_udf(
        spark, lambda texts: broadcast_model.value.predict(texts), schema, _SLICE_BYTES
    )
    prediction = predict_udf("text")
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def _training_sample(labelled_docs: DataFrame, max_bytes: int) -> DataFrame:
    """Hash texts into exponentially smaller buckets and keep those that fit each language's budget."""
    hash_fraction = (shiftrightunsigned(xxhash64("text"), 11) + 1) / 2.0**53
    bucketed = labelled_docs.withColumn(
        "level", floor(log2(hash_fraction) * _SAMPLING_LEVELS_PER_HALVING)
    )
    bucket_sizes = bucketed.groupBy("lang", "level").agg(
        F.sum(octet_length("text")).alias("size")
    )
    bucket_sizes = sorted(bucket_sizes.select("lang", "size", "level").collect())
    bytes_per_language = max_bytes / max(len({row.lang for row in bucket_sizes}), 1)
    selected_buckets = []
    for _, buckets in groupby(bucket_sizes, key=lambda row: row.lang):
        selected_bytes = 0
        for lang, size, level in buckets:
            if not selected_bytes or selected_bytes + size <= bytes_per_language:
                selected_buckets.append(f"{lang} {level}")
                selected_bytes += size
    is_selected = concat_ws(" ", "lang", "level").isin(selected_buckets)
    return bucketed.where(is_selected).select("lang", "text").distinct()


def _count_ngrams(word_counts: DataFrame, length: int) -> DataFrame:
    padded = concat(lit(" "), "feature", lit(" "))
    ngrams = regexp_extract_all(padded, lit(f"(?=(.{{{length}}}))."))
    return (
        word_counts.select("lang", "count", explode(ngrams).alias("feature"))
        .where(col("feature") != " ")
        .groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"), lit(length).alias("length"))
    )


def _build_model(counts: pa.Table) -> LanguageModel:
    languages = counts["lang"].unique().sort()

    def build_frequencies(length: int) -> Frequencies:
        feature_counts = counts.filter(pc.field("length") == length)
        _, hashes = _extract_features(
            feature_counts["feature"].combine_chunks(), _WHOLE_WORD
        )
        language_ids = pc.index_in(feature_counts["lang"], languages).to_numpy()
        return Frequencies.from_counts(
            hashes, language_ids, feature_counts["count"].to_numpy()
        )

    return LanguageModel(
        languages.to_pylist(), list(map(build_frequencies, range(MAX_NGRAM_LENGTH + 1)))
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(pc.utf8_lower(texts), r"\p{L}")


def _word_lists(texts: pa.Array) -> pa.Array:
    words = _tokenize(texts)
    return to_lists(words.strings().cast(pa.string()), words.bounds)


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash, for whole words or n-grams of space-padded words."""
    if length == _WHOLE_WORD:
        data, offsets = to_bytes(words)
        return np.arange(len(words)), hash_spans(data, offsets[:-1], offsets[1:])
    data, offsets = to_bytes(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    offsets = char_offsets.searchsorted(offsets)
    word_ids, starts = expand_ranges(
        offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0)
    )
    return word_ids, hash_spans(
        data, char_offsets[starts], char_offsets[starts + length]
    )
