"""Rule-based quality filtering for documents and their hosts.

A document that passes every rule can still be rejected if most documents from its host fail. Raw
failure rates are noisy for hosts with few documents, so each rate is shrunk towards a beta prior
estimated from all hosts (empirical Bayes).
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    when,
)

from feiralake.llm.arrays import (
    expand_ranges,
    row_sums,
    offsets_to_row_indices,
    to_structs,
)
from feiralake.llm.runtime import stage_to_scratch, text_udf
from feiralake.llm.words import Words, hash_shingles, split_words
from feiralake.operators.joins import lookup_join

SYMBOLS = r"[#*$%&|<>]"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
REPEAT_WINDOW = 3

# Minimum and maximum effective sample size of the prior, in documents. The upper bound lets a
# large host's observed rate dominate even when all other hosts have similar rates.
PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Per-document thresholds. Percentages are relative to the word or non-blank line count."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 50
    mean_word_chars: tuple[int, int] = (2, 15)

    def breaches(self) -> dict[str, Column]:
        n_words = col("n_words")
        n_lines = col("n_lines")
        min_chars, max_chars = self.mean_word_chars
        return {
            "few_words": n_words < self.min_words,
            "repeated_words": 100 * col("n_repeat_words")
            > self.max_repeat_word_percent * n_words,
            "symbols": 100 * col("n_symbols") > self.max_symbol_percent * n_words,
            "repeated_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * n_lines,
            "word_length": ~col("word_chars").between(
                min_chars * n_words, max_chars * n_words
            ),
        }


def check_rules(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add `METRIC_COLUMNS` computed over the full `text`, and the violated rule names as `failed`.

    Words are split on ASCII whitespace. `word_chars` counts their code points, `n_lines` counts
    non-blank lines, `n_dup_lines` counts non-blank lines that duplicate an earlier line, and
    `n_repeat_words` counts words covered by a repeated word trigram.

    Each row is evaluated independently, including duplicates. Null text is treated as empty: all
    metrics are 0 and it fails the minimum word count. Existing output columns are overwritten, and
    other columns are preserved.
    """
    schema = ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    metrics = text_udf(docs.sparkSession, _compute_text_metrics, schema)("text")
    violations = [
        when(is_violated, name) for name, is_violated in thresholds.breaches().items()
    ]
    with_metrics = docs.withColumns({name: metrics[name] for name in METRIC_COLUMNS})
    return with_metrics.withColumn("failed", array_compact(array(*violations)))


def evaluate_hosts(
    checked_docs: DataFrame, host_col: str = "source", max_rate: float = 0.5
) -> DataFrame:
    """Aggregate the output of `check_rules` to one row per non-null `host_col` value.

    Each row has `n_documents`, `n_failed`, `host_failure_rate` (the posterior mean fraction of
    documents that fail a rule) and `host_blocked` (whether that rate exceeds `max_rate`).
    """
    host_counts = stage_to_scratch(
        checked_docs.where(col(host_col).isNotNull())
        .groupBy(host_col)
        .agg(
            count("*").alias("n_documents"),
            count_if(size("failed") > 0).alias("n_failed"),
        )
    )
    alpha, beta = fit_beta_prior(host_counts)
    rate = (col("n_failed") + alpha) / (col("n_documents") + alpha + beta)
    return host_counts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_rate}
    )


def evaluate_documents(
    checked_docs: DataFrame, host_col: str = "source", max_rate: float = 0.5
) -> DataFrame:
    """Add `host_failure_rate`, `host_blocked` and `kept` to the output of `check_rules`.

    A document is kept if it passes every rule and its host is not blocked. Documents with a null
    host get a null rate and are evaluated on the rules alone. Duplicate rows each count towards
    their host, and empty input produces an empty result. Existing output columns are overwritten.
    `checked_docs` is read twice.
    """
    result_cols = ["host_failure_rate", "host_blocked"]
    hosts = evaluate_hosts(checked_docs, host_col, max_rate).select(
        host_col, *result_cols
    )
    is_blocked = coalesce("host_blocked", lit(False))
    return lookup_join(
        checked_docs.drop(*result_cols), hosts, host_col, "left"
    ).withColumns(
        {"host_blocked": is_blocked, "kept": (size("failed") == 0) & ~is_blocked}
    )


def fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior (alpha, beta) for the true host failure rates by the method of moments.

    The variance of the observed rates in excess of sampling variance gives the within-host
    correlation, which equals 1 / (alpha + beta + 1) (Kleinman, 1973).
    """
    n_docs = col("n_documents").cast("double")
    n_failed = col("n_failed").cast("double")
    n_hosts, total_docs, total_failed, sum_sq_sizes, weighted_sum_sq_rates = (
        host_counts.agg(
            count("*"),
            F.sum(n_docs),
            F.sum(n_failed),
            F.sum(n_docs * n_docs),
            F.sum(n_failed * n_failed / n_docs),
        ).first()
    )
    min_strength, max_strength = PRIOR_STRENGTH
    mean = total_failed / total_docs if n_hosts else 0.0
    strength = min_strength
    if 1 < n_hosts < total_docs and 0 < mean < 1:
        overdispersion = (weighted_sum_sq_rates - total_docs * mean**2) / (
            mean * (1 - mean)
        ) - (n_hosts - 1)
        correlation = overdispersion / (
            total_docs - sum_sq_sizes / total_docs - (n_hosts - 1)
        )
        strength = max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    return mean * strength, (1 - mean) * strength


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    texts = texts.fill_null("")
    words = split_words(texts)
    lines = split_words(texts, r"[^\n]")
    symbols = split_words(texts, SYMBOLS)
    # ASCII whitespace is single-byte, so all UTF-8 continuation bytes fall inside words.
    continuation_bytes = pc.subtract(
        pc.binary_length(texts), pc.utf8_length(texts)
    ).to_numpy()
    has_word = words.starts.searchsorted(lines.ends) > words.starts.searchsorted(
        lines.starts
    )
    is_duplicate = _scope_hashes_by_text(lines.hashes(), lines.bounds).duplicated(
        keep="first"
    )
    return to_structs(
        n_words=words.counts,
        word_chars=row_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        n_symbols=row_sums(symbols.ends - symbols.starts, symbols.bounds),
        n_lines=row_sums(has_word, lines.bounds),
        n_dup_lines=row_sums(has_word & is_duplicate, lines.bounds),
        n_repeat_words=row_sums(_in_repeated_window(words), words.bounds),
    )


def _in_repeated_window(words: Words) -> np.ndarray:
    ngram_hashes, offsets = hash_shingles(words.hashes(), words.bounds, REPEAT_WINDOW)
    _, ngram_starts = expand_ranges(words.bounds[:-1], np.diff(offsets))
    repeated_starts = ngram_starts[
        _scope_hashes_by_text(ngram_hashes, offsets).duplicated(keep=False)
    ]
    is_covered = np.zeros(len(words.starts), bool)
    for i in range(REPEAT_WINDOW):
        is_covered[repeated_starts + i] = True
    return is_covered


def _scope_hashes_by_text(hashes: np.ndarray, offsets: np.ndarray) -> pd.Index:
    """Salt hashes with their row index so that duplicates match only within the same text."""
    return pd.Index(hashes + offsets_to_row_indices(offsets).view(np.uint64))
