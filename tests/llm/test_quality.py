"""Tests for quality rules and host blocking, using synthetic documents."""

import re
from collections import Counter

import numpy as np
import pytest

from feiralake.llm import queries
from feiralake.llm.quality import (
    METRIC_COLUMNS,
    check_rules,
    fit_beta_prior,
    evaluate_documents,
)
from tests.comparing import assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_words,
    make_documents_df,
    table,
)


def reference_quality_metrics(text):
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_quality_metrics_match_reference(spark):
    generator = TextGenerator()
    texts = [*EDGE_CASE_TEXTS, "a b", "a b", "a a a", "a a a a", "a b c d a b\nc #<>&"]
    texts += [generator.text(90_000)]
    texts += ["".join(generator.chance.choices("ab é\n|", k=200)) for _ in range(30)]
    actual = check_rules(make_documents_df(spark, texts)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_rows_equal(
        actual,
        [
            (doc_id, *reference_quality_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_blocks_low_quality_host_but_not_host_with_small_sample(spark):
    valid_text = TextGenerator().text(60)
    host_counts = {f"ordinary{n}": (40, 2 + n % 8) for n in range(30)}
    host_counts |= {"farm": (100, 90), "unlucky": (3, 2), None: (10, 9)}
    rows = [
        (None, "junk" if i < n_failed else valid_text, host, "stale", "stale")
        for host, (n_documents, n_failed) in host_counts.items()
        for i in range(n_documents)
    ]
    docs = table(spark, rows, "source string, kept string, host_blocked string")
    evaluated = evaluate_documents(check_rules(docs)).collect()
    assert len(evaluated) == len(rows)
    assert {row.source for row in evaluated if row.host_blocked} == {"farm"}
    expected = {
        host: n_documents - n_failed
        for host, (n_documents, n_failed) in host_counts.items()
        if host != "farm"
    }
    assert Counter(row.source for row in evaluated if row.kept) == expected


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    n_documents = rng.integers(1, 80, 4000)
    n_failed = rng.binomial(n_documents, rng.beta(3, 12, len(n_documents)))
    rows = zip(n_documents.tolist(), n_failed.tolist())
    host_counts = spark.createDataFrame(rows, "n_documents long, n_failed long")
    assert fit_beta_prior(host_counts) == pytest.approx((3, 12), rel=0.1)


@pytest.mark.parametrize("count", [0, 1])
def test_handles_too_few_documents_to_fit_prior(spark, count):
    docs = table(spark, [(1, None, "only")] * count, "source string")
    evaluated = evaluate_documents(check_rules(docs)).select("failed", "kept")
    assert_rows_equal(evaluated, [(["few_words"], False)] * count)


def test_sample_corpus_filtering_agrees_with_quality_labels(spark, marketplace):
    labels = spark.read.parquet(f"{marketplace}/labels.parquet")
    evaluated = (
        queries.document_quality(spark, marketplace).join(labels, "doc_id").toPandas()
    )
    assert not evaluated[evaluated.base_failed].kept.any()
    pass_rates = evaluated[evaluated.n_words >= 50].groupby("quality").kept.mean()
    assert pass_rates[0] < 0.05 and pass_rates[1] > 0.99
