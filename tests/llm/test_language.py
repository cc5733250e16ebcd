"""Tests for language identification on synthetic languages and held-out documents."""

import math
from collections import Counter, defaultdict

import pytest
import regex

from feiralake.llm import queries
from feiralake.llm.language import (
    MAX_NGRAM_LENGTH,
    SMOOTHING_COUNT,
    identify_language,
    train_language_model,
)
from tests.comparing import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, make_documents_df, table

BACKOFF_ORDER = (0, *range(MAX_NGRAM_LENGTH, 0, -1))


def extract_words(text):
    return regex.findall(r"\p{L}+", text.lower())


def features(word, length):
    ngrams = [f" {word} "[i : i + length] for i in range(len(word) + 3 - length)]
    return [ngram for ngram in ngrams if ngram != " "] if length else [word]


def reference_prediction(training_rows, text):
    counts = defaultdict(Counter)
    for sample, language in training_rows:
        for word in extract_words(sample):
            for length in BACKOFF_ORDER:
                counts[length, language].update(features(word, length))
    scores = dict.fromkeys(sorted({language for _, language in training_rows}), 0.0)
    for word in extract_words(text):
        for length in BACKOFF_ORDER:
            counters = {language: counts[length, language] for language in scores}
            vocabulary = set().union(*counters.values())
            known_features = [
                feature for feature in features(word, length) if feature in vocabulary
            ]
            if known_features:
                unseen_prob = SMOOTHING_COUNT / max(
                    counter.total() for counter in counters.values()
                )
                for language, counter in counters.items():
                    log_probs = [
                        math.log(counter[feature] / counter.total() or unseen_prob)
                        for feature in known_features
                    ]
                    scores[language] += (
                        sum(log_probs)
                        / len(log_probs)
                        / len(extract_words(text)) ** 0.5
                    )
                break
    best_language = max(scores, key=scores.get)
    return best_language, 1 / sum(
        math.exp(score - scores[best_language]) for score in scores.values()
    )


def make_labelled_df(spark, training_rows):
    return table(spark, [(None, *row) for row in training_rows], "lang string")


def test_predictions_match_reference_backoff_model(spark):
    alphabets = {"aa": "abcdé", "bb": "bcdef", "cc": "aef漢𐐨"}
    training_rows = [
        (TextGenerator(1, letters).text(150), language)
        for language, letters in alphabets.items()
    ]
    texts = [
        TextGenerator(seed, "abcdeféxy漢𐐨").text(1 + seed % 3) for seed in range(40)
    ]
    texts += [training_rows[0][0][:20].upper(), "xyz"]
    model = train_language_model(
        make_labelled_df(spark, [*training_rows * 2, (None, "dd"), ("abc", None)])
    )
    predictions = (
        identify_language(make_documents_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    for row in predictions:
        assert (row.lang_pred, row.score) == pytest.approx(
            reference_prediction(training_rows, row.text)
        )


def test_texts_without_letters_are_undetermined(spark):
    model = train_language_model(make_labelled_df(spark, [("same words", "aa")]))
    texts = [*EDGE_CASE_TEXTS, "12 \u0301", "words " * 300_000]
    docs_df = table(spark, [(1, text, "stale") for text in texts], "score string")
    expected = [
        ("aa", 1.0) if extract_words(text or "") else ("und", 0.0) for text in texts
    ]
    assert_rows_equal(
        identify_language(docs_df, model).select("lang_pred", "score"), expected
    )


def test_model_without_training_rows_predicts_undetermined(spark):
    model = train_language_model(make_labelled_df(spark, []))
    assert_rows_equal(
        identify_language(make_documents_df(spark, ["word"]), model),
        [(0, "word", "und", 0.0)],
    )
    assert_rows_equal(identify_language(make_documents_df(spark, []), model), [])


def test_training_sample_is_bounded_and_retains_rare_language(spark):
    text_gen = TextGenerator()
    training_rows = [(text_gen.text(10), "common") for _ in range(2000)] + [
        ("ωμέγα", "rare")
    ]
    model = train_language_model(
        make_labelled_df(spark, training_rows), max_training_bytes=8000
    )
    assert model.languages == ["common", "rare"]
    assert 300 < len(model.frequencies[0].features) <= 1000


def test_accuracy_on_held_out_documents(spark, marketplace):
    docs_df = spark.read.parquet(f"{marketplace}/documents.parquet").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, marketplace)
        .join(docs_df, "doc_id")
        .toPandas()
    )
    assert (
        len(predictions) == docs_df.count()
        and 0.15 < predictions.held_out.mean() < 0.25
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
