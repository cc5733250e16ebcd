"""Tests for benchmark leak detection using synthetic items and documents."""

import numpy as np
import pytest

from feiralake.llm import queries
from feiralake.llm.decontamination import LeakSearchConfig, drop_leaks, find_leaks
from feiralake.llm.hamming import MAX_WEIGHT, HammingIndex, WindowHasher
from tests.comparing import assert_rows_equal, run_sql
from tests.llm.texts import EDGE_CASE_TEXTS, TextGenerator, make_documents_df, table


def make_benchmark_df(spark, texts):
    return make_documents_df(spark, texts).withColumnRenamed("doc_id", "item_id")


def word_ngrams(text, size):
    words = text.split()
    return {
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    }


def ngram_overlap_ratio(item, text):
    return round(
        len(word_ngrams(item, 5) & word_ngrams(text, 5)) / len(word_ngrams(item, 5)), 9
    )


@pytest.mark.parametrize("size", [1, 15, 40, 5000])
def test_window_fingerprints_match_reference_simhash(size):
    rng = np.random.default_rng(size)
    hashes = rng.integers(0, 2**64, size + 300, np.uint64)
    weights = rng.integers(1, 12, len(hashes))
    signs = 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(int) - 1
    votes = signs * np.minimum(weights, MAX_WEIGHT)[:, None]
    expected = [
        np.packbits(votes[start : start + size].sum(axis=0) > 0) for start in range(301)
    ]
    actual = WindowHasher(hashes, weights, size).fingerprints(size)
    assert actual.tobytes() == np.concatenate(expected).tobytes()


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 100, np.uint64).repeat(2)
    noise = np.packbits(rng.random((3000, 64)) < rng.random((3000, 1)) / 5).view(
        np.uint64
    )
    probes = rng.choice(fingerprints, 3000) ^ noise
    expected = np.argwhere(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius)
    assert HammingIndex(fingerprints, radius).search(probes) == set(
        map(tuple, expected.tolist())
    )


@pytest.mark.parametrize("shard_bytes", [10**6, 2400])
def test_finds_injected_items_at_their_word_offsets(spark, shard_bytes):
    text_gen = TextGenerator()
    config = LeakSearchConfig()
    items = [text_gen.text(n_words) for n_words in (3, 14, 31, 59, 300)]
    items += [items[1], None, "?!"]
    first_half = items[3][:190]
    second_half = items[3][190:]
    texts = [
        f"{text_gen.text(7)} {items[0]} {text_gen.text(9)}",
        items[1],
        f"{text_gen.text(5)} “{items[2].upper().replace(' ', ',\n')}” {items[2]}",
        f"{text_gen.text(8170)} {items[3]} {text_gen.text(50_000)} {items[4]}",
        f"{text_gen.text(60)} {first_half}",
        f"{second_half} {text_gen.text(60)}",
        " ".join(reversed(items[2].split())),
        *EDGE_CASE_TEXTS,
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        config,
        shard_bytes,
    )
    starts = [(0, 0, 7), (1, 1, 0), (1, 5, 0), (2, 2, 5), (3, 3, 8170), (3, 4, 58_229)]
    full_matches = [(doc_id, item_id, 1.0, start) for doc_id, item_id, start in starts]
    partial_matches = [(4, 3, ngram_overlap_ratio(items[3], first_half), 60)]
    partial_matches += [
        (
            5,
            3,
            ngram_overlap_ratio(items[3], second_half),
            int(" " not in items[3][189:191]),
        )
    ]
    assert_rows_equal(leaks_df.drop("version"), full_matches + partial_matches)


def test_flags_edited_copies_but_not_shared_template(spark):
    text_gen = TextGenerator()
    template = text_gen.text(60)
    passage = text_gen.text(120)
    items = [passage, *(f"{template} {text_gen.text(8)}" for _ in range(40))]
    texts = [
        f"{text_gen.text(20)} {text_gen.edited(passage, 1)} {text_gen.text(20)}"
        for _ in range(40)
    ]
    docs_df = make_documents_df(spark, [*texts, f"{template} {text_gen.text(30)}"])
    leaks = find_leaks(docs_df, make_benchmark_df(spark, items)).collect()
    assert {row.item_id for row in leaks} == {0}
    assert len(leaks) >= 38 and all(
        111 / 116 <= row.similarity + 1e-9 < 1 for row in leaks
    )


def test_finds_all_truncated_or_edited_quotes_meeting_threshold(spark):
    text_gen = TextGenerator()
    items, quotes = [text_gen.text(n_words) for n_words in range(9, 60)], []
    for item_id, item in enumerate(items):
        words = item.split()
        n_trimmed = (len(words) - 4) // 5
        middle = len(words) // 2
        variants = [
            words[:-n_trimmed],
            words[n_trimmed:],
            words[: -n_trimmed - 1],
            text_gen.edited(item, 1).split(),
        ]
        variants.append([*words[:middle], text_gen.text(3), *words[middle:]])
        quotes += [
            (item_id, " ".join([text_gen.text(30), *variant, text_gen.text(30)]))
            for variant in variants
        ]
    overlaps = [
        (doc_id, item_id, ngram_overlap_ratio(items[item_id], text))
        for doc_id, (item_id, text) in enumerate(quotes)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, [text for _, text in quotes]),
        make_benchmark_df(spark, items),
    )
    similar_df = leaks_df.where("similarity >= 0.8").select(
        "doc_id", "item_id", "similarity"
    )
    assert_rows_equal(similar_df, [row for row in overlaps if row[2] >= 0.8])


def test_flags_any_shared_13_gram_but_no_12_gram(spark):
    text_gen = TextGenerator()
    item = text_gen.text(80)
    ngrams = [*sorted(word_ngrams(item, 13)), *sorted(word_ngrams(item, 12))]
    docs_df = make_documents_df(
        spark,
        [" ".join([text_gen.text(9), *ngram, text_gen.text(9)]) for ngram in ngrams],
    )
    leaks_df = find_leaks(docs_df, make_benchmark_df(spark, [item, text_gen.text(30)]))
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "first_word"),
        [(n, 0, 9) for n in range(68)],
    )


def test_scattered_shingles_are_not_flagged(spark):
    text_gen = TextGenerator()
    item = text_gen.text(20)
    text = " ".join(
        f"{' '.join(ngram)} {text_gen.text(10)}"
        for ngram in sorted(word_ngrams(item, 5))
    )
    assert_rows_equal(
        find_leaks(make_documents_df(spark, [text]), make_benchmark_df(spark, [item])),
        [],
    )


def test_drop_leaks_filters_per_row_and_preserves_columns(spark):
    item = TextGenerator().text(20)
    clean_rows = [
        (1, "clean", "a"),
        (None, "clean", None),
        (2, None, "b"),
        (2, None, "b"),
    ]
    docs_df = table(
        spark, [(1, item, "c"), (None, item, "d"), *clean_rows], "version string"
    )
    assert_rows_equal(drop_leaks(docs_df, make_benchmark_df(spark, [item])), clean_rows)


@pytest.mark.parametrize("texts, items", [([], ["an item"]), (["a text"], [])])
def test_empty_input_returns_no_leaks(spark, texts, items):
    assert_rows_equal(
        find_leaks(make_documents_df(spark, texts), make_benchmark_df(spark, items)), []
    )


def test_sample_corpus_leaks_match_reference_sql(spark, marketplace):
    normalized_text_sql = r"' ' || array_to_string(regexp_extract_all(lower(text), '[\pL\pN]+'), ' ') || ' '"
    expected_sql = f"""SELECT doc_id, item_id
        FROM (SELECT doc_id, {normalized_text_sql} AS whole FROM documents),
             (SELECT item_id, {normalized_text_sql} AS part FROM benchmark)
        WHERE contains(whole, part)"""
    contaminated_df = queries.benchmark_leaks(spark, marketplace).where("contaminated")
    pairs_df = contaminated_df.selectExpr("doc_id", "explode(leaks.item_id)")
    assert_rows_equal(pairs_df, run_sql(expected_sql, marketplace))
