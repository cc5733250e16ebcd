"""Tests for near-duplicate grouping against a pairwise reference on synthetic documents."""

import numpy as np
import pyarrow as pa
import pytest

from feiralake.llm import queries, sql
from feiralake.llm.minhash import MinHash
from feiralake.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    ascii_words,
    make_documents_df,
    reference_connected_components,
    table,
)


def shingles(text, size=5):
    words = ascii_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def expected_groups(texts):
    shingle_sets = list(map(shingles, texts))

    def is_match(i, j):
        return (
            0
            < 80 * len(shingle_sets[i] | shingle_sets[j])
            <= 100 * len(shingle_sets[i] & shingle_sets[j])
        )

    groups = reference_connected_components(range(len(texts)), is_match)
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in groups.items()
    ]


@pytest.mark.parametrize("block_places", [4, 400])
def test_groups_match_reference_regardless_of_block_size(spark, block_places):
    text_gen = TextGenerator()
    base_text = text_gen.text(150)
    long_text = text_gen.text(6000)
    boundary_text = text_gen.text(14)
    texts = [
        text_gen.edited(base_text, text_gen.chance.randint(1, 5)) for _ in range(70)
    ] + [base_text] * 20
    chain = [text_gen.text(150)]
    for _ in range(12):
        chain.append(text_gen.edited(chain[-1], 3))
    at_and_below_threshold = [
        boundary_text,
        boundary_text.rsplit(" ", 2)[0],
        boundary_text.split(" ", 3)[-1],
    ]
    texts += [
        *chain,
        *at_and_below_threshold,
        *EDGE_CASE_TEXTS * 2,
        long_text,
        text_gen.edited(long_text, 40),
    ]
    texts += ["Two Words", "two\nwords", "ÉTÉ", "été"]
    text_gen.chance.shuffle(texts)
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts), block_places=block_places
    )
    assert_rows_equal(groups_df, expected_groups(texts))


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_jaccard_estimates_are_corrected_for_hash_collisions(bits):
    text_gen = TextGenerator()
    minhash = MinHash(bits=bits)
    for n_edits in (4, 30, 200):
        errors = []
        for _ in range(60):
            text = text_gen.text(200)
            pair = [text, text_gen.edited(text, n_edits)]
            signatures = np.array(
                minhash.sketch(pa.array(pair)).field("signature").to_pylist()
            )
            left, right = map(shingles, pair)
            errors.append(
                minhash.estimates(signatures)[0, 1]
                - len(left & right) / len(left | right)
            )
        assert abs(np.mean(errors)) < 0.03 and np.std(errors) < 0.1


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = TextGenerator().text(50)
    rows = [
        (1, text, "a"),
        (1, text, "a"),
        (2, text, "b"),
        (None, text, "c"),
        (3, None, None),
    ]
    deduplicated_df = drop_near_duplicates(table(spark, rows, "kept string"))
    assert_rows_equal(deduplicated_df, [rows[0], *rows[3:]])


def test_many_rows_with_same_id_are_treated_as_one_document(spark):
    text_gen = TextGenerator()
    text = text_gen.text(100)
    rows = [(5, text), (5, text_gen.text(6))] * 10_000 + [
        (5, text_gen.text(6)) for _ in range(10_000)
    ]
    groups_df = group_near_duplicates(
        table(spark, [*rows, (2, text_gen.edited(text, 1))])
    )
    assert_rows_equal(
        groups_df.groupBy("doc_id", "component_id").count(),
        [(2, 2, 1), (5, 2, len(rows))],
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(group_near_duplicates(make_documents_df(spark, [])), [])


def test_sample_corpus_groups_match_reference_sql(spark, marketplace):
    groups_df = queries.near_duplicate_groups(spark, marketplace)
    assert_matches_sql(groups_df, sql.NEAR_DUPLICATE_GROUPS, marketplace)
