"""Tests for line deduplication against a brute-force pairwise reference on synthetic lines."""

from functools import cache

import pytest
import regex
from pyspark.sql.functions import col, lit

from feiralake.llm import line_dedup, packed_runs, rare_grams, runtime
from feiralake.llm.line_dedup import LineMatchConfig, dedup_lines
from feiralake.session import scratch_table
from tests.comparing import assert_rows_equal, executed_plan
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    reference_connected_components,
    table,
)


def normal_form(line):
    return " ".join(regex.findall(r"[\p{Alphabetic}\p{N}]+", line.lower()))


@cache
def edit_distance(left, right):
    costs = range(len(right) + 1)
    for left_token in left:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, right_token in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[i + 1] + 1,
                    prev_costs[i] + (left_token != right_token),
                )
            )
    return costs[-1]


def reference_line_dedup(texts, config):
    lines_by_doc = [(text or "").split("\n") for text in texts]
    normalized_lines = {
        normalized
        for lines in lines_by_doc
        for normalized in map(normal_form, lines)
        if normalized
    }

    def is_match(left, right):
        tokens = tuple(left.split()), tuple(right.split())
        if (100 - config.min_percent) * max(map(len, tokens)) < 100:
            tokens = left, right
        if config.min_percent == 100:
            return left == right
        return 100 * edit_distance(*tokens) <= (100 - config.min_percent) * max(
            map(len, tokens)
        )

    groups = reference_connected_components(sorted(normalized_lines), is_match)
    seen = set()
    for doc_id, (text, lines) in enumerate(zip(texts, lines_by_doc)):
        retained_lines = []
        for line in lines:
            group = groups.get(normal_form(line))
            if group is None or group not in seen:
                retained_lines.append(line)
            seen.add(group)
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


@pytest.mark.parametrize("match", [LineMatchConfig(), LineMatchConfig(min_percent=95)])
def test_keeps_one_line_per_duplicate_group(spark, match):
    text_gen = TextGenerator()
    boilerplate = text_gen.text(40)
    reversed_boilerplate = " ".join(reversed(boilerplate.split()))
    lines = [
        text_gen.edited(line, n % 3)
        for line in (boilerplate, reversed_boilerplate)
        for n in range(45)
    ]
    lines += [
        boilerplate.upper(),
        f"  {boilerplate.replace(' ', ', ')}!",
        "---",
        "---",
        "",
    ]
    lines += [text_gen.text(text_gen.chance.randint(1, 30)) for _ in range(60)]
    text_gen.chance.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    texts += EDGE_CASE_TEXTS * 2
    expected = list(reference_line_dedup(texts, match))
    exact_only = reference_line_dedup(texts, LineMatchConfig(min_percent=100))
    assert sum(row[2] for row in expected) > sum(row[2] for row in exact_only) + 20
    assert_rows_equal(dedup_lines(make_documents_df(spark, texts), match), expected)


@pytest.mark.parametrize("percent", [80, 60])
def test_removes_lines_at_similarity_threshold_but_not_below(spark, percent):
    text_gen = TextGenerator()
    config = LineMatchConfig(min_percent=percent)
    texts = []
    for length in (4, 5, 6, 9, 10, 14, 15, 25, 40):
        for extra_edits in (0, 1):
            for n_removed, n_added in ((1, 1), (1, 0), (0, 1)):
                words = text_gen.chance.choices(text_gen.text(length).split(), k=length)
                texts.append(" ".join(words))
                n_edits = length * (100 - percent) // 100 + extra_edits
                for position in reversed(
                    [1 + n * length // n_edits for n in range(n_edits)]
                ):
                    words[position : position + n_removed] = [
                        text_gen.word() * 3
                    ] * n_added
                texts.append(" ".join(words))
    expected = list(reference_line_dedup(texts, config))
    assert sum(row[2] for row in expected) >= 24
    assert_rows_equal(dedup_lines(make_documents_df(spark, texts), config), expected)


def test_short_lines_use_character_edit_distance(spark):
    # The misspellings are intentional.
    texts = [
        "All rights reserved",
        "All right reserved",
        "Subscribe",
        "Subscibe",
        "cat",
        "car",
    ]
    texts += [
        "read the full story",
        "read the whole full story",
        "𠀀漢字仮名交",
        "𠀁漢字仮名交",
    ]
    text_gen = TextGenerator(letters="ab")
    texts += [text_gen.text(text_gen.chance.randint(2, 4)) for _ in range(60)]
    expected = list(reference_line_dedup(texts, LineMatchConfig()))
    assert [row[2] for row in expected[:10]] == [0, 1, 0, 1, 0, 0, 0, 1, 0, 1]
    assert_rows_equal(dedup_lines(make_documents_df(spark, texts)), expected)


def test_handles_long_lines_duplicate_rows_null_ids_and_column_collisions(spark):
    long_line = TextGenerator().text(40_000)
    rows = [
        (1, long_line),
        (2, f"{long_line}s\nown"),
        (3, "a\nb"),
        (3, "a\nb"),
        (4, "b\nc"),
        (None, "a"),
    ]
    expected_texts = [long_line, "own", "a\nb", "a\nb", "c", "a"]
    extra_schema = "row string, version string, n_removed_lines string"
    docs_df = table(spark, [(*row, "r", None, "stale") for row in rows], extra_schema)
    expected = [
        (row[0], text, "r", None, int(text != row[1]))
        for row, text in zip(rows, expected_texts)
    ]
    assert_rows_equal(dedup_lines(docs_df), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(dedup_lines(make_documents_df(spark, [])), [])


def test_scales_to_many_lines_and_large_near_duplicate_groups(spark):
    page_lines = [f"page {n}" for n in range(30_000)]
    near_duplicates = [f"{TextGenerator().text(12)} {n}" for n in range(20_000)]
    text_gen = TextGenerator(letters="".join(map(chr, range(0x4E00, 0x9000))))
    distinct_lines = [text_gen.text(2) for _ in range(30_000)]
    docs_df = make_documents_df(
        spark,
        [
            "\n".join(lines)
            for lines in (page_lines * 2, near_duplicates, distinct_lines * 2)
        ],
    )
    first, second, third = sorted(dedup_lines(docs_df).where("text != ''").collect())
    assert first.text == page_lines[0]
    assert second.text == near_duplicates[0]
    assert third.text == "\n".join(distinct_lines)


def test_does_not_materialize_pairs_for_lines_sharing_only_a_passage(
    spark, monkeypatch
):
    def spy_scratch_table(df, folder=None):
        materialized_df = scratch_table(df, folder)
        row_counts.append(materialized_df.count())
        return materialized_df

    text_gen, row_counts = TextGenerator(), []
    passage = text_gen.text(20)
    texts = [f"{text_gen.text(10)} {passage} {text_gen.text(10)}" for _ in range(500)]
    monkeypatch.setattr(runtime, "scratch_table", spy_scratch_table)
    result_df = dedup_lines(
        make_documents_df(spark, [*texts, text_gen.edited(texts[7], 8)])
    )
    assert_rows_equal(
        result_df, [*((n, text, 0) for n, text in enumerate(texts)), (500, "", 1)]
    )
    assert max(row_counts) < 40 * len(texts)


@pytest.fixture
def compared(monkeypatch):
    """Record the row count of each candidate-pair table materialized for edit distance checks."""

    def spy_scratch_table(df, folder=None):
        materialized_df = scratch_table(df, folder)
        if "max_edits" in materialized_df.columns:
            pair_counts.append(materialized_df.count())
        return materialized_df

    pair_counts = []
    monkeypatch.setattr(runtime, "scratch_table", spy_scratch_table)
    return pair_counts


def test_candidate_pairs_are_bounded_for_near_duplicates_of_quoted_passage(
    spark, compared
):
    text_gen = TextGenerator()
    passage = " ".join(text_gen.word() * 9 for _ in range(40))
    quotes = [f"{text_gen.text(15)} {passage} {text_gen.text(15)}" for _ in range(1000)]
    near_duplicates = [f"{n} {passage}" for n in range(100)]
    result_df = dedup_lines(make_documents_df(spark, quotes + near_duplicates)).where(
        "text != ''"
    )
    assert_rows_equal(
        result_df,
        [(n, text, 0) for n, text in enumerate([*quotes, near_duplicates[0]])],
    )
    assert sum(compared) < 5 * len(near_duplicates)


def test_candidate_pairs_are_bounded_for_lines_repeating_different_words(
    spark, compared
):
    words = list(dict.fromkeys(TextGenerator().text(30).split()))
    texts = [" ".join(words + [word] * 14) for word in words]
    texts += [" ".join(words + [words[0]] * n_repeats) for n_repeats in (6, 25, 38, 90)]
    assert_rows_equal(
        dedup_lines(make_documents_df(spark, texts)),
        reference_line_dedup(texts, LineMatchConfig()),
    )
    assert sum(compared) < 3 * len(texts)


def test_exact_duplicate_lines_are_counted_for_each_row_of_duplicated_document(spark):
    text_gen = TextGenerator()
    line = text_gen.text(10)
    text = f"{line}\n{text_gen.edited(line, 1)}\nown"
    docs_df = table(spark, [(1, line), (2, text), (2, text), (3, line), (3, line)])
    assert_rows_equal(
        dedup_lines(docs_df), [(1, line, 0), *[(2, "own", 3), (3, "", 2)] * 2]
    )


def test_large_bucket_of_permuted_lines_is_compared_in_join_condition(
    spark, compared, monkeypatch
):
    def spy_find_edges(*args):
        edges_df = original_find_edges(*args)
        plan_nodes.extend(
            node
            for node in executed_plan(edges_df).split("\n")
            if "levenshtein" in node
        )
        return edges_df

    text_gen = TextGenerator()
    plan_nodes = []
    original_find_edges = line_dedup._links_in_crowds
    monkeypatch.setattr(line_dedup, "_links_in_crowds", spy_find_edges)
    passage = text_gen.text(10)
    words = text_gen.text(10).split()
    texts = [
        " ".join([*text_gen.chance.sample(words, 10), passage]) for _ in range(120)
    ]
    texts += [text_gen.edited(text, 4) for text in texts[:10]]
    expected = list(reference_line_dedup(texts, LineMatchConfig()))
    assert 10 <= sum(row[2] for row in expected) < 40
    assert_rows_equal(dedup_lines(make_documents_df(spark, texts)), expected)
    assert sum(compared) < 10 * len(texts)
    assert plan_nodes and all("Join" in node for node in plan_nodes)


def test_splitting_large_bucket_by_rarest_words_preserves_matches(spark, monkeypatch):
    def spy_split_by_words(*args):
        split_df = original_split_by_words(*args)
        bucket_sizes.extend(
            row["count"] for row in split_df.groupBy("bucket").count().collect()
        )
        return split_df

    text_gen = TextGenerator()
    bucket_sizes = []
    original_split_by_words = line_dedup._split_by_words
    monkeypatch.setattr(line_dedup, "_split_by_words", spy_split_by_words)
    monkeypatch.setattr(line_dedup, "_MEMBERS_PER_SALT", 10)
    monkeypatch.setattr(line_dedup, "_SMALL_BUCKET", 3)
    passage = text_gen.text(12)
    words = text_gen.text(40).split()
    texts = [
        " ".join([*text_gen.chance.choices(words, k=3 + n % 5), passage])
        for n in range(150)
    ]
    expected = list(reference_line_dedup(texts, LineMatchConfig()))
    assert 40 < sum(row[2] for row in expected) < 110
    assert_rows_equal(dedup_lines(make_documents_df(spark, texts)), expected)
    assert 0 < max(bucket_sizes) < len(texts) / 2


def test_edit_distance_strips_common_prefix_and_suffix(spark):
    text_gen, rows = TextGenerator(letters="a𠀀"), []
    for _ in range(300):
        prefix, left, right, suffix = (text_gen.word()[3:] for _ in range(4))
        rows.append(
            (
                prefix + left + suffix,
                prefix + right + suffix,
                text_gen.chance.randint(0, 3),
            )
        )
    rows += [
        ("", "", 0),
        ("a", "", 1),
        ("a" * 300, "a" * 302, 1),
        ("ab" * 150, "ba" * 150, 2),
    ]
    pairs_df = spark.createDataFrame(rows, "one string, other string, edits int")
    within_distance = line_dedup._within_edit_distance(*map(col, pairs_df.columns))
    expected = [(*row, edit_distance(*row[:2]) <= row[2]) for row in rows]
    assert_rows_equal(pairs_df.withColumn("within", within_distance), expected)
    long_pair = lit([f"{'𠀀' * 1000}{suffix}" for suffix in ("abc", "de")])
    assert pairs_df.select(
        line_dedup._strip_common_prefix_and_reverse(long_pair)
    ).first()[0] == ["cba", "ed"]


def test_shared_ngrams_do_not_materialize_one_row_per_word(spark, monkeypatch):
    def spy_scratch_table(df, folder=None):
        materialized_df = scratch_table(df, folder)
        row_counts.append(materialized_df.count())
        return materialized_df

    text_gen, row_counts = TextGenerator(), []
    line = text_gen.text(500)
    texts = [text_gen.edited(line, 2) for _ in range(40)]
    monkeypatch.setattr(runtime, "scratch_table", spy_scratch_table)
    result_df = dedup_lines(make_documents_df(spark, texts))
    assert_rows_equal(
        result_df, [(0, texts[0], 0), *((n, "", 1) for n in range(1, 40))]
    )
    assert sum(row_counts) < 500 * len(texts) / 4


def test_sharding_common_ngrams_preserves_matches(spark, monkeypatch):
    def spy_shared(*args):
        shared_df = original_shared(*args)
        bucket_sizes.extend(row["size"] for row in shared_df.collect())
        return shared_df

    text_gen = TextGenerator()
    bucket_sizes = []
    original_shared = rare_grams._shared
    monkeypatch.setattr(rare_grams, "_shared", spy_shared)
    monkeypatch.setattr(rare_grams, "_PROBE_SHARE", 2)
    monkeypatch.setattr(rare_grams, "_COMMON_FREQUENCY", 4)
    monkeypatch.setattr(packed_runs, "_ENTRIES_PER_SHARD", 64)
    passage = text_gen.text(12)
    words = text_gen.text(40).split()
    texts = [
        " ".join([*text_gen.chance.choices(words, k=3 + n % 5), passage])
        for n in range(100)
    ]
    expected = list(reference_line_dedup(texts, LineMatchConfig()))
    assert 19 <= sum(row[2] for row in expected) < 80
    assert_rows_equal(dedup_lines(make_documents_df(spark, texts)), expected)
    assert 0 < max(bucket_sizes) < len(texts) / 4


def test_each_occurrence_of_missing_token_counts_as_an_edit(spark):
    text_gen, rows = TextGenerator(letters="ab𠀀𠀁𠀂"), []
    for _ in range(40):
        left, right = (text_gen.word() * 20 for _ in range(2))
        rows += [
            (left, right, max(edit_distance(left, right) - delta, 0))
            for delta in (0, 1)
        ]
    pairs_df = spark.createDataFrame(rows, "one string, other string, edits int")
    within_distance = line_dedup._within_edit_distance(*map(col, pairs_df.columns))
    expected = [(*row, edit_distance(*row[:2]) <= row[2]) for row in rows]
    assert_rows_equal(pairs_df.withColumn("within", within_distance), expected)
    lower_bound = line_dedup._multiset_edit_lower_bound(
        lit("a𠀀b" * 300), lit("a𠀁" * 500)
    )
    assert pairs_df.select(lower_bound).first()[0] == 700
