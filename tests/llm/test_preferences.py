"""Tests for preference pair formatting. All chat turns are synthetic."""

import random
from os.path import commonprefix

from feiralake.llm.preferences import ChatTemplate, format_preferences
from tests.comparing import assert_rows_equal, executed_plan

TURNS_SCHEMA = "conv_id long, turn long, role string, text string, side string"
TEMPLATE = ChatTemplate("<", "/>")
QUESTION = (0, "user", "q")
YES = (1, "assistant", "y")
NO = (1, "assistant", "n")


def format_pairs(spark, pairs, **options):
    def make_turns_df(side_index):
        rows = [
            (conv_id, *turn, "stale")
            for conv_id, pair in pairs.items()
            for turn in pair[side_index]
        ]
        return spark.createDataFrame(rows[::-1], TURNS_SCHEMA)

    return format_preferences(make_turns_df(0), make_turns_df(1), TEMPLATE, **options)


def render_expected_turns(turns):
    return "".join(f"<{role}\n{text}/>\n" for _, role, text in turns)


def test_prompts_completions_and_masks_match_reference(spark):
    rng = random.Random(0)

    def with_random_turns(turns):
        turn_numbers = range(len(turns), len(turns) + rng.randint(0, 5))
        roles = ["user", "assistant"]
        texts = ["", "sim 😀", "two\nlines", "long " * 20_000]
        return turns + [(n, rng.choice(roles), rng.choice(texts)) for n in turn_numbers]

    prefixes = [with_random_turns([]) for _ in range(60)]
    pairs = {
        conv_id: (with_random_turns(prefix), with_random_turns(prefix))
        for conv_id, prefix in enumerate(prefixes)
    }
    result = format_pairs(spark, pairs, segment_turns=4)
    rows = sorted(result.collect())
    assert "Python" not in executed_plan(result)
    for conv_id, pair in pairs.items():
        conv_rows, prompt = [
            row for row in rows if row.conv_id == conv_id
        ], commonprefix(pair)
        assert "".join(row.prompt for row in conv_rows) == render_expected_turns(prompt)
        assert sum(row.n_prompt_turns for row in conv_rows) == len(prompt)
        for side, turns in zip(("chosen", "rejected"), pair):
            completion = turns[len(prompt) :]
            assert "".join(row[side] for row in conv_rows) == render_expected_turns(
                completion
            )
            masked = [
                row[side][start:end]
                for row in conv_rows
                for start, end in row[f"{side}_mask"]
            ]
            assert masked == [
                f"{text}/>" for _, role, text in completion if role == "assistant"
            ]


def test_edge_case_pairs_get_expected_status(spark):
    pairs = {
        1: ([QUESTION, QUESTION, YES], [QUESTION, NO, NO]),
        2: ([QUESTION, YES], [QUESTION, YES]),
        3: ([QUESTION, YES], []),
        4: ([QUESTION, YES, NO], [QUESTION, NO]),
        5: ([(None, "user", "q"), YES], [NO]),
        6: ([(0, None, None), YES], [(0, None, ""), NO]),
        7: ([(1, "assistant", "/>")], [NO]),
        None: ([QUESTION, YES], [QUESTION, NO]),
    }
    q, y, n = (render_expected_turns([turn]) for turn in (QUESTION, YES, NO))
    assert_rows_equal(
        format_pairs(spark, pairs).select(
            "conv_id", "status", "prompt", "chosen", "rejected"
        ),
        [
            (1, "ok", q, y, n),
            (2, "identical", q + y, "", ""),
            (3, "no_answer", "", q + y, ""),
            *[(4, "ambiguous", *row) for row in [(q, "", ""), ("", y, ""), ("", n, n)]],
            *[(5, "ambiguous", "", *row) for row in [(q, ""), (y, ""), ("", n)]],
            (6, "ok", "<unknown\n/>\n", y, n),
            (7, "forged_marker", "", "<assistant\n/>/>\n", n),
            *[(None, "no_id", "", *row) for row in [(q, q), (y, ""), ("", n)]],
        ],
    )


def test_empty_input_returns_no_pairs(spark):
    assert_rows_equal(format_pairs(spark, {}), [])
