"""Format chosen and rejected conversations for preference training using only Spark built-ins.

The turns in the common prefix of both conversations are rendered once as the prompt. The remaining
turns on each side form its completion, with a loss mask that restricts training to assistant text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    bool_or,
    col,
    collect_set,
    concat,
    expr,
    floor,
    ifnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from feiralake.operators.joins import lookup_join
from feiralake.operators.rows import union_all
from feiralake.session import apply_defaults

SIDES = ("chosen", "rejected")
ASSISTANT, UNKNOWN_ROLE = "assistant", "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, newline, text, `closing`, newline. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    segment_turns: int = 1024,
) -> DataFrame:
    """Build preference pairs from two tables of (`conv_id`, zero-based `turn`, `role`, `text`).

    Each output row has `conv_id`, `segment`, `status`, `n_prompt_turns`, `prompt`, and each side's
    text and `<side>_mask`. The mask lists half-open code point spans covering assistant text and
    its closing marker. To bound row size, each pair is split into one row per `segment_turns`
    turns. Concatenate the rows in `segment` order to recover the full texts.

    `status` is `ok`, or the reason the pair is invalid for training:

    - `no_id`: `conv_id` is null.
    - `ambiguous`: a turn number is null, or one side has conflicting turns with the same number.
    - `forged_marker`: a turn contains one of the template's markers.
    - `identical`: both sides are the same.
    - `no_answer`: a completion has no assistant turn, for example when a side is missing.

    Invalid pairs are still rendered, but `no_id` and `ambiguous` pairs get one row per turn because
    their turn order is undefined. Rows are deduplicated, null text is treated as empty, and a null
    role becomes `unknown`. Other columns are ignored, and empty inputs produce an empty result.
    """
    apply_defaults(chosen.sparkSession)
    turns = union_all(
        _normalize_turns(df, side) for side, df in zip(SIDES, (chosen, rejected))
    )
    in_prompt = expr(
        "conv_id IS NOT NULL AND turn IS NOT NULL AND (fork IS NULL OR turn < fork)"
    )
    labelled_turns = (
        lookup_join(turns, _compare_sides(turns, template), "conv_id", "left")
        .where(~in_prompt | (col("side") == SIDES[0]))
        .withColumn("part", when(in_prompt, "prompt").otherwise(col("side")))
        .withColumn("status", ifnull("status", lit("no_id")))
        .withColumn("segment", floor(ifnull("turn", lit(0)) / segment_turns))
    )
    turn = struct("turn", "role", "text")
    # Any number of turns can share a number or lack an ID, so group them by hash to bound row size.
    unordered_turn_key = when(col("status").isin("no_id", "ambiguous"), xxhash64(turn))
    segments = labelled_turns.groupBy(
        "conv_id", "segment", "status", unordered_turn_key
    ).agg(
        *(
            sort_array(collect_set(when(col("part") == part, turn))).alias(part)
            for part in ("prompt", *SIDES)
        )
    )
    return segments.select(
        "conv_id",
        "segment",
        "status",
        size("prompt").cast("long").alias("n_prompt_turns"),
        *(_render_turns(part, template).alias(part) for part in ("prompt", *SIDES)),
        *(_mask(side, template).alias(f"{side}_mask") for side in SIDES),
    )


def _normalize_turns(df: DataFrame, side: str) -> DataFrame:
    return df.select(
        "conv_id",
        col("turn").cast("long"),
        ifnull("role", lit(UNKNOWN_ROLE)).alias("role"),
        ifnull("text", lit("")).alias("text"),
        lit(side).alias("side"),
    )


def _compare_sides(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each pair's `status` and `fork` (first differing turn), shuffling hashes, not text."""
    content = concat("role", "text")
    hashed_turns = turns.withColumns(
        {
            "digest": xxhash64("role", "text"),
            "forged": content.contains(template.opening)
            | content.contains(template.closing),
        }
    )
    side_aggs = []
    for side in SIDES:
        is_side = col("side") == side
        side_aggs += [
            F.min(when(is_side, col("digest"))).alias(f"{side}_low"),
            F.max(when(is_side, col("digest"))).alias(f"{side}_high"),
            bool_or(is_side & (col("role") == ASSISTANT)).alias(f"{side}_answers"),
        ]
    has_marker = bool_or("forged").alias("forged")
    turn_stats = hashed_turns.groupBy("conv_id", "turn").agg(has_marker, *side_aggs)

    sides_match = expr("chosen_low <=> rejected_low AND chosen_high <=> rejected_high")
    is_ambiguous = expr(
        "turn IS NULL OR chosen_low != chosen_high OR rejected_low != rejected_high"
    )
    first_diff_turn = F.min(when(~sides_match, col("turn")))
    has_answer = [
        F.max(when(col(f"{side}_answers"), col("turn"))) >= first_diff_turn
        for side in SIDES
    ]
    status = (
        when(bool_or(is_ambiguous), "ambiguous")
        .when(bool_or("forged"), "forged_marker")
        .when(first_diff_turn.isNull(), "identical")
        .when(has_answer[0] & has_answer[1], "ok")
        .otherwise("no_answer")
    )
    return turn_stats.groupBy("conv_id").agg(
        first_diff_turn.alias("fork"), status.alias("status")
    )


def _render_turns(turns_col: str, template: ChatTemplate) -> Column:
    def render_turn(turn: Column) -> Column:
        return concat(
            _render_header(turn, template), turn.text, lit(f"{template.closing}\n")
        )

    return array_join(transform(turns_col, render_turn), "")


def _render_header(turn: Column, template: ChatTemplate) -> Column:
    return concat(lit(template.opening), turn.role, lit("\n"))


def _mask(turns_col: str, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.position + length(_render_header(turn, template))
        end = start + length(turn.text) + len(template.closing)
        extended_spans = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role == ASSISTANT, extended_spans).otherwise(acc.spans)
        return struct((end + 1).alias("position"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial_state = struct(
        lit(0).cast("long").alias("position"), empty_spans.alias("spans")
    )
    return aggregate(turns_col, initial_state, accumulate_spans, lambda acc: acc.spans)
