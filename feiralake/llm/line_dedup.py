"""Exact and near-duplicate line removal across a corpus, using only built-in Spark functions.

Each line is normalised to its lower-cased words, and matches are decided by edit similarity alone
(Lee et al., 2022). Every distinct line has a word-level token sequence, and short lines also have a
character-level one; the `reading` column identifies a sequence. An edit changes only the few
n-grams around it, so matching sequences share many n-grams, including at least one of their rarest
(prefix filtering, Xiao et al., 2008). Sequences are bucketed by those n-grams, and comparing only
within buckets misses no matches.

In a large bucket, lines are first compared with two anchors, which clusters many similar lines in
linear time. Only lines outside their bucket's largest group are then compared with the rest, so the
groups are the same as those from an all-pairs comparison.

Lines that merely share a passage also land in the same bucket, and their pairs far outnumber the
lines. The largest buckets are therefore split by their locally rarest tokens. Any remaining large
buckets are compared inside a join condition, first by token bitmaps (Sandes et al., 2020) and then
by edit distance, so the join outputs only matches.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_size,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    decode,
    desc,
    explode,
    first,
    floor,
    get,
    greatest,
    inline,
    least,
    levenshtein,
    lit,
    log2,
    lower,
    lpad,
    max_by,
    monotonically_increasing_id,
    overlay,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    reverse,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from feiralake.llm.packed_runs import PARQUET_WRITE_OPTIONS
from feiralake.llm.rare_grams import bucket_by_rarest_ngrams
from feiralake.llm.runtime import configured, stage_to_scratch, staging
from feiralake.operators.components import connected_components
from feiralake.operators.joins import semi_join, lookup_join
from feiralake.operators.rows import count_rows, union_all

WORD = r"[\p{IsAlphabetic}\p{N}]+"

_DOCUMENT_KEY = ["doc_id", "version"]
_LINE_KEY = [*_DOCUMENT_KEY, "line_no"]
_MEMBER_COLUMNS = ["bucket", "reading", "length"]
_BITMAP_COLUMNS = [f"bits_{i}" for i in range(8)]
_SKETCH_COLUMNS = ["reading", "length", *_BITMAP_COLUMNS, "bits_set"]
_MARKED_REPEATS = 15
_WORDS_PER_PART = 256
_SHORT_LINE_WORDS = 64
_MEMBERS_PER_SALT = 1000
_LARGE_BUCKET_SIZE = 8
# Up to this bucket size, materialising the pairs is cheaper than attaching a text to each member.
_SMALL_BUCKET = 64


@dataclass(frozen=True)
class LineMatchConfig:
    """Similarity threshold for treating two distinct normalised lines as near duplicates.

    Two lines match if the longer line's word count minus their word-level edit distance is at least
    `min_percent` of that count. If both lines are too short to allow even one word edit, the same
    rule is applied to characters instead.
    """

    min_percent: int = 80

    def __post_init__(self) -> None:
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")

    @property
    def gram_size(self) -> int:
        """The n-gram size: four, or less if the allowed edits could change every n-gram."""
        return max(n for n in (1, 2, 3, 4) if n * (100 - self.min_percent) < 100)

    def max_edits(self, length: Column) -> Column:
        return floor(length.cast("long") * (100 - self.min_percent) / 100).cast("int")

    def min_shared(self, length: Column, n: int) -> Column:
        """Return the minimum number of n-grams a line shares with any match, longer or shorter."""
        ngram_count = length + 2 * (n // 2) - n + 1
        return ngram_count - self.max_edits(length.cast("long") * n)


def dedup_lines(
    docs: DataFrame, match: LineMatchConfig = LineMatchConfig()
) -> DataFrame:
    """Keep only the first line of each duplicate group in `text`, and add `n_removed_lines`.

    The first line is the earliest one in the document with the smallest `doc_id`. Retained lines
    keep their order and spelling; a document that loses all its lines is kept with an empty text.

    Lines without a letter or digit, null texts and rows with a null id are left unchanged. Rows
    with the same id and text count as one document and get the same result. Other columns are
    preserved, an existing `n_removed_lines` is replaced, and empty input gives empty output. For a
    document with several rows, each exact duplicate line is counted once per row.
    """
    rows = docs.select(struct("*").alias("row"), "doc_id", _text_version())
    rows = rows.join(_retained_lines(docs, match), _DOCUMENT_KEY, "left")

    def remove_duplicates(lines: Column) -> Column:
        line_nos = sequence(lit(0), array_size(lines) - 1)

        def drop_lines(removed: Column) -> Column:
            remaining = transform(
                array_except(line_nos, removed), lambda i: get(lines, i)
            )
            count = array_size(removed).alias("n_removed")
            return when(
                count > 0, struct(array_join(remaining, "\n").alias("text"), count)
            )

        candidates = array_except(line_nos, coalesce("survivors", array()))
        return _evaluate_once(
            F.filter(candidates, lambda i: get(lines, i).rlike(WORD)), drop_lines
        )

    deduped = when(
        col("doc_id").isNotNull(),
        _evaluate_once(split("row.text", "\n"), remove_duplicates),
    )
    row = col("row").withField("text", coalesce("text", "row.text"))
    n_near_duplicates = col("n_firsts") - coalesce(array_size("survivors"), lit(0))
    total_removed = n_near_duplicates + col("n_rows") * (
        col("n_removed") - n_near_duplicates
    )
    row = row.withField("n_removed_lines", coalesce(total_removed.cast("int"), lit(0)))
    return (
        rows.select("*", inline(array(deduped)))
        .select(row.alias("row"))
        .select("row.*")
    )


def _retained_lines(docs: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the line numbers to keep (the first of each group) per `doc_id` and `version`.

    `n_rows` counts the document's rows, and `n_firsts` its lines left after exact deduplication.
    """
    docs = docs.where(col("doc_id").isNotNull()).select(
        "doc_id", _text_version(), "text"
    )
    with staging(docs.sparkSession) as stage:
        with configured(docs.sparkSession, PARQUET_WRITE_OPTIONS):
            sequences = stage(_tokenize_lines(docs, match))
        distinct_lines = sequences.where(~_is_char_level()).select("reading", "first")
        grouped = _with_group(distinct_lines, _cluster_lines(sequences, match))
        line_keys = (
            grouped.groupBy("group")
            .agg(F.min("first").alias("first"))
            .select("first.*")
        )
        retained = line_keys.groupBy(_DOCUMENT_KEY).agg(
            collect_list("line_no").alias("survivors")
        )
        counts = count_rows(distinct_lines.select("first.*"), _DOCUMENT_KEY, "n_firsts")
        counts = count_rows(docs, _DOCUMENT_KEY, "n_rows").join(
            counts, _DOCUMENT_KEY, "left"
        )
        return stage_to_scratch(
            counts.fillna(0, "n_firsts").join(retained, _DOCUMENT_KEY, "left")
        )


def _tokenize_lines(docs: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Tokenize distinct lines into sequences of `codes`, with `length` and `first` occurrence.

    A line's word-level sequence has an even `reading` id, and its character-level sequence the next
    id. Words are also encoded as code points, derived from 20 bits of their hash.
    """

    def encode_word(word: Column) -> Column:
        return (xxhash64(word).bitwiseAND(0xFFFFF) + 0x10000).cast("int")

    lines = docs.select(
        *_DOCUMENT_KEY, posexplode(split("text", "\n")).alias("line_no", "raw")
    )
    lines = lines.where(col("raw").rlike(WORD)).withColumn(
        "words", _tokenize(col("raw"))
    )
    characters = regexp_extract_all(array_join("words", " "), lit("."), 0)
    is_short = match.max_edits(F.size("words")) == 0
    code_cols = {
        "word_codes": transform("words", encode_word),
        "character_codes": when(
            is_short, transform(characters, lambda char: F.ascii(char))
        ),
    }
    lines = lines.withColumns({"form": xxhash64("words"), **code_cols}).groupBy("form")
    first_occurrence = F.min(struct(*_LINE_KEY)).alias("first")
    lines = lines.agg(
        first_occurrence, *(first(name).alias(name) for name in code_cols)
    )
    lines = lines.withColumn("line", monotonically_increasing_id())
    sequences = lines.select(
        "line", "first", posexplode(array(*code_cols)).alias("kind", "codes")
    )
    return sequences.where(col("codes").isNotNull()).select(
        (2 * col("line") + col("kind")).alias("reading"),
        "first",
        F.size("codes").alias("length"),
        "codes",
    )


def _line_id(sequence_id_col: str) -> Column:
    return shiftright(sequence_id_col, 1)


def _is_char_level(sequence_id_col: str = "reading") -> Column:
    return col(sequence_id_col).bitwiseAND(1) == 1


def _text_version() -> Column:
    """Hash `text` to distinguish rows that share an id but differ in content."""
    return xxhash64("text").alias("version")


def _tokenize(line: Column) -> Column:
    return regexp_extract_all(lower(line), lit(WORD), 0)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, bound as a lambda variable so the plan evaluates it only once."""
    return transform(array(value), func)[0]


def _cluster_lines(sequences: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the `group` of each `line` that is connected to a line with a smaller id."""
    with staging(sequences.sparkSession) as stage:
        members = _assign_buckets(sequences, match)
        texts = semi_join(sequences, members, "reading")
        texts = stage(texts.select("reading", "length", "codes", _codes_to_string()))
        bitmaps = stage(_build_bitmaps(texts))

        anchor_pairs = _anchor_pairs(members.union(_gap_buckets(texts, match))).toDF(
            "one_reading", "other_reading"
        )
        for side in ("one", "other"):
            anchor_pairs = lookup_join(
                anchor_pairs, bitmaps.select(_alias_for_side(side)), f"{side}_reading"
            )
        edges = _verify_pairs(
            anchor_pairs.where(_is_candidate_pair(match)), texts, match
        )
        groups = connected_components(edges).toDF("line", "group")

        members = stage(_filter_mixed_buckets(stage(_with_group(members, groups))))
        is_oversized = col("strays") > _MEMBERS_PER_SALT
        if not members.where(is_oversized).isEmpty():
            rebucketed = _with_group(
                _split_by_words(members.where(is_oversized), texts, match), groups
            )
            members = members.where(~is_oversized).unionByName(
                _filter_mixed_buckets(stage(rebucketed))
            )

        members = stage(lookup_join(members, bitmaps.drop("length"), "reading"))
        is_small = col("size") <= _SMALL_BUCKET
        pairs = _cross_group_pairs(members.where(is_small), _is_candidate_pair(match))
        edges = _verify_pairs(pairs, texts, match)
        if not members.where(~is_small).isEmpty():
            edges = edges.union(
                stage_to_scratch(
                    _links_in_crowds(members.where(~is_small), texts, match)
                )
            )
    return connected_components(edges.union(groups)).toDF("line", "group")


def _assign_buckets(sequences: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Bucket sequences by their rarest n-grams, dropping buckets with a single member."""
    max_match_length = floor(col("length").cast("long") * 100 / match.min_percent)
    sequences = sequences.where(match.max_edits(max_match_length) > 0)
    sequences = sequences.withColumn(
        "min_shared", match.min_shared(col("length"), match.gram_size)
    )
    members = bucket_by_rarest_ngrams(sequences, match.gram_size)
    shared_buckets = members.groupBy("bucket").count().where("count > 1")
    return stage_to_scratch(
        lookup_join(members, shared_buckets, "bucket").select(_MEMBER_COLUMNS)
    )


def _filter_shared_buckets(postings: DataFrame) -> DataFrame:
    """Keep postings whose `token` occurs in multiple sequences, adding `bucket` and `frequency`.

    The bucket key is a hash of the minimum and maximum sequence id. This merges the many tokens of
    a shared passage, whose lines would otherwise be paired once per token.
    """
    window = Window.partitionBy("token")
    aggs = {
        "frequency": F.count("*"),
        "least": F.min("reading"),
        "greatest": F.max("reading"),
    }
    postings = postings.withColumns(
        {name: agg.over(window) for name, agg in aggs.items()}
    )
    shared = postings.where("least < greatest").withColumn(
        "bucket", xxhash64("least", "greatest")
    )
    return shared.drop("token", "least", "greatest")


def _prefix_filter_buckets(postings: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return each sequence once per `bucket` that may hold the rarest token shared with a match.

    All other shared tokens are at least as frequent, so the sequence must have enough such tokens.
    A sequence with too little overlap with the rest of its parent bucket (`crowd`) is dropped.
    """
    window = Window.partitionBy("reading", "crowd").orderBy(desc("frequency"), "bucket")
    token_counts = postings.groupBy(*_MEMBER_COLUMNS, "crowd", "frequency").count()
    ranked = token_counts.withColumn("shared", F.sum("count").over(window))
    prefix = ranked.where(col("shared") >= match.min_shared(col("length"), 1))
    return prefix.select(_MEMBER_COLUMNS).distinct()


def _split_by_words(
    members: DataFrame, texts: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Split buckets into smaller ones such that every matching pair still shares a bucket.

    A large bucket is caused by its most frequent tokens, so lines are rebucketed by their rarest.
    """
    with_codes = lookup_join(members, texts.select("reading", "codes"), "reading")
    token_hashes = _explode_token_marks(
        with_codes.select("reading", "length", col("bucket").alias("crowd"), "codes")
    )
    postings = token_hashes.withColumn("token", xxhash64("crowd", "mark")).drop("mark")
    rebucketed = _prefix_filter_buckets(_filter_shared_buckets(postings), match)
    # Rehash so the new bucket keys do not collide with those of unsplit buckets.
    return rebucketed.withColumn("bucket", xxhash64("bucket"))


def _gap_buckets(texts: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Bucket short lines by their text with one span masked, so all members match their anchor.

    These buckets add no new matches, but cluster lines like "page 1" to "page 999" in linear time.
    """
    gap_length = greatest(match.max_edits(col("length")), lit(1))
    starts = explode(sequence(lit(1), "length", gap_length))
    bucket = xxhash64(overlay("wording", lit("_"), col("start"), gap_length))
    gaps = texts.where(_is_char_level()).withColumn("start", starts)
    return gaps.withColumn("bucket", bucket).select(_MEMBER_COLUMNS)


def _codes_to_string() -> Column:
    """Convert `codes` to a string with one character per token."""
    hex_codes = transform("codes", lambda code: lpad(F.hex(code), 8, "0"))
    return decode(unhex(array_join(hex_codes, "")), "UTF-32").alias("wording")


def _explode_token_marks(sequences: DataFrame) -> DataFrame:
    """Explode `codes` to one row per token, with `mark` hashing its code and occurrence index.

    A token's first repeats get distinct hashes, since a repeat without one is assumed to match.
    """
    tokens = sequences.withColumn("codes", sort_array("codes"))
    # Sequences are never empty, and a non-outer explode would sort the codes again to check that.
    tokens = tokens.select("*", posexplode_outer("codes").alias("place", "code"))
    occurrence = lit(_MARKED_REPEATS)
    for lag in range(_MARKED_REPEATS, 0, -1):
        is_repeat = get("codes", col("place") - lag) == col("code")
        occurrence = when(is_repeat, occurrence).otherwise(lag - 1)
    return tokens.withColumn("mark", F.hash("code", occurrence)).drop(
        "codes", "place", "code"
    )


def _build_bitmaps(texts: DataFrame) -> DataFrame:
    """Build a bitmap per sequence, hashing each token to one bit; `bits_set` is its popcount."""
    tokens = _explode_token_marks(texts.select("reading", "length", "codes"))
    bit = call_function("shiftleft", lit(1).cast("long"), col("mark").bitwiseAND(63))
    col_index = pmod(shiftright("mark", 6), len(_BITMAP_COLUMNS))
    masks = {
        name: when(col_index == i, bit).otherwise(0)
        for i, name in enumerate(_BITMAP_COLUMNS)
    }
    bitmaps = tokens.groupBy("reading", "length")
    bitmaps = bitmaps.agg(*(bit_or(mask).alias(name) for name, mask in masks.items()))
    return bitmaps.withColumn("bits_set", reduce(add, map(bit_count, _BITMAP_COLUMNS)))


def _anchor_pairs(members: DataFrame) -> DataFrame:
    """Pair each sequence in a large bucket with two anchors: the lowest-id and shortest members.

    Any line works as an anchor for a set of edited copies. Lines that add their own words around a
    shared passage are closest to the shortest line.
    """
    anchors = array(F.min("reading"), F.min(struct("length", "reading"))["reading"])
    buckets = members.groupBy("bucket").agg(
        anchors.alias("anchors"), F.count("*").alias("size")
    )
    with_anchors = lookup_join(
        members, buckets.where(col("size") >= _LARGE_BUCKET_SIZE), "bucket"
    )
    return with_anchors.select("reading", explode("anchors")).distinct()


def _with_group(sequences: DataFrame, groups: DataFrame) -> DataFrame:
    grouped = lookup_join(
        sequences.withColumn("line", _line_id("reading")), groups, "line", "left"
    )
    return grouped.withColumn("group", coalesce("group", "line")).drop("line")


def _alias_for_side(side: str, *extra_cols: str) -> list[Column]:
    return [
        col(name).alias(f"{side}_{name}") for name in (*_SKETCH_COLUMNS, *extra_cols)
    ]


def _pair_columns(name: str) -> tuple[Column, Column]:
    return col(f"one_{name}"), col(f"other_{name}")


def _filter_mixed_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that contain more than one group.

    Adds the bucket's `size`, its `largest` group and the member count outside it (`strays`).
    """
    aggs = max_by("group", "count").alias("largest"), F.sum("count").alias("size")
    buckets = members.groupBy("bucket", "group").count().groupBy("bucket")
    buckets = buckets.agg(*aggs, (F.sum("count") - F.max("count")).alias("strays"))
    return lookup_join(members, buckets.where("strays > 0"), "bucket")


def _cross_group_pairs(
    members: DataFrame, condition: Column, *extra_cols: str
) -> DataFrame:
    """Return cross-group pairs (`one`, `other`) that satisfy `condition`, once per shared bucket.

    Every such pair has a member outside the bucket's largest group, so one side of the salted
    self-join is limited to those members.
    """
    left_cols, right_cols = (
        _alias_for_side(side, "group", *extra_cols) for side in ("one", "other")
    )
    n_salts = ceil(col("size") / _MEMBERS_PER_SALT)
    is_minority = col("group") != col("largest")
    all_salts = explode(sequence(lit(0), n_salts - 1))
    minority = members.where(is_minority).select(
        "bucket", all_salts.alias("salt"), *right_cols
    )
    all_members = members.select(
        "bucket",
        pmod(F.hash("reading"), n_salts).alias("salt"),
        *left_cols,
        is_minority.alias("stray"),
    )
    is_canonical_pair = ~col("stray") | (col("one_group") < col("other_group"))
    minority = minority.withColumnsRenamed(
        {"bucket": "other_bucket", "salt": "other_salt"}
    )
    keys_match = (col("bucket") == col("other_bucket")) & (
        col("salt") == col("other_salt")
    )
    return all_members.join(minority, keys_match & is_canonical_pair & condition)


def _max_edits(match: LineMatchConfig) -> Column:
    return match.max_edits(greatest(*_pair_columns("length")))


def _is_candidate_pair(match: LineMatchConfig) -> Column:
    """Check whether sequences `one` and `other` could match, given their lengths and bitmaps."""
    same_level = _is_char_level("one_reading") == _is_char_level("other_reading")
    within_limit = greatest(_bitmap_edit_lower_bound(), lit(1)) <= _max_edits(match)
    return within_limit & (col("one_reading") != col("other_reading")) & same_level


def _bitmap_edit_lower_bound() -> Column:
    """Return a lower bound on edit distance: the longer length minus the maximum token overlap.

    A bit set in only one of the bitmaps implies at least one unmatched token in that line.
    """
    common_bits = reduce(
        add,
        (
            bit_count(left.bitwiseAND(right))
            for left, right in map(_pair_columns, _BITMAP_COLUMNS)
        ),
    )
    collisions = (
        length - bits
        for length, bits in zip(_pair_columns("length"), _pair_columns("bits_set"))
    )
    return greatest(*_pair_columns("length")) - least(*collisions) - common_bits


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Verify candidate pairs by edit distance, returning matching line ids `left` and `right`.

    The pairs are materialised, so each bucket member should appear in only a few of them.
    """
    pairs = pairs.select(
        least(*_pair_columns("reading")).alias("left"),
        greatest(*_pair_columns("reading")).alias("right"),
        _max_edits(match).alias("max_edits"),
    )
    text_lookup = texts.select("reading", "wording")
    sides = ("left", "right")
    with staging(pairs.sparkSession) as stage:
        pairs = stage(pairs.distinct())
        for side in sides:
            pairs = lookup_join(pairs, text_lookup.toDF(side, f"{side}_text"), side)
        is_match = _within_edit_distance(
            col("left_text"), col("right_text"), col("max_edits")
        )
        return stage_to_scratch(
            pairs.where(is_match).select([_line_id(side).alias(side) for side in sides])
        )


def _links_in_crowds(
    members: DataFrame, texts: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Find edges between groups in large buckets, which have too many pairs to store or shuffle.

    Texts are attached before the self-join. A pair that shares several buckets is compared only in
    the one with the smallest key.
    """
    lookup = members.groupBy("reading").agg(collect_list("bucket").alias("buckets"))
    lookup = texts.select("reading", "wording").join(lookup, "reading")
    members = stage_to_scratch(lookup_join(members, lookup, "reading"))
    is_min_bucket = col("bucket") <= array_min(
        array_intersect(*_pair_columns("buckets"))
    )
    within_limit = _within_edit_distance(*_pair_columns("wording"), _max_edits(match))
    is_match = when(_is_candidate_pair(match), when(is_min_bucket, within_limit))
    edges = _cross_group_pairs(members, is_match, "wording", "buckets")
    return edges.select(*_pair_columns("group")).distinct()


def _within_edit_distance(left: Column, right: Column, limit: Column) -> Column:
    """Check whether the edit distance between `left` and `right` is at most `limit`.

    Edit distance takes quadratic time, so the common prefix and suffix are stripped, which does not
    change the result. For strings that are still long, a lower bound and an upper bound (the sum of
    per-chunk distances) are tried first.
    """

    def is_within_limit(trimmed: Column) -> Column:
        texts = trimmed[0], trimmed[1]

        def add_chunk_distance(acc: Column, start: Column) -> Column:
            chunks = (substring(text, start, _WORDS_PER_PART) for text in texts)
            return acc + levenshtein(*chunks)

        max_length = greatest(*map(F.length, texts))
        starts = sequence(lit(1), max_length, lit(_WORDS_PER_PART))
        upper_bound_ok = (max_length > _WORDS_PER_PART) & (
            aggregate(starts, lit(0), add_chunk_distance) <= limit
        )
        lower_bound_ok = (max_length <= _SHORT_LINE_WORDS) | (
            _multiset_edit_lower_bound(*texts) <= limit
        )
        return lower_bound_ok & (
            upper_bound_ok | (call_function("levenshtein", *texts, limit) >= 0)
        )

    return _evaluate_once(
        _evaluate_once(
            _evaluate_once(array(left, right), _strip_common_prefix_and_reverse),
            _strip_common_prefix_and_reverse,
        ),
        is_within_limit,
    )


def _multiset_edit_lower_bound(left: Column, right: Column) -> Column:
    """Count the tokens of `left` missing from `right`, plus any excess length of `right`.

    Unlike the bitmap bound, this counts every repeat, so it separates highly repetitive lines.
    """
    n_missing = F.length(call_function("translate", left, right, lit("")))
    return n_missing + greatest(F.length(right) - F.length(left), lit(0))


def _strip_common_prefix_and_reverse(texts: Column) -> Column:
    """Strip the common prefix of two strings, found by binary search, and reverse the rest."""

    def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
        size = prefix_length + call_function("shiftleft", lit(1), exponent)
        return when(F.left(texts[0], size) == F.left(texts[1], size), size).otherwise(
            prefix_length
        )

    def strip_and_reverse(prefix_length: Column) -> Column:
        return transform(texts, lambda text: reverse(substr(text, prefix_length + 1)))

    exponents = sequence(log2(F.length(texts[0]) + 1).cast("int"), lit(0))
    return aggregate(exponents, lit(0), extend_prefix, strip_and_reverse)
