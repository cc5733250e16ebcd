"""URL allowlist and blocklist matching for rule tables of any size, using only Spark built-ins.

Testing every URL against every rule would require a cross join. Instead, each URL is expanded into
the few (host suffix, path prefix) candidates that could equal a rule. These are joined to the rules
on a four-byte SHA-256 prefix, and each match is then verified against the full digest.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    concat,
    concat_ws,
    ifnull,
    inline,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    startswith,
    struct,
    substring,
    translate,
    unhex,
)

from feiralake.operators.joins import null_safe_join
from feiralake.session import apply_defaults

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of (verdict, host, path) tuples."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add the `host` and `path` of each `url`, its best matching `rule`, and the `verdict`.

    `rules` has columns `verdict`, `host` and `path`. A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest rule takes precedence; ties go to the
    longer host, then to a block rule. If none matches, `rule` is null and the verdict is `default`.

    The host is the text after the first `://` up to `/`, `?` or `#`, with A-Z lowercased. A null
    URL or one without `://` has an empty host and path. A null rule path is treated as empty, and
    rules without a host or verdict are ignored. Each row of `pages` yields exactly one output row,
    even with duplicate rules or rows. Existing columns with the output names are overwritten, and
    all others are preserved.
    """
    apply_defaults(pages.sparkSession)
    host, path = (
        regexp_extract(ifnull("url", lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    pages = pages.drop("rule", "verdict").withColumns(
        {"host": _ascii_lower(host), "path": path}
    )
    rules = rules.where((col("host") != "") & col("verdict").isNotNull()).select(
        "verdict",
        _ascii_lower(col("host")).alias("suffix"),
        ifnull("path", lit("")).alias("prefix"),
    )
    candidates = _expand_match_candidates(
        pages.select("host", "path").distinct(), rules
    )
    hashed_rules = _with_digest(rules, prefix_bytes).select(
        "short_digest",
        col("digest").alias("rule_digest"),
        _precedence().alias("decision"),
    )
    prefix_matches = _with_digest(candidates, prefix_bytes).join(
        hashed_rules, "short_digest"
    )
    # Digests are fixed-length, so this tests equality; Spark would add `==` to the join key.
    full_matches = prefix_matches.where(startswith("digest", "rule_digest"))
    decisions = full_matches.groupBy("host", "path").agg(
        F.max("decision").alias("decision")
    )
    decisions = decisions.select("host", "path", "decision.rule", "decision.verdict")
    joined = null_safe_join(pages, decisions, ["host", "path"], "left")
    return joined.withColumn("verdict", ifnull("verdict", lit(default)))


def _expand_match_candidates(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Truncate each URL to every distinct (host label count, path length) found in the rules."""
    rule_lengths = (
        rules.select(size(split("suffix", r"\.")), length("prefix"))
        .distinct()
        .collect()
    )
    label_counts, path_lengths = (
        lit([row[n] for row in rule_lengths]).cast("array<int>") for n in (0, 1)
    )
    return (
        urls.withColumn("host_labels", size(split("host", r"\.")))
        .select(
            "*",
            inline(arrays_zip(label_counts, path_lengths)).alias(
                "labels", "characters"
            ),
        )
        .where("labels <= host_labels AND characters <= length(path)")
        .selectExpr(
            "host",
            "path",
            "substring_index(host, '.', -labels) AS suffix",
            "left(path, characters) AS prefix",
        )
    )


def _with_digest(df: DataFrame, prefix_bytes: int) -> DataFrame:
    # A host cannot contain a question mark, so the delimiter is unambiguous.
    digest = unhex(sha2(concat_ws("?", "suffix", "prefix"), 256))
    hashed = df.withColumn("digest", digest)
    return hashed.withColumn("short_digest", substring("digest", 1, prefix_bytes))


def _precedence() -> Column:
    rule = concat("suffix", "prefix")
    return struct(
        length(rule),
        length("suffix"),
        col("verdict") == BLOCK,
        rule.alias("rule"),
        "verdict",
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())
