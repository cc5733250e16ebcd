"""Tests for URL rule matching against a brute-force reference, using synthetic URLs."""

import random
import re

import pytest

from feiralake.llm import queries, sql
from feiralake.llm.url_rules import apply_url_rules
from tests.comparing import assert_matches_sql, assert_rows_equal, executed_plan

RULES_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.org/es/",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.Example.ORG/es/x#/y",
    "http://notexample.org/es/",
    "http://example.org/ES/",
    "http://example.org:80/es/",
    "x?to=http://É.com/de/\n://org/",
    f"http://{'a.' * 5000}example.org/en/1{'/b' * 50_000}",
]


def reference_url_verdict(url, rules):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (
            len(suffix + prefix),
            len(suffix),
            verdict == "block",
            suffix + prefix,
            verdict,
        )
        for verdict, suffix, prefix in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matching_rules, default=(None, "unlisted"))[-2:]


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_longest_matching_rule_applies_despite_hash_prefix_collisions(
    spark, prefix_bytes
):
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(150)
    ]
    urls = [
        "https://" + "".join(random_host_and_path()) for _ in range(400)
    ] + EDGE_CASE_URLS * 2
    pages = spark.createDataFrame(
        [(url, 1, 2) for url in urls], "url string, rule int, host int"
    )
    rules_df = spark.createDataFrame(
        [*rules * 2, (None, "a", "/"), ("block", None, None)], RULES_SCHEMA
    )
    actual = apply_url_rules(pages, rules_df, "unlisted", prefix_bytes)
    expected = [reference_url_verdict(url, rules) for url in urls]
    assert_rows_equal(actual.select("url", "host", "path", "rule", "verdict"), expected)


def test_handles_empty_rules_or_pages(spark):
    pages = spark.createDataFrame([("http://a.b",)], "url string")
    rules = spark.createDataFrame([("block", "B", None)], RULES_SCHEMA)
    assert_rows_equal(
        apply_url_rules(pages, rules).select("rule", "verdict"), [("b", "block")]
    )
    assert_rows_equal(
        apply_url_rules(pages, rules.limit(0)).select("rule", "verdict"),
        [(None, "allow")],
    )
    assert_rows_equal(apply_url_rules(pages.limit(0), rules), [])


def test_url_verdicts_match_reference_sql(spark, marketplace, tmp_path):
    pages = spark.createDataFrame(
        [(None, url) for url in EDGE_CASE_URLS], "page_id long, url string"
    )
    pages.toPandas().astype({"page_id": "Int64"}).to_parquet(tmp_path / "pages.parquet")
    for folder in (marketplace, str(tmp_path)):
        verdicts = queries.url_verdicts(spark, folder)
        assert_matches_sql(verdicts, sql.URL_VERDICTS, folder)
        assert not re.search("Python|Cartesian|NestedLoop", executed_plan(verdicts))
