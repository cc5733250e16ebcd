"""Tests for CSV ingestion and export. All malformed records are synthetic."""

import csv
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit

from feiralake.entities import (
    AMOUNT,
    DATE,
    INTEGER,
    LOADED_AT,
    FLOAT,
    REVIEWS,
    SELLERS,
    TIMESTAMP,
)
from feiralake.functions.parsing import field_count, parse_field
from feiralake.sources.csv_files import export_csv, read_entity_files, read_export
from feiralake.sources.landing import LANDING_SCHEMA, read_deliveries, restore_files
from tests.comparing import assert_rows_equal
from tests.snapshots import load_day, make_landing_records

PARSED_VALUES = {
    INTEGER: {"003": 3, "+7": 7, "-1": -1, "2.5": None, "x": None, "2147483648": None},
    AMOUNT: {
        "19.905": Decimal("19.91"),
        "-19.905": Decimal("-19.91"),
        "7": Decimal("7.00"),
        "R$ 19.90": None,
        "99999999.995": None,
    },
    FLOAT: {"010.5": 10.5, "1.5 kg": None, "5f": None, "NaN": None},
    DATE: {
        "2025-01-18 23:00:00": date(2025, 1, 18),
        "2025-01-18T01:00:00": date(2025, 1, 18),
        "2025": None,
        "18/01/2025": None,
    },
    TIMESTAMP: {
        "2025-01-18": datetime(2025, 1, 18),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-02-30 10:00:00": None,
        "2025-01-18 24:00:00": None,
        "0000-00-00": None,
    },
}


def make_edge_case_texts(alphabet: str) -> list[str]:
    rng = random.Random(1)
    short_texts = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(1500)
    }
    return [*sorted(short_texts), 'a "long", comment ' * 5000]


@pytest.mark.parametrize("kind", PARSED_VALUES, ids=lambda kind: kind.typeName())
def test_parse_field_returns_typed_value_or_null(spark, kind):
    texts = spark.range(1).select(explode(lit(list(PARSED_VALUES[kind]))).alias("text"))
    parsed = texts.select("text", parse_field(col("text"), kind))
    assert_rows_equal(parsed, PARSED_VALUES[kind].items())


def test_fields_are_mapped_by_position_regardless_of_header(spark, tmp_path):
    lines = ["A,B", "s1,007, Lua ,SP,extra", "", 's2,""', "#s3,,a\\,", ",,,", "A,B"]
    (tmp_path / "a b+c.csv").write_text("\n".join(lines) + "\n")
    df = read_entity_files(spark, SELLERS, str(tmp_path))
    assert_rows_equal(
        df.drop("source_file"),
        [
            ("s1", "007", " Lua ", "SP"),
            ("s2", None, None, None),
            ("#s3", None, "a\\", None),
            (None, None, None, None),
            ("A", "B", None, None),
        ],
    )
    assert_rows_equal(df.select("source_file").distinct(), [("a b+c.csv",)])


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_review_comments_are_read_unchanged(spark, tmp_path, quoting):
    texts = make_edge_case_texts('a ,"\\\n#é😀')
    with open(tmp_path / "reviews.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=quoting, lineterminator="\n")
        writer.writerows(
            [REVIEWS.columns, *[[text, "o", 5, "", text, "", text] for text in texts]]
        )
    df = read_entity_files(spark, REVIEWS, str(tmp_path)).drop("source_file")
    assert_rows_equal(df, [(text, "o", 5, None, text, None, text) for text in texts])


def test_field_count_ignores_quoted_commas(spark):
    counts = {"a": 1, "a,": 2, '"a,b",c': 2, '"a"",""b",""': 2, 'a"b,c"d': 2}
    counts['"' + '"",\n' * 50_000 + '",x'] = 2
    records = spark.range(1).select(explode(lit(list(counts))).alias("record"))
    assert_rows_equal(
        records.select("record", field_count(col("record"))), counts.items()
    )


def test_large_archived_file_is_restored_in_chunks(spark, tmp_path):
    texts = [f"s{i},1,x,y" for i in range(25)]
    records = spark.createDataFrame(
        make_landing_records("50% + more.csv", "sellers", load_day(0), ["", *texts]),
        LANDING_SCHEMA,
    )
    df = read_entity_files(
        spark, SELLERS, restore_files(records, SELLERS, str(tmp_path), 10)
    )
    assert len(df.inputFiles()) == 3
    assert_rows_equal(df, [(*text.split(","), "50% + more.csv") for text in texts])


def test_read_deliveries_preserves_file_boundaries_and_arrival_times(spark):
    arrived_at = datetime(2025, 3, 9, 2, 30, 0, 123457)
    files = [
        make_landing_records(name, "sellers", arrived_at, ["id", name])
        for name in ("a_1", "b_2")
    ]
    df = read_deliveries(
        spark.createDataFrame(files[0] + files[1], LANDING_SCHEMA), SELLERS
    )
    assert len(df.inputFiles()) == 2
    assert_rows_equal(
        df.select("seller_id", LOADED_AT), [("a_1", arrived_at), ("b_2", arrived_at)]
    )


def test_exported_values_round_trip(spark, tmp_path):
    rows = [(text, text) for text in make_edge_case_texts('a ,"\\\n\r\t#é😀')] + [
        (None, "x"),
        (None, None),
    ]
    df = spark.createDataFrame(rows, "first string, last string")
    export_csv(df, str(tmp_path), single_file=False)
    assert len(list(tmp_path.glob("*.csv"))) > 1
    assert_rows_equal(read_export(spark, str(tmp_path), df.schema), rows)


def test_export_overwrites_previous_output_with_single_csv_file(spark, tmp_path):
    rows = [(None, Decimal("1.50")), ('a "b"', None)]
    df = spark.createDataFrame(rows, "category string, revenue decimal(21,2)")
    export_csv(df, str(tmp_path))
    export_csv(df, str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text() == 'category,revenue\n,1.50\n"a ""b""",\n'
