"""Helpers for building small test snapshots and tables. All ids, places and comments are synthetic."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from feiralake.entities import (
    AMOUNT,
    CUSTOMERS,
    DATE,
    ENTITIES,
    ITEMS,
    LOADED_AT,
    FLOAT,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    TIMESTAMP,
    Bronze,
    Entity,
)

Rows = Sequence[dict]

FIRST_LOAD = datetime(2024, 1, 1, 3)

_LANDING_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "record_no": pa.int64(),
        "entity": pa.string(),
        "arrived_at": pa.timestamp("us"),
        "record_text": pa.string(),
    }
)


def load_day(day_offset: float) -> datetime:
    """Return the load timestamp `day_offset` days after `FIRST_LOAD`."""
    return FIRST_LOAD + timedelta(days=day_offset)


def make_rows(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts keyed by the space-separated `columns`; 'loaded' is an alias for `LOADED_AT`."""
    names = [LOADED_AT if name == "loaded" else name for name in columns.split()]
    return [dict(zip(names, row, strict=True)) for row in rows]


SMALL_SHOP = {
    ORDERS: make_rows(
        "order_id customer_id order_status",
        ("o1", "c1", "delivered"),
        ("o1", "c1", "delivered"),
        ("o2", "c2", "shipped"),
        ("o3", "c1", "canceled"),
        ("o4", "c2", "delivered"),
        ("o5", "c2", "delivered"),
        ("o6", None, "delivered"),
        (None, "c1", "delivered"),
    ),
    ITEMS: make_rows(
        "order_id order_item_id product_id seller_id price freight_value",
        ("o1", 1, "p1", "s1", "100.00", "10.00"),
        ("o1", 2, "p2", "s2", "50.00", "5.00"),
        ("o2", 1, "p1", "s1", "20.00", "2.25"),
        *[(order, 1, "p1", "s1", "9.00", "1.00") for order in ("o3", "o4", "o5", "o6")],
    ),
    REVIEWS: make_rows(
        "order_id review_score",
        ("o1", 5),
        ("o1", 4),
        ("o2", 3),
        ("o3", 1),
        ("o5", 2),
        ("o6", 5),
    ),
    PAYMENTS: make_rows(
        "order_id payment_type payment_installments payment_value",
        ("o1", "credit_card", 3, "150.00"),
        ("o1", "voucher", 1, "15.00"),
        ("o2", "boleto", 1, "22.25"),
        ("o3", "boleto", 1, "10.00"),
        ("o4", "boleto", 1, "10.00"),
    ),
    CUSTOMERS: make_rows("customer_id customer_state", ("c1", "SP"), ("c2", "RJ")),
    PRODUCTS: make_rows(
        "product_id product_category_name", ("p1", "toys"), ("p2", None)
    ),
    SELLERS: make_rows("seller_id", ("s1",), ("s2",)),
}


def write_input_folder(folder: Path, tables: Mapping[Entity, Rows]) -> str:
    """Write the input for a pipeline run: one subfolder per entity, each holding a CSV file with a header."""
    for name, entity in ENTITIES.items():
        (folder / name).mkdir(parents=True)
        with open(
            folder / name / f"{name}.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.DictWriter(file, entity.columns)
            writer.writeheader()
            writer.writerows(tables.get(entity, []))
    return str(folder)


def make_bronze_table(spark: SparkSession, entity: Entity, rows: Rows) -> DataFrame:
    """Build a bronze DataFrame. Missing columns default to null and the load timestamp to `FIRST_LOAD`."""
    return spark.createDataFrame(_make_arrow_table(entity, rows), entity.bronze_schema)


def make_bronze_tables(spark: SparkSession, tables: Mapping[Entity, Rows]) -> Bronze:
    return Bronze(
        lambda entity: make_bronze_table(spark, entity, tables.get(entity, []))
    )


def make_landing_records(
    file_name: str, entity: str, arrived_at: datetime, records: Sequence[str]
) -> list:
    return [
        dict(
            zip(_LANDING_SCHEMA.names, (file_name, record_no, entity, arrived_at, text))
        )
        for record_no, text in enumerate(records)
    ]


def write_snapshot(
    folder: Path, tables: Mapping[Entity, Rows], landing: Rows = ()
) -> str:
    for name, entity in ENTITIES.items():
        pq.write_table(
            _make_arrow_table(entity, tables.get(entity, [])),
            folder / f"raw_{name}.parquet",
        )
    records = pa.Table.from_pylist(list(landing), _LANDING_SCHEMA)
    pq.write_table(records, folder / "landing_records.parquet")
    return str(folder)


def _make_arrow_table(entity: Entity, rows: Rows) -> pa.Table:
    def prepare_row(row: dict) -> dict:
        amounts = {
            name: Decimal(value)
            for name, value in row.items()
            if value is not None and entity.fields.get(name) == AMOUNT
        }
        return {LOADED_AT: FIRST_LOAD} | row | amounts

    return pa.Table.from_pylist(
        list(map(prepare_row, rows)), to_arrow_schema(entity.bronze_schema)
    )


def _make_skewed_ids(prefix: str, count: int) -> list[str]:
    """Return ids where the first is a hot key and some differ only in case or whitespace."""
    base_ids = [f"{prefix}{i}" for i in range(count)]
    return [
        *base_ids,
        *[base_ids[0]] * (count // 8),
        f"{prefix.upper()}1",
        f"{prefix}1 ",
        "",
    ]


_STATES = ["SP", "SP", "RJ", "sp", " SP", "ÉS", ""]
_CITIES = [
    "lua",
    "Lua ",
    ' sítio "sol", sul ',
    "a\\b",
    "linha\num",
    "\tx\r\n y",
    "😀",
    "～",
    "",
]
_ZIP_PREFIXES = ["01234", "1234", " 7 ", "123456", "12a45", "١٢٣", ""]
_COMMENTS = [
    "Ótimo, chegou!",
    'muito "ruim"\nnão',
    "RUIM ruim 2x",
    "😀 123",
    "ótimo\\",
    "",
    "\n",
]

_EDGE_CASE_VALUES = {
    "order_id": _make_skewed_ids("o", 120),
    "customer_id": _make_skewed_ids("c", 50),
    "customer_unique_id": [*_make_skewed_ids("u", 70), "c2"],
    "product_id": _make_skewed_ids("p", 14),
    "seller_id": _make_skewed_ids("s", 4),
    "review_id": _make_skewed_ids("r", 100),
    "order_status": [
        *["delivered"] * 8,
        "shipped",
        "shipped",
        "canceled",
        "Delivered",
        "",
    ],
    "order_item_id": [1, 1, 2, 2, 3, 4, 5, 6, 0, -1],
    "payment_sequential": [1, 1, 2, 3],
    "payment_type": ["boleto", "voucher", "Voucher", "", "é"],
    "payment_installments": [1, 2, 0, -1, 2**31 - 1],
    "product_category_name": ["toys", "Toys", "garden", 'a,"b"', "books", ""],
    "review_score": [1, 2, 3, 4, 5, 5, 0, -1, 99],
    "review_comment_title": _COMMENTS,
    "review_comment_message": _COMMENTS,
    "review_answer_timestamp": ["2024-01-01 10:00:00", "soon"],
    "customer_state": _STATES,
    "seller_state": _STATES,
    "customer_city": _CITIES,
    "seller_city": _CITIES,
    "customer_zip_code_prefix": _ZIP_PREFIXES,
    "seller_zip_code_prefix": _ZIP_PREFIXES,
}
_AMOUNTS = [
    "10.00",
    "10.00",
    "10.01",
    "9.99",
    "12.50",
    "0.00",
    "0.01",
    "-10.00",
    "99999999.99",
]
# Timestamps on the boundaries of the jobs' cutoff dates, and in hours skipped or repeated by DST transitions.
_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 9, 1),
    datetime(2024, 10, 31, 23, 59, 59, 999999),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 1),
]
_ROW_COUNTS = {"customers": 90, "products": 22, "sellers": 9, "orders_items": 400}


def write_edge_case_snapshot(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    tables, landing = {}, []
    for name, entity in ENTITIES.items():
        count = _ROW_COUNTS.get(name, 200)
        rows = [_make_edge_case_row(rng, entity) for _ in range(count)]
        reloaded_rows = [
            row | {LOADED_AT: _random_timestamp(rng)} for row in rows[: count // 10]
        ]
        tables[entity] = rows + rows[: count // 10] + reloaded_rows
        landing += _make_malformed_files(rng, entity, count // 2)
    landing += make_landing_records(
        "other.csv", "refunds", datetime(2025, 1, 1), ["a,b", "1,2"]
    )
    rng.shuffle(landing)
    return write_snapshot(folder, tables, landing)


def _random_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(
        days=rng.choice([0, 0, 1, 3, 14, 15, 30]), hours=rng.choice([0, 0, 5])
    )
    return rng.choice(_TIMESTAMPS) + offset


def _make_edge_case_row(rng: random.Random, entity: Entity) -> dict:
    def random_value(name: str) -> object:
        data_type = entity.fields[name]
        if data_type in (TIMESTAMP, DATE):
            return (
                _random_timestamp(rng)
                if data_type == TIMESTAMP
                else _random_timestamp(rng).date()
            )
        if data_type == AMOUNT:
            return rng.choice(_AMOUNTS)
        if data_type == FLOAT:
            return rng.choice([0.0, 1.5, 250.0, -3.0, float("nan"), float("inf")])
        return rng.choice(_EDGE_CASE_VALUES.get(name, [0, 1, 40]))

    row = {
        name: None if rng.random() < 0.06 else random_value(name)
        for name in entity.fields
    }
    return row | {LOADED_AT: _random_timestamp(rng)}


def _make_malformed_files(rng: random.Random, entity: Entity, count: int) -> list[dict]:
    """Build landing records for malformed CSV files, including duplicate, reordered and empty files."""
    malformed_values = [
        "n/d",
        "R$ 1.90",
        "2.5",
        "003",
        "+7",
        "19.905",
        "99999999999",
        "31/01/2025",
    ]
    malformed_values += [
        "2025-02-30",
        "0000-00-00",
        "2025-01-31",
        "2025-03-09T02:30:00",
    ]

    def make_record() -> str:
        row = _make_edge_case_row(rng, entity)
        fields = [_to_csv_field(row[name]) for name in entity.fields]
        if rng.random() < 0.2:
            fields[rng.randrange(len(fields))] = rng.choice(malformed_values)
        fields = rng.choice(
            [*[fields] * 12, fields[:-1], [*fields, ""], [*fields, "x,y"], []]
        )
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="\n").writerow(fields)
        line = buffer.getvalue()[:-1].replace("\r", "")
        return line if entity.multiline else line.replace("\n", " ")

    name = entity.name
    header = ",".join(entity.columns)
    early, late = ([make_record() for _ in range(count)] for _ in range(2))
    january = datetime(2025, 1, 16)
    cutoff = datetime(2025, 2, 20)
    march = datetime(2025, 3, 2)
    return [
        *make_landing_records(f"{name}.csv", name, january, [header, *early]),
        *make_landing_records(
            f"_{name} 50%+é=:.csv", name, cutoff, [header.upper(), *late, header]
        ),
        *make_landing_records(f"{name}/head.csv", name, january, ["", *early[:3]]),
        *make_landing_records(
            f"{name}_again.csv.gz", name, march, [header, "", *early[:3]]
        ),
        *make_landing_records(
            f"{name}_reversed.csv", name, march, [header, *early[2::-1]]
        )[1:],
        *make_landing_records(f"{name}_empty.csv", name, march, [header]),
    ]


def _to_csv_field(value: object) -> str:
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    return "" if value is None else str(value)
