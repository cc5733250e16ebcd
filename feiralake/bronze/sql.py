"""Independent DuckDB SQL reference implementations of the bronze queries over snapshot tables."""

from collections.abc import Callable

from feiralake import entities
from feiralake.entities import (
    AMOUNT,
    DATE,
    ENTITIES,
    INTEGER,
    FLOAT,
    TEXT,
    TIMESTAMP,
    Entity,
)

LOAD_TIME = "TIMESTAMP '2025-04-02 03:00:00'"
IS_DATA_RECORD = "record_no <> 0 AND record_text <> ''"

_CASTS = {
    TEXT: "{0}",
    INTEGER: "if(regexp_full_match({0}, '[+-]?[0-9]+'), try_cast({0} AS INTEGER), NULL)",
    AMOUNT: "if(regexp_full_match({0}, '[+-]?[0-9.]+'), try_cast({0} AS DECIMAL(10, 2)), NULL)",
    FLOAT: "if(regexp_full_match({0}, '[+-]?[0-9.]+'), try_cast({0} AS FLOAT), NULL)",
    DATE: "try_strptime(regexp_replace({0}, '[ T].*', ''), '%Y-%m-%d')::DATE",
    TIMESTAMP: "try_strptime({0}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S'])",
}


def union_all_entities(build_query: Callable[[Entity], str]) -> str:
    return " UNION ALL ".join(
        f"({build_query(entity)})" for entity in ENTITIES.values()
    )


_SPLIT_RECORDS = """
SELECT *, list_transform(
    regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
) AS fields
FROM landing_records
"""


def _cast_expressions(entity: Entity) -> dict[str, str]:
    indexed_fields = enumerate(entity.fields.items(), start=1)
    return {
        name: _CASTS[data_type].format(f"fields[{index}]")
        for index, (name, data_type) in indexed_fields
    }


def delivered_rows(
    entity: Entity, last_column: str = f"{LOAD_TIME} AS ingestion_timestamp"
) -> str:
    columns = ", ".join(
        f"{expr} AS {name}" for name, expr in _cast_expressions(entity).items()
    )
    return f"""
    SELECT {columns}, {last_column} FROM ({_SPLIT_RECORDS})
    WHERE entity = '{entity.name}' AND {IS_DATA_RECORD}
    """


LOADED_CUSTOMERS = delivered_rows(entities.CUSTOMERS)
LOADED_ORDERS = delivered_rows(entities.ORDERS)
LOADED_ITEMS = delivered_rows(entities.ITEMS)
LOADED_PAYMENTS = delivered_rows(entities.PAYMENTS)
LOADED_PRODUCTS = delivered_rows(entities.PRODUCTS)
LOADED_REVIEWS = delivered_rows(entities.REVIEWS)
LOADED_SELLERS = delivered_rows(entities.SELLERS)

ITEMS_WITH_FILE = delivered_rows(entities.ITEMS, "file_name AS source_file")
REVIEWS_WITH_FILE = delivered_rows(entities.REVIEWS, "file_name AS source_file")

TWO_LOADS = union_all_entities(lambda entity: f"""
    WITH records AS (
        SELECT count(*) FILTER (arrived_at < DATE '2025-02-20') AS early, count(*) AS total
        FROM landing_records WHERE entity = '{entity.name}' AND {IS_DATA_RECORD}
    )
    SELECT '{entity.name}' AS entity, 1 AS load_no, 'full' AS load_type,
        early AS rows_loaded, early AS rows_in_table
    FROM records
    UNION ALL SELECT '{entity.name}', 2, 'incremental', total, early + total FROM records
    """)


def _rejected_records_sql(entity: Entity) -> str:
    cast_failure_cases = " ".join(
        f"WHEN fields[{index}] IS NOT NULL AND {expr} IS NULL THEN '{name}'"
        for index, (name, expr) in enumerate(_cast_expressions(entity).items(), start=1)
    )
    return f"""
    SELECT file_name, record_no, entity,
        CASE WHEN surplus < 0 THEN 'too_few_fields' WHEN surplus > 0 THEN 'too_many_fields'
            ELSE 'bad_value' END AS reason,
        if(surplus = 0, first_lost, NULL) AS bad_column, record_text
    FROM (
        SELECT *, len(fields) - {len(entity.fields)} AS surplus, CASE {cast_failure_cases} END AS first_lost
        FROM ({_SPLIT_RECORDS}) WHERE entity = '{entity.name}' AND {IS_DATA_RECORD}
    )
    WHERE surplus <> 0 OR first_lost IS NOT NULL
    """


REJECTED_RECORDS = union_all_entities(_rejected_records_sql)

_HEADERS = union_all_entities(
    lambda entity: f"SELECT '{entity.name}', {entity.columns}"
)

FILE_AUDIT = f"""
WITH files AS (
    SELECT file_name, entity, min(arrived_at) AS arrived_at,
        count(*) FILTER ({IS_DATA_RECORD}) AS data_records,
        count(*) FILTER (record_no = 0 AND fields = header) > 0 AS header_ok,
        list(record_text ORDER BY record_no) FILTER ({IS_DATA_RECORD}) AS content
    FROM ({_SPLIT_RECORDS}) LEFT JOIN ({_HEADERS}) AS headers(entity, header) USING (entity)
    GROUP BY file_name, entity
)
SELECT * EXCLUDE (content),
    if(data_records > 0, nullif(first(file_name) OVER copies, file_name), NULL) AS repeat_of
FROM files WINDOW copies AS (PARTITION BY entity, content ORDER BY arrived_at, file_name)
"""

ITEMS_PER_LOAD_MONTH = """
SELECT strftime(ingestion_timestamp, '%Y-%m') AS load_month, count(*) AS row_count,
    sum(price)::DECIMAL(20, 2) AS total_price
FROM raw_orders_items GROUP BY ALL
"""

SAMPLE_SIZES = """
WITH orders AS (FROM raw_orders WHERE md5(order_id) LIKE '0%'),
    orders_items AS (FROM raw_orders_items SEMI JOIN orders USING (order_id)),
    payments AS (FROM raw_payments SEMI JOIN orders USING (order_id)),
    reviews AS (FROM raw_reviews SEMI JOIN orders USING (order_id)),
    customers AS (FROM raw_customers SEMI JOIN orders USING (customer_id)),
    products AS (FROM raw_products SEMI JOIN orders_items USING (product_id)),
    sellers AS (FROM raw_sellers SEMI JOIN orders_items USING (seller_id))
""" + union_all_entities(
    lambda entity: f"""
    SELECT '{entity.name}' AS table_name, count(*) AS row_count,
        count(DISTINCT {entity.columns[0]}) AS key_count
    FROM {entity.name}
    """
)
