"""Independent DuckDB reference implementations of the silver queries, run on snapshot tables."""

from collections.abc import Callable

from feiralake.bronze.sql import LOAD_TIME, LOADED_PAYMENTS, delivered_rows
from feiralake.entities import (
    CUSTOMERS,
    ENTITIES,
    ITEMS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    Entity,
)

IS_HISTORY = "ingestion_timestamp < DATE '2024-12-01'"
PURCHASE_MONTH = "strftime(order_purchase_timestamp, '%Y-%m')"


def latest_records_sql(entity: Entity, source: str | None = None) -> str:
    """Return SQL that selects the latest record for each non-null key."""
    tiebreakers = ", ".join(f"{column} DESC NULLS LAST" for column in entity.columns)
    return f"""
    SELECT * FROM {source or f"raw_{entity.name}"}
    WHERE {" AND ".join(f"{column} IS NOT NULL" for column in entity.key)}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {", ".join(entity.key)} ORDER BY ingestion_timestamp DESC, {tiebreakers})
    """


def replace_bronze_tables(query: str, build_select: Callable[[Entity], str]) -> str:
    """Rewrite `query`, replacing each bronze table with the SELECT from `build_select`."""
    ctes = ", ".join(
        f"other_{name} AS ({build_select(entity)})" for name, entity in ENTITIES.items()
    )
    return f"WITH {ctes} SELECT * FROM ({query.replace('raw_', 'other_')})"


def restrict_to_history(query: str) -> str:
    return replace_bronze_tables(
        query, lambda entity: f"FROM raw_{entity.name} WHERE {IS_HISTORY}"
    )


ORDERS_WITH_VALID_KEYS = """
SELECT * FROM raw_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
"""

CURRENT_ORDERS = latest_records_sql(ORDERS, f"({ORDERS_WITH_VALID_KEYS})")

SOLD_ORDERS = f"""
SELECT * EXCLUDE (ingestion_timestamp) FROM ({CURRENT_ORDERS})
WHERE order_status IN ('delivered', 'shipped')
"""

CONSOLIDATED_ROWS = f"""
SELECT o.*,
    i.* EXCLUDE (order_id, ingestion_timestamp),
    c.* EXCLUDE (customer_id, ingestion_timestamp),
    p.* EXCLUDE (product_id, ingestion_timestamp),
    s.* EXCLUDE (seller_id, ingestion_timestamp),
    r.* EXCLUDE (review_id, order_id, ingestion_timestamp)
FROM ({SOLD_ORDERS}) o
JOIN raw_orders_items i ON i.order_id = o.order_id
JOIN raw_customers c ON c.customer_id = o.customer_id
JOIN raw_products p ON p.product_id = i.product_id
JOIN raw_sellers s ON s.seller_id = i.seller_id
JOIN raw_reviews r ON r.order_id = o.order_id
"""

ORDERS_CONSOLIDATED = (
    f"SELECT *, {LOAD_TIME} AS ingestion_timestamp FROM ({CONSOLIDATED_ROWS})"
)

PAYMENT_TOTALS = """
SELECT order_id, sum(payment_value)::DECIMAL(20, 2) AS total_pago,
    sum(payment_installments)::BIGINT AS quantidade_parcelas,
    list_sort(list_distinct(list(payment_type))) AS formas_pagamento_utilizadas
FROM raw_payments GROUP BY order_id
"""

PAYMENTS_SUMMARY = (
    f"SELECT *, {LOAD_TIME} AS ingestion_timestamp FROM ({PAYMENT_TOTALS})"
)

MERGED_PAYMENT_TOTALS = PAYMENT_TOTALS.replace(
    "raw_payments", f"(FROM raw_payments UNION ALL {LOADED_PAYMENTS})"
)

UPSERTED_ORDERS = CURRENT_ORDERS.replace(
    "raw_orders", f"(FROM raw_orders UNION ALL {delivered_rows(ORDERS, 'arrived_at')})"
)

ORDER_LINES = f"""
SELECT order_id, order_item_id, order_purchase_timestamp, order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date, customer_unique_id,
    customer_state, product_id, product_category_name, seller_id, seller_state,
    shipping_limit_date, price, freight_value, price + freight_value AS line_revenue
FROM ({SOLD_ORDERS})
JOIN ({latest_records_sql(ITEMS)}) USING (order_id)
LEFT JOIN ({latest_records_sql(CUSTOMERS)}) USING (customer_id)
LEFT JOIN ({latest_records_sql(PRODUCTS)}) USING (product_id)
LEFT JOIN ({latest_records_sql(SELLERS)}) USING (seller_id)
"""

ORDER_SCORES = """
SELECT order_id, review_score FROM raw_reviews WHERE review_score BETWEEN 1 AND 5
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY review_creation_date DESC NULLS LAST, ingestion_timestamp DESC, review_score DESC)
"""

ORDER_FACTS = f"""
SELECT order_id, customer_unique_id, customer_state, order_purchase_timestamp,
    count(*) AS item_count, sum(line_revenue)::DECIMAL(21, 2) AS revenue, review_score,
    (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days,
    (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS delay_days
FROM ({ORDER_LINES}) LEFT JOIN ({ORDER_SCORES}) USING (order_id)
GROUP BY ALL
"""

STANDARDIZED_CUSTOMERS = rf"""
WITH tidy AS (
    SELECT customer_id, customer_unique_id,
        nullif(trim(regexp_replace(COLUMNS('zip|city|state'), '[ \t\r\n]+', ' ', 'g'), ' '), '')
    FROM ({latest_records_sql(CUSTOMERS)})
)
SELECT customer_id, customer_unique_id,
    if(regexp_full_match(zip, '[0-9]{{1,5}}'), lpad(zip, 5, '0'), NULL) AS customer_zip_code_prefix,
    lower(city) AS customer_city, upper(state) AS customer_state
FROM tidy AS accounts(customer_id, customer_unique_id, zip, city, state)
"""

REFRESHED_CONSOLIDATED = f"""
WITH touched AS (
    SELECT order_id FROM raw_orders WHERE NOT {IS_HISTORY}
    UNION SELECT order_id FROM raw_orders_items WHERE NOT {IS_HISTORY}
    UNION SELECT order_id FROM raw_reviews WHERE NOT {IS_HISTORY}
    UNION SELECT order_id FROM ({CURRENT_ORDERS})
        WHERE customer_id IN (SELECT customer_id FROM raw_customers WHERE NOT {IS_HISTORY})
    UNION SELECT order_id FROM raw_orders_items
        WHERE product_id IN (SELECT product_id FROM raw_products WHERE NOT {IS_HISTORY})
            OR seller_id IN (SELECT seller_id FROM raw_sellers WHERE NOT {IS_HISTORY})
)
SELECT *, coalesce(order_id IN (FROM touched), false) AS refreshed FROM ({CONSOLIDATED_ROWS})
"""

_IS_BACKFILLED = f"coalesce({PURCHASE_MONTH} IN ('2024-10', '2024-11'), false)"

BACKFILLED_MONTHS = f"""
SELECT {PURCHASE_MONTH} AS purchase_month, count(*) AS row_count,
    count(DISTINCT order_id) AS order_count, sum(price + freight_value)::DECIMAL(21, 2) AS revenue
FROM (
    FROM ({restrict_to_history(CONSOLIDATED_ROWS)}) WHERE NOT {_IS_BACKFILLED}
    UNION ALL FROM ({CONSOLIDATED_ROWS}) WHERE {_IS_BACKFILLED}
)
GROUP BY ALL
"""

ADDRESS_HISTORY = """
WITH seen AS (
    SELECT *, (customer_zip_code_prefix, customer_city, customer_state) AS address
    FROM raw_customers WHERE customer_unique_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_unique_id, ingestion_timestamp
        ORDER BY customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST,
            customer_state DESC NULLS LAST)
), moves AS (
    FROM seen QUALIFY address IS DISTINCT FROM
        lag(address) OVER (PARTITION BY customer_unique_id ORDER BY ingestion_timestamp)
)
SELECT customer_unique_id, (row_number() OVER person)::INT AS version, customer_zip_code_prefix,
    customer_city, customer_state, ingestion_timestamp AS valid_from,
    lead(ingestion_timestamp) OVER person AS valid_to,
    lead(ingestion_timestamp) OVER person IS NULL AS is_current
FROM moves WINDOW person AS (PARTITION BY customer_unique_id ORDER BY ingestion_timestamp)
"""

IDENTITY_CLUSTERS = """
WITH RECURSIVE claims AS (
    SELECT DISTINCT customer_id, customer_unique_id AS person
    FROM raw_customers WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.person, b.person AS other FROM claims a JOIN claims b USING (customer_id)
    WHERE a.person <> b.person
), reached AS (
    SELECT person, min(customer_id) AS account FROM claims WHERE person IS NOT NULL GROUP BY person
    UNION SELECT other, account FROM reached JOIN links USING (person)
), members AS (
    SELECT customer_id, coalesce(min(account), customer_id) AS cluster_id
    FROM claims LEFT JOIN reached USING (person) GROUP BY customer_id
), clusters AS (
    SELECT cluster_id, count(DISTINCT customer_id) AS cluster_accounts,
        count(DISTINCT person) AS cluster_person_ids
    FROM members JOIN claims USING (customer_id) GROUP BY cluster_id
)
SELECT * FROM members JOIN clusters USING (cluster_id)
"""

ADDRESSES_AT_PURCHASE = f"""
WITH accounts AS (
    SELECT *, min(ingestion_timestamp::DATE) OVER (PARTITION BY customer_id) AS first_day
    FROM raw_customers
)
SELECT order_id, o.customer_id, customer_zip_code_prefix, customer_city, customer_state
FROM ({SOLD_ORDERS}) o LEFT JOIN accounts a
    ON a.customer_id = o.customer_id AND order_purchase_timestamp IS NOT NULL
    AND ingestion_timestamp::DATE <= greatest(order_purchase_timestamp::DATE + 1, first_day)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY ingestion_timestamp DESC, customer_unique_id DESC,
        customer_zip_code_prefix DESC, customer_city DESC, customer_state DESC)
"""
