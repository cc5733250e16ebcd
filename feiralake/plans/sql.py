"""Independent DuckDB SQL reference queries for pipeline runs and their individual steps."""

from feiralake.bronze.sql import LOAD_TIME, delivered_rows
from feiralake.entities import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    SELLERS,
    Entity,
)
from feiralake.gold.sql import (
    CUSTOMER_SUMMARY,
    EXECUTIVE_REPORT,
    PRODUCT_SUMMARY,
    SELLER_SUMMARY,
)
from feiralake.silver.sql import (
    CONSOLIDATED_ROWS,
    PAYMENT_TOTALS,
    SOLD_ORDERS,
    replace_bronze_tables,
)

FIRST_RUN_REPORT = replace_bronze_tables(EXECUTIVE_REPORT, delivered_rows)

PRODUCT_SUMMARY_AFTER_DELIVERIES = replace_bronze_tables(
    PRODUCT_SUMMARY,
    lambda entity: f"FROM raw_{entity.name} UNION ALL {delivered_rows(entity)}",
)

_CONTROL_TOTALS = f"""
    SELECT 'bronze' AS layer, 'orders_items' AS table_name, count(*) AS row_count,
        sum(price) AS amount FROM raw_orders_items
    UNION ALL SELECT 'bronze', 'payments', count(*), sum(payment_value) FROM raw_payments
    UNION ALL SELECT 'bronze', 'customers', count(*), NULL FROM raw_customers
    UNION ALL SELECT 'bronze', 'orders', count(*), NULL FROM raw_orders
    UNION ALL SELECT 'bronze', 'products', count(*), NULL FROM raw_products
    UNION ALL SELECT 'bronze', 'reviews', count(*), NULL FROM raw_reviews
    UNION ALL SELECT 'bronze', 'sellers', count(*), NULL FROM raw_sellers
    UNION ALL SELECT 'silver', 'orders_consolidated', count(*), sum(price)
        FROM ({CONSOLIDATED_ROWS})
    UNION ALL SELECT 'silver', 'payments_summary', count(*), sum(total_pago) FROM ({PAYMENT_TOTALS})
    UNION ALL SELECT 'gold', 'customer_summary', count(*), sum(total_revenue)
        FROM ({CUSTOMER_SUMMARY})
    UNION ALL SELECT 'gold', 'product_summary', count(*), sum(total_revenue)
        FROM ({PRODUCT_SUMMARY})
    UNION ALL SELECT 'gold', 'seller_summary', count(*), sum(total_revenue) FROM ({SELLER_SUMMARY})
"""

FIRST_RUN_CONTROL_TOTALS = replace_bronze_tables(_CONTROL_TOTALS, delivered_rows)


def _without_delivered_sellers_sql(entity: Entity) -> str:
    history_sql = f"FROM raw_{entity.name}"
    return (
        history_sql
        if entity is SELLERS
        else f"{history_sql} UNION ALL {delivered_rows(entity)}"
    )


PARTIAL_DELIVERY_CONTROL_TOTALS = f"""
SELECT layer, table_name, if(layer = 'bronze', b.row_count - a.row_count, NULL) AS rows_appended,
    b.row_count, b.amount
FROM ({_CONTROL_TOTALS}) a
JOIN ({replace_bronze_tables(_CONTROL_TOTALS, _without_delivered_sellers_sql)}) b USING (layer, table_name)
"""


def _two_runs_sql(entity: Entity) -> str:
    loaded_at = f"if(arrived_at < DATE '2025-02-20', TIMESTAMP '2025-02-20 03:00:00', {LOAD_TIME})"
    return delivered_rows(entity, f"{loaded_at} AS ingestion_timestamp")


def _first_run_sql(entity: Entity) -> str:
    return f"FROM ({_two_runs_sql(entity)}) WHERE ingestion_timestamp < {LOAD_TIME}"


TWO_RUNS_CONTROL_TOTALS = f"""
SELECT 1 AS run_no, layer, table_name, 'full' AS load_type, row_count, amount
FROM ({replace_bronze_tables(_CONTROL_TOTALS, _first_run_sql)})
UNION ALL SELECT 2, layer, table_name, 'incremental', row_count, amount
FROM ({replace_bronze_tables(_CONTROL_TOTALS, _two_runs_sql)})
"""


def _after_withdrawal_sql(entity: Entity) -> str:
    is_retained = "ingestion_timestamp::DATE NOT BETWEEN '2024-11-25' AND '2024-12-01'"
    return f"FROM raw_{entity.name} WHERE {is_retained if entity in (ORDERS, ITEMS, PAYMENTS) else 'true'}"


CATEGORIES_AROUND_WITHDRAWAL = f"""
SELECT coalesce(a.product_category_name, b.product_category_name) AS product_category_name,
    a.total_units_sold AS units_before, b.total_units_sold AS units_after,
    a.total_revenue AS revenue_before, b.total_revenue AS revenue_after
FROM ({PRODUCT_SUMMARY}) a FULL JOIN ({replace_bronze_tables(PRODUCT_SUMMARY, _after_withdrawal_sql)}) b
    ON a.product_category_name IS NOT DISTINCT FROM b.product_category_name
"""

_EXPIRED_PERSONS = """
    SELECT customer_unique_id FROM raw_customers c LEFT JOIN raw_orders o USING (customer_id)
    WHERE customer_unique_id IS NOT NULL GROUP BY ALL
    HAVING max(greatest(c.ingestion_timestamp, o.ingestion_timestamp)) < DATE '2024-01-01'
"""

_ERASED_COLUMNS = {
    CUSTOMERS: ["customer_unique_id", "customer_zip_code_prefix", "customer_city"],
    REVIEWS: ["review_comment_title", "review_comment_message"],
}


def _after_erasure_sql(entity: Entity) -> str:
    if entity not in _ERASED_COLUMNS:
        return f"FROM raw_{entity.name}"
    is_expired = f"customer_unique_id IN ({_EXPIRED_PERSONS})"
    if entity is REVIEWS:
        orders_sql = (
            "SELECT order_id FROM raw_orders JOIN raw_customers USING (customer_id)"
        )
        is_expired = f"order_id IN ({orders_sql} WHERE {is_expired})"
    replacements = ", ".join(
        f"if({is_expired}, NULL, {name}) AS {name}" for name in _ERASED_COLUMNS[entity]
    )
    return f"SELECT * REPLACE ({replacements}) FROM raw_{entity.name}"


_PERSONAL_VALUES = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, '{name}' AS table_name, '{column}' AS column_name,
        count(*) AS row_count, count({column}) AS filled FROM ({query})"""
    for layer, name, query, columns in [
        ("bronze", "customers", "FROM raw_customers", _ERASED_COLUMNS[CUSTOMERS]),
        ("bronze", "reviews", "FROM raw_reviews", _ERASED_COLUMNS[REVIEWS]),
        (
            "silver",
            "orders_consolidated",
            CONSOLIDATED_ROWS,
            sum(_ERASED_COLUMNS.values(), []),
        ),
        ("gold", "customer_summary", CUSTOMER_SUMMARY, ["customer_city"]),
    ]
    for column in columns
)

PERSONAL_VALUES_AROUND_ERASURE = f"""
SELECT layer, table_name, column_name, b.row_count,
    a.filled AS filled_before, b.filled AS filled_after
FROM ({_PERSONAL_VALUES}) a JOIN ({replace_bronze_tables(_PERSONAL_VALUES, _after_erasure_sql)}) b
    USING (layer, table_name, column_name)
"""


def _without_load_time_sql(entity: str) -> str:
    return f"(SELECT * EXCLUDE (ingestion_timestamp) FROM raw_{entity})"


ALL_PRODUCTS = "SELECT * FROM raw_products"
ALL_PAYMENTS = "SELECT * FROM raw_payments"
RESTAMPED_PAYMENTS = f"SELECT *, {LOAD_TIME} AS ingestion_timestamp FROM {_without_load_time_sql('payments')}"

EXPORTED_PRODUCT_SUMMARY = f"""
SELECT * REPLACE (nullif(product_category_name, '') AS product_category_name)
FROM ({PRODUCT_SUMMARY})
"""

SOLD_ORDER_ITEMS = f"""
SELECT * FROM ({SOLD_ORDERS}) JOIN {_without_load_time_sql("orders_items")} USING (order_id)
"""

SOLD_ORDERS_WITH_CUSTOMERS = f"""
SELECT * FROM ({SOLD_ORDERS}) JOIN {_without_load_time_sql("customers")} USING (customer_id)
"""

ITEMS_WITH_PRODUCTS = f"""
SELECT * FROM {_without_load_time_sql("orders_items")} JOIN {_without_load_time_sql("products")} USING (product_id)
"""

ITEMS_WITH_SELLERS = f"""
SELECT * FROM {_without_load_time_sql("orders_items")} JOIN {_without_load_time_sql("sellers")} USING (seller_id)
"""

SOLD_ITEMS_WITH_REVIEWS = f"""
SELECT * FROM ({SOLD_ORDER_ITEMS}) JOIN {_without_load_time_sql("reviews")} USING (order_id)
"""

ITEM_REVENUES = """
SELECT order_id, order_item_id, price + freight_value AS line_revenue FROM raw_orders_items
"""

PAYMENT_SUMS = (
    f"SELECT order_id, total_pago, quantidade_parcelas FROM ({PAYMENT_TOTALS})"
)
PAYMENT_METHODS = (
    f"SELECT order_id, formas_pagamento_utilizadas FROM ({PAYMENT_TOTALS})"
)
CATEGORY_UNITS = (
    f"SELECT product_category_name, total_units_sold FROM ({PRODUCT_SUMMARY})"
)
CATEGORY_FREIGHT = (
    f"SELECT product_category_name, avg_freight_value FROM ({PRODUCT_SUMMARY})"
)
SELLER_ORDERS = (
    f"SELECT seller_id, seller_city, seller_state, total_orders FROM ({SELLER_SUMMARY})"
)
ESTABLISHED_SELLERS = f"SELECT * FROM ({SELLER_SUMMARY}) WHERE total_orders >= 10"

CUSTOMER_ORDER_VALUES = f"""
SELECT customer_id, customer_city, customer_state, avg_order_value FROM ({CUSTOMER_SUMMARY})
"""

CUSTOMER_SCORES = f"""
SELECT customer_id, customer_city, customer_state, avg_review_score FROM ({CUSTOMER_SUMMARY})
"""

TOP_CATEGORY_ROWS = f"""
SELECT *, (row_number() OVER (ORDER BY total_revenue DESC, product_category_name))::INT AS rank
FROM ({PRODUCT_SUMMARY}) QUALIFY rank <= 3
"""
