"""Independent DuckDB reference SQL for the quality queries, run against a snapshot's tables."""

from feiralake.bronze.sql import union_all_entities
from feiralake.entities import ENTITIES, ITEMS, PAYMENTS
from feiralake.silver.sql import CONSOLIDATED_ROWS, CURRENT_ORDERS, latest_records_sql


def _union_per_column(template: str, columns: list[str]) -> str:
    """Render `template` for each column and combine the queries with UNION ALL.

    Each entry is 'table.column' or 'table.column.target'; its parts fill placeholders {0} to {2}.
    """
    return " UNION ALL ".join(
        f"({template.format(*column.split('.'))})" for column in columns
    )


_ALL_COLUMNS = [
    f"{name}.{column}" for name, entity in ENTITIES.items() for column in entity.fields
]
_NAME_COLUMNS_SQL = "'{0}' AS table_name, '{1}' AS column_name"

NULL_COUNTS = _union_per_column(
    f"SELECT {_NAME_COLUMNS_SQL}, "
    "count(*) AS row_count, count(*) FILTER ({1} IS NULL) AS null_count FROM raw_{0}",
    _ALL_COLUMNS,
)

EXACT_CARDINALITY = _union_per_column(
    f"SELECT {_NAME_COLUMNS_SQL}, count({{1}}) AS filled_rows, count(DISTINCT {{1}}) AS exact FROM raw_{{0}}",
    _ALL_COLUMNS,
)

DUPLICATE_KEYS = _union_per_column(
    f"SELECT {_NAME_COLUMNS_SQL}, "
    """{1} AS key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
    FROM (SELECT * EXCLUDE (ingestion_timestamp) FROM raw_{0}) AS content
    WHERE {1} IS NOT NULL GROUP BY {1} HAVING count(*) > 1""",
    [
        "customers.customer_id",
        "orders.order_id",
        "orders_items.order_id",
        "payments.order_id",
        "products.product_id",
        "reviews.review_id",
        "reviews.order_id",
        "sellers.seller_id",
    ],
)

ORPHAN_KEYS = _union_per_column(
    "WITH orphans AS (SELECT {1} FROM raw_{0} ANTI JOIN raw_{2} USING ({1})) "
    f"SELECT {_NAME_COLUMNS_SQL}, "
    """count(*) AS row_count, count(*) - count({1}) AS null_rows,
        (SELECT count({1}) FROM orphans) AS orphan_rows,
        (SELECT count(DISTINCT {1}) FROM orphans) AS orphan_keys
    FROM raw_{0}""",
    [
        "orders.customer_id.customers",
        "orders_items.product_id.products",
        "orders_items.seller_id.sellers",
        "orders_items.order_id.orders",
        "payments.order_id.orders",
        "reviews.order_id.orders",
    ],
)

HOT_KEYS = _union_per_column(
    f"SELECT {_NAME_COLUMNS_SQL}, "
    """{1} AS key_value, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS filled_rows
    FROM raw_{0} WHERE {1} IS NOT NULL GROUP BY {1} QUALIFY approx_rows * 500 >= filled_rows""",
    [
        "orders_items.order_id",
        "orders_items.product_id",
        "orders_items.seller_id",
        "customers.customer_unique_id",
    ],
)

IDENTITY_CONFLICTS = """
SELECT customer_unique_id, count(DISTINCT customer_id) AS customer_ids,
    count(DISTINCT customer_zip_code_prefix) AS zip_prefixes
FROM raw_customers WHERE customer_unique_id IS NOT NULL
GROUP BY ALL HAVING customer_ids > 1 OR zip_prefixes > 1
"""

LOAD_VOLUMES = union_all_entities(lambda entity: f"""
    SELECT '{entity.name}' AS table_name, ingestion_timestamp::DATE AS load_date,
        count(*) AS row_count, count(*) FILTER (copy_no = 1) AS new_rows,
        count(*) FILTER (copy_no > 1) AS repeated_rows
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY {", ".join(entity.columns)} ORDER BY ingestion_timestamp) AS copy_no
        FROM raw_{entity.name}
    )
    GROUP BY load_date
    """)

RULE_VIOLATIONS = """
SELECT *, count(*) AS bad_rows FROM (
    SELECT 'orders', 'milestones_out_of_order', order_id FROM raw_orders
    WHERE order_approved_at < order_purchase_timestamp
        OR order_delivered_carrier_date < greatest(order_purchase_timestamp, order_approved_at)
        OR order_delivered_customer_date
            < greatest(order_purchase_timestamp, order_approved_at, order_delivered_carrier_date)
    UNION ALL SELECT 'orders_items', 'price_not_positive', order_id
        FROM raw_orders_items WHERE price <= 0
    UNION ALL SELECT 'orders_items', 'freight_negative', order_id
        FROM raw_orders_items WHERE freight_value < 0
    UNION ALL SELECT 'payments', 'payment_negative', order_id
        FROM raw_payments WHERE payment_value < 0
    UNION ALL SELECT 'payments', 'installments_below_one', order_id
        FROM raw_payments WHERE payment_installments < 1
    UNION ALL SELECT 'reviews', 'score_out_of_range', order_id
        FROM raw_reviews WHERE review_score NOT BETWEEN 1 AND 5
) AS breaches(table_name, rule_name, order_id)
GROUP BY table_name, rule_name, order_id
"""

_KNOWN_ITEMS = """
FROM raw_orders_items SEMI JOIN raw_products USING (product_id)
SEMI JOIN raw_sellers USING (seller_id)
"""

DROP_REASONS = f"""
SELECT order_id, CASE
    WHEN customer_id IS NULL THEN 'no_customer_id'
    WHEN (order_status IN ('delivered', 'shipped')) IS NOT TRUE THEN 'other_status'
    WHEN (order_id IN (SELECT order_id FROM raw_orders_items)) IS NOT TRUE THEN 'no_items'
    WHEN (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE
        THEN 'unknown_customer'
    WHEN (order_id IN (
        SELECT order_id FROM raw_orders_items JOIN raw_products USING (product_id)
    )) IS NOT TRUE THEN 'unknown_product'
    WHEN (order_id IN (SELECT order_id {_KNOWN_ITEMS})) IS NOT TRUE THEN 'unknown_seller'
    WHEN (order_id IN (SELECT order_id FROM raw_reviews)) IS NOT TRUE THEN 'no_review'
    WHEN (order_id IN (SELECT order_id FROM raw_payments)) IS NOT TRUE THEN 'no_payment'
    ELSE 'kept' END AS outcome
FROM (SELECT DISTINCT order_id FROM raw_orders WHERE order_id IS NOT NULL)
LEFT JOIN ({CURRENT_ORDERS}) USING (order_id)
"""

FANOUT_ORDERS = f"""
WITH silver AS (
    SELECT order_id, customer_id, count(*) AS silver_rows,
        count(DISTINCT coalesce(order_item_id::VARCHAR, 'none')) AS item_numbers
    FROM ({CONSOLIDATED_ROWS}) GROUP BY ALL
), items AS (
    SELECT order_id, count(*) AS item_rows, count(*) FILTER (
        product_id IN (SELECT product_id FROM raw_products GROUP BY 1 HAVING count(*) > 1)
        OR seller_id IN (SELECT seller_id FROM raw_sellers GROUP BY 1 HAVING count(*) > 1)
    ) > 0 AS repeated_product_or_seller
    {_KNOWN_ITEMS} GROUP BY order_id
)
SELECT order_id, silver_rows, item_numbers, item_rows,
    (SELECT count(*) FROM raw_reviews r WHERE r.order_id = s.order_id) AS review_rows,
    (SELECT count(*) FROM raw_customers c WHERE c.customer_id = s.customer_id) AS customer_rows,
    repeated_product_or_seller
FROM silver s JOIN items USING (order_id) WHERE silver_rows > item_numbers
"""

PAYMENT_RECONCILIATION = f"""
SELECT order_id, billed, paid, paid - billed AS difference, CASE
    WHEN billed IS NULL THEN 'not_billed' WHEN paid IS NULL THEN 'not_paid'
    WHEN paid = billed THEN 'matched' WHEN paid > billed THEN 'overpaid'
    ELSE 'underpaid' END AS outcome
FROM (
    SELECT order_id, sum(price + freight_value)::DECIMAL(21, 2) AS billed
    FROM ({latest_records_sql(ITEMS)}) GROUP BY ALL
) FULL JOIN (
    SELECT order_id, sum(payment_value)::DECIMAL(21, 2) AS paid
    FROM ({latest_records_sql(PAYMENTS)}) GROUP BY ALL
) USING (order_id)
"""

PRICE_OUTLIERS = f"""
SELECT *, if(price > median_price, 'high', 'low') AS direction FROM (
    SELECT order_id, order_item_id, product_id, price,
        quantile_disc(price, 0.5) OVER product AS median_price,
        count(*) OVER product AS product_items
    FROM ({latest_records_sql(ITEMS)}) WHERE product_id IS NOT NULL AND price > 0
    WINDOW product AS (PARTITION BY product_id)
)
WHERE product_items >= 5 AND (price > 5 * median_price OR 5 * price < median_price)
"""

_ORDER_LOADS = _union_per_column(
    "SELECT '{0}' AS table_name, {1}, ingestion_timestamp AS came FROM raw_{0}",
    [
        "orders.order_id",
        "orders_items.order_id",
        "payments.order_id",
        "reviews.order_id",
    ],
)

LOAD_DELAYS = f"""
SELECT *, sum(row_count) OVER (PARTITION BY table_name ORDER BY months_late)
    / sum(row_count) OVER (PARTITION BY table_name) AS loaded_share
FROM (
    SELECT table_name, date_diff('month', order_purchase_timestamp, came)::INT AS months_late,
        count(*) AS row_count
    FROM ({_ORDER_LOADS}) JOIN ({CURRENT_ORDERS}) USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
)
"""
