"""Independent DuckDB SQL reference implementations of the gold queries, run on snapshot tables."""

from feiralake.entities import PAYMENTS
from feiralake.silver.sql import (
    CONSOLIDATED_ROWS,
    ORDER_FACTS,
    ORDER_LINES,
    ORDER_SCORES,
    PAYMENT_TOTALS,
    PURCHASE_MONTH,
    SOLD_ORDERS,
    latest_records_sql,
    restrict_to_history,
)


def _rounded_divide(amount: str, count: str, places: int) -> str:
    """Build SQL for `amount / count`, rounded half away from zero.

    Uses integer arithmetic because DuckDB's `/` operator divides in doubles.
    """
    scaled = f"(abs({amount}) * 100)::HUGEINT * {10 ** (places - 2)}"
    quotient = (
        f"sign({amount}) * ((2 * {scaled} + {count}) // (2 * nullif({count}, 0)))"
    )
    return f"(({quotient})::DECIMAL(38, 0) * {10**-places:.{places}f})"


def _mean_amount(amount: str) -> str:
    return f"round({_rounded_divide(f'sum({amount})', f'count({amount})', 6)}, 2)"


_MEAN_SCORE = _rounded_divide("sum(review_score)", "count(review_score)", 2)
_REVENUE_PER_ORDER = _rounded_divide("total_revenue", "total_orders", 10)

PAID_ROWS = f"""
SELECT c.*, total_pago FROM ({CONSOLIDATED_ROWS}) c JOIN ({PAYMENT_TOTALS}) USING (order_id)
"""

CUSTOMER_SUMMARY = f"""
SELECT customer_id, customer_city, customer_state, count(*) AS total_orders,
    sum(price + freight_value)::DECIMAL(21, 2) AS total_revenue,
    {_mean_amount("price + freight_value")}::DECIMAL(12, 2) AS avg_order_value,
    try_cast({_MEAN_SCORE} AS DECIMAL(3, 2)) AS avg_review_score
FROM ({PAID_ROWS}) GROUP BY ALL
"""

PRODUCT_SUMMARY = f"""
SELECT product_category_name, count(order_item_id) AS total_units_sold,
    sum(price + freight_value)::DECIMAL(21, 2) AS total_revenue,
    count(DISTINCT order_id) AS total_orders,
    {_mean_amount("freight_value")}::DECIMAL(11, 2) AS avg_freight_value
FROM ({PAID_ROWS}) GROUP BY ALL
"""

SELLER_SUMMARY = f"""
SELECT seller_id, seller_city, seller_state, count(DISTINCT order_id) AS total_orders,
    sum(total_pago)::DECIMAL(30, 2) AS total_revenue, {_MEAN_SCORE}::DOUBLE AS avg_review_score
FROM ({PAID_ROWS}) GROUP BY ALL
"""

EXPORTED_ROWS = f"""
SELECT export_name, nullif(group_key, '') AS group_key, nullif(city, '') AS city,
    nullif(state, '') AS state, total_orders, total_units_sold, total_revenue, avg_order_value,
    avg_freight_value, avg_review_score
FROM (
    SELECT 'customer_summary' AS export_name, * FROM ({CUSTOMER_SUMMARY}) c(group_key, city, state)
    UNION ALL BY NAME
    SELECT 'product_summary' AS export_name, * FROM ({PRODUCT_SUMMARY}) p(group_key)
    UNION ALL BY NAME
    SELECT 'seller_summary' AS export_name, * FROM ({SELLER_SUMMARY}) s(group_key, city, state)
)
"""

FIRST_CUSTOMERS = f"SELECT * FROM ({CUSTOMER_SUMMARY}) ORDER BY 1, 2, 3 LIMIT 10"

TOTAL_CUSTOMERS = (
    f"SELECT count(DISTINCT customer_id) AS total_customers FROM ({PAID_ROWS})"
)

TOTAL_REVENUE = f"""
SELECT sum(price + freight_value)::DECIMAL(31, 2) AS total_revenue FROM ({PAID_ROWS})
"""

TOP_CATEGORIES = f"""
SELECT (row_number() OVER (ORDER BY total_revenue DESC, product_category_name))::INT AS rank,
    product_category_name, total_revenue::DECIMAL(31, 2) AS revenue
FROM ({PRODUCT_SUMMARY}) QUALIFY rank <= 3
"""

TOP_STATE = f"""
SELECT customer_state, count(*) AS orders FROM ({PAID_ROWS})
GROUP BY ALL ORDER BY orders DESC, customer_state LIMIT 1
"""

REVENUE_PER_ORDER = f"""
SELECT seller_id, seller_city, seller_state, {_REVENUE_PER_ORDER} AS media_pedido
FROM ({SELLER_SUMMARY})
"""

TOP_SELLER = f"""
SELECT seller_id, total_revenue, total_orders, {_REVENUE_PER_ORDER} AS media_pedido,
    avg_review_score
FROM ({SELLER_SUMMARY}) WHERE total_orders >= 10
ORDER BY media_pedido DESC, seller_id, seller_city, seller_state LIMIT 1
"""

EXECUTIVE_REPORT = f"""
WITH seller AS ({TOP_SELLER})
SELECT metric, rank, label, value::DECIMAL(38, 2) AS value FROM (
    SELECT 'total_customers', 1, NULL, total_customers FROM ({TOTAL_CUSTOMERS})
    UNION ALL SELECT 'total_revenue', 1, NULL, total_revenue FROM ({TOTAL_REVENUE})
    UNION ALL SELECT 'top_category', * FROM ({TOP_CATEGORIES})
    UNION ALL SELECT 'top_state', 1, * FROM ({TOP_STATE})
    UNION ALL SELECT 'top_seller_revenue', 1, seller_id, total_revenue FROM seller
    UNION ALL SELECT 'top_seller_orders', 1, seller_id, total_orders FROM seller
    UNION ALL SELECT 'top_seller_revenue_per_order', 1, seller_id, round(media_pedido, 2)
        FROM seller
    UNION ALL SELECT 'top_seller_review_score', 1, seller_id, avg_review_score::DECIMAL(18, 2)
        FROM seller
) AS report(metric, rank, label, value)
"""

REVENUE_RECONCILIATION = f"""
SELECT source, row_count, coalesce(total, 0) AS total_revenue,
    total_revenue - coalesce(({TOTAL_REVENUE}), 0) AS difference
FROM (
    SELECT 'customer_summary', count(*), sum(total_revenue) FROM ({CUSTOMER_SUMMARY})
    UNION ALL SELECT 'product_summary', count(*), sum(total_revenue) FROM ({PRODUCT_SUMMARY})
    UNION ALL SELECT 'seller_summary', count(*), sum(total_revenue) FROM ({SELLER_SUMMARY})
    UNION ALL SELECT 'payments_summary', count(*), sum(total_pago)
        FROM (SELECT DISTINCT order_id, total_pago FROM ({PAID_ROWS}))
) AS totals(source, row_count, total)
"""

SELLER_SUMMARY_CHANGES = f"""
WITH earlier AS ({restrict_to_history(SELLER_SUMMARY)}), later AS ({SELLER_SUMMARY}), differing AS (
    SELECT *, 'insert' AS side FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'delete' FROM (FROM earlier EXCEPT FROM later)
)
SELECT * EXCLUDE (side), if(count(*) OVER seller = 2, 'update', side) AS change_type
FROM differing WINDOW seller AS (PARTITION BY seller_id, seller_city, seller_state)
QUALIFY side = max(side) OVER seller
"""

PERSON_SUMMARY = f"""
SELECT customer_unique_id, count(*) AS total_orders, sum(revenue)::DECIMAL(21, 2) AS total_revenue,
    avg(revenue) AS avg_order_value, avg(review_score) AS avg_review_score,
    min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM ({ORDER_FACTS}) WHERE customer_unique_id IS NOT NULL GROUP BY ALL
"""

CATEGORY_SUMMARY_NET = f"""
SELECT product_category_name, count(order_id) AS total_units_sold,
    sum(line_revenue)::DECIMAL(21, 2) AS total_revenue, count(DISTINCT order_id) AS total_orders,
    avg(freight_value) AS avg_freight_value, max(reported) AS reported_revenue,
    (coalesce(max(reported), 0) - coalesce(sum(line_revenue), 0))::DECIMAL(22, 2) AS overstatement
FROM (
    FROM ({ORDER_LINES}) UNION ALL BY NAME
    SELECT product_category_name, total_revenue AS reported FROM ({PRODUCT_SUMMARY})
)
GROUP BY ALL
"""

SELLER_SUMMARY_NET = f"""
SELECT seller_id, seller_state, count(DISTINCT order_id) AS total_orders,
    count(*) AS total_units_sold, sum(line_revenue)::DECIMAL(21, 2) AS total_revenue,
    avg(freight_value) AS avg_freight_value,
    count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_units,
    avg(review_score) FILTER (line_no = 1) AS avg_review_score
FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id, order_id) AS line_no
    FROM ({ORDER_LINES}) LEFT JOIN ({ORDER_SCORES}) USING (order_id)
)
GROUP BY ALL
"""

STATE_DISTRIBUTION = f"""
SELECT customer_state, count(DISTINCT customer_unique_id) AS buyers, count(*) AS total_orders,
    sum(revenue)::DECIMAL(21, 2) AS total_revenue, count(*) / sum(count(*)) OVER () AS order_share,
    sum(revenue)::DOUBLE / nullif(sum(sum(revenue)) OVER (), 0) AS revenue_share
FROM ({ORDER_FACTS}) GROUP BY customer_state
"""

REVENUE_CUBE = f"""
SELECT grouping(purchase_month, customer_state, product_category_name)::INT AS grouping_level,
    purchase_month, customer_state, product_category_name, count(*) AS units,
    count(DISTINCT order_id) AS order_count, sum(line_revenue)::DECIMAL(21, 2) AS revenue
FROM (SELECT *, {PURCHASE_MONTH} AS purchase_month FROM ({ORDER_LINES}))
GROUP BY CUBE (purchase_month, customer_state, product_category_name) HAVING units > 0
"""

SELLER_PAYOUTS = f"""
WITH bills AS (
    SELECT order_id, seller_id, {PURCHASE_MONTH} AS purchase_month,
        (sum(line_revenue) * 100)::HUGEINT AS billed
    FROM ({ORDER_LINES}) WHERE line_revenue > 0 GROUP BY ALL
), payments AS (
    SELECT order_id, (sum(payment_value) * 100)::HUGEINT AS paid
    FROM ({latest_records_sql(PAYMENTS)}) GROUP BY ALL
), parts AS (
    SELECT *, sum(billed) OVER (PARTITION BY order_id ORDER BY seller_id NULLS FIRST) AS so_far,
        sum(billed) OVER (PARTITION BY order_id) AS total
    FROM bills LEFT JOIN payments USING (order_id)
)
SELECT seller_id, purchase_month, count(*) AS order_count,
    (sum(billed) * 0.01)::DECIMAL(21, 2) AS billed,
    coalesce(sum(paid * so_far // total - paid * (so_far - billed) // total) * 0.01, 0)
        ::DECIMAL(21, 2) AS payout
FROM parts GROUP BY seller_id, purchase_month
"""

RECEIVABLES_SCHEDULE = f"""
WITH payments AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS bought,
        greatest(payment_installments, 1) AS n, (payment_value * 100)::BIGINT AS cents
    FROM ({SOLD_ORDERS}) JOIN ({latest_records_sql(PAYMENTS)}) USING (order_id)
    WHERE payment_value IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), terms AS (
    SELECT bought, n, count(*) AS payments, sum(cents // n) AS part, sum(cents % n) AS rest
    FROM payments GROUP BY ALL
), instalments AS (
    SELECT *, unnest(range(least(n, date_diff('month', bought, DATE '9999-12-01') + 1))) AS elapsed
    FROM terms
)
SELECT strftime(bought, '%Y-%m') AS purchase_month,
    strftime(bought + to_months(elapsed::INT), '%Y-%m') AS due_month,
    sum(payments)::BIGINT AS installment_count,
    (sum(part + if(elapsed = 0, rest, 0))::BIGINT * 0.01)::DECIMAL(20, 2) AS amount_due,
    (sum(part * (n - elapsed - 1))::BIGINT * 0.01)::DECIMAL(20, 2) AS outstanding
FROM instalments GROUP BY ALL
"""
