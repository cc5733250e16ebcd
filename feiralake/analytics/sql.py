"""Independent DuckDB SQL reference implementations of the analyses, run on snapshot tables."""

from feiralake.entities import PAYMENTS
from feiralake.silver.sql import (
    CURRENT_ORDERS,
    ORDER_FACTS,
    ORDER_LINES,
    PURCHASE_MONTH,
    SOLD_ORDERS,
    latest_records_sql,
)

CATEGORY_TREND = f"""
WITH months AS (
    SELECT product_category_name, date_trunc('month', order_purchase_timestamp) AS first_day,
        count(*) AS units, coalesce(sum(line_revenue), 0)::DECIMAL(21, 2) AS revenue
    FROM ({ORDER_LINES}) WHERE order_purchase_timestamp IS NOT NULL GROUP BY ALL
)
SELECT m.product_category_name, strftime(m.first_day, '%Y-%m') AS purchase_month, m.units,
    m.revenue, coalesce(p.revenue, 0) AS previous_revenue,
    if(p.revenue > 0, (m.revenue - p.revenue)::DOUBLE / p.revenue, NULL) AS growth,
    (sum(m.revenue) OVER category)::DECIMAL(21, 2) AS running_revenue
FROM months m LEFT JOIN months p ON p.first_day + INTERVAL 1 MONTH = m.first_day
    AND p.product_category_name IS NOT DISTINCT FROM m.product_category_name
WINDOW category AS (PARTITION BY m.product_category_name ORDER BY m.first_day)
"""

TOP_PRODUCTS = f"""
SELECT product_category_name, (row_number() OVER category)::INT AS rank, product_id,
    count(*) AS units, sum(line_revenue)::DECIMAL(21, 2) AS revenue
FROM ({ORDER_LINES}) WHERE product_id IS NOT NULL GROUP BY product_category_name, product_id
WINDOW category AS (PARTITION BY product_category_name ORDER BY sum(line_revenue) DESC, product_id)
QUALIFY rank <= 3
"""

SELLER_CONCENTRATION = f"""
SELECT seller_id, row_number() OVER better AS rank, revenue,
    revenue::DOUBLE / sum(revenue) OVER () AS revenue_share,
    (sum(revenue) OVER better)::DOUBLE / sum(revenue) OVER () AS cumulative_share
FROM (
    SELECT seller_id, sum(line_revenue)::DECIMAL(21, 2) AS revenue FROM ({ORDER_LINES})
    WHERE seller_id IS NOT NULL GROUP BY ALL HAVING revenue > 0
)
WINDOW better AS (ORDER BY revenue DESC, seller_id)
"""

PAYMENT_MIX = f"""
SELECT *, total_value::DOUBLE
    / nullif(sum(total_value) OVER (PARTITION BY purchase_month), 0) AS value_share
FROM (
    SELECT {PURCHASE_MONTH} AS purchase_month, payment_type, count(*) AS payment_count,
        count(DISTINCT order_id) AS order_count, sum(payment_value)::DECIMAL(20, 2) AS total_value,
        avg(payment_installments) AS avg_installments
    FROM ({SOLD_ORDERS}) JOIN ({latest_records_sql(PAYMENTS)}) USING (order_id) GROUP BY ALL
)
"""

PRODUCT_PAIRS = f"""
WITH members AS (
    SELECT order_id, product_id, count(*) OVER (PARTITION BY product_id) AS orders
    FROM ({ORDER_LINES}) WHERE product_id IS NOT NULL GROUP BY order_id, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.orders AS orders_a, b.orders AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 2
"""

FREQUENT_CATEGORIES = f"""
WITH RECURSIVE members AS (
    SELECT DISTINCT order_id, product_category_name AS category FROM ({ORDER_LINES})
    WHERE product_category_name IS NOT NULL
), total AS (
    SELECT count(DISTINCT order_id) FROM members
), found AS (
    SELECT DISTINCT order_id, []::VARCHAR[] AS categories FROM members
    UNION ALL
    SELECT order_id, list_append(categories, category)
    FROM found JOIN members USING (order_id) WHERE coalesce(category > categories[-1], true)
    QUALIFY count(*) OVER (PARTITION BY categories, category) >= greatest(5, (FROM total) / 500)
)
SELECT categories, len(categories)::INT AS set_size, count(*) AS order_count,
    count(*) / (FROM total) AS support
FROM found WHERE len(categories) > 0 GROUP BY categories
"""

_VALID_PURCHASES = f"""
FROM ({ORDER_FACTS}) WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
"""

COHORT_RETENTION = f"""
WITH activity AS (
    SELECT *, min(order_purchase_timestamp) OVER (PARTITION BY customer_unique_id) AS began
    {_VALID_PURCHASES}
), cells AS (
    SELECT strftime(began, '%Y-%m') AS cohort_month,
        date_diff('month', began, order_purchase_timestamp)::INT AS months_since,
        count(DISTINCT customer_unique_id) AS buyers, sum(revenue)::DECIMAL(21, 2) AS revenue
    FROM activity GROUP BY ALL
)
SELECT cohort_month, c.months_since, s.buyers AS cohort_size, c.buyers AS active_buyers,
    c.buyers / s.buyers AS retention, c.revenue
FROM cells c JOIN cells s USING (cohort_month) WHERE s.months_since = 0
"""

RFM_MEASURES = f"""
SELECT customer_unique_id,
    (max(max(order_purchase_timestamp::DATE)) OVER () - max(order_purchase_timestamp::DATE))::INT
        AS recency_days,
    count(*) AS frequency, coalesce(sum(revenue), 0)::DECIMAL(21, 2) AS monetary
{_VALID_PURCHASES} GROUP BY customer_unique_id
"""

RFM_SCORES = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM ({RFM_MEASURES})
"""

EXACT_BUYERS_ROLLUP = f"""
SELECT grouping(purchase_month, customer_state)::INT AS grouping_level, purchase_month,
    customer_state, count(*) AS order_count, count(DISTINCT customer_unique_id) AS exact
FROM (SELECT *, {PURCHASE_MONTH} AS purchase_month FROM ({ORDER_FACTS}))
GROUP BY CUBE (purchase_month, customer_state) HAVING order_count > 0
"""

_DELIVERED_LINES = f"""
FROM ({ORDER_LINES}) WHERE order_delivered_customer_date >= order_purchase_timestamp
"""

DELIVERY_SECONDS = f"""
SELECT customer_state, list(seconds ORDER BY seconds) AS durations FROM (
    SELECT DISTINCT order_id, customer_state,
        date_sub('second', order_purchase_timestamp, order_delivered_customer_date) AS seconds
    {_DELIVERED_LINES}
)
GROUP BY ALL
"""

ROUTE_PERFORMANCE = f"""
SELECT seller_state, customer_state, count(*) AS order_count, avg(days) AS avg_delivery_days,
    median(days) AS median_delivery_days, count(*) FILTER (is_late) AS late_orders,
    count(*) FILTER (is_late) / count(*) AS late_rate
FROM (
    SELECT DISTINCT order_id, seller_state, customer_state,
        order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS days,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    {_DELIVERED_LINES}
)
GROUP BY ALL
"""


def _mean_hours(start: str, end: str) -> str:
    return f"avg(date_sub('microsecond', {start}, {end})) FILTER ({end} >= {start}) / 3.6e9"


STATUS_FUNNEL = f"""
SELECT {PURCHASE_MONTH} AS purchase_month, count(*) AS placed,
    count(order_approved_at) AS approved, count(order_delivered_carrier_date) AS handed_over,
    count(order_delivered_customer_date) AS delivered,
    count(*) FILTER (order_status = 'canceled') AS canceled,
    {_mean_hours("order_purchase_timestamp", "order_approved_at")} AS avg_approval_hours,
    {_mean_hours("order_approved_at", "order_delivered_carrier_date")} AS avg_handling_hours,
    {_mean_hours("order_delivered_carrier_date", "order_delivered_customer_date")}
        AS avg_transit_hours
FROM ({CURRENT_ORDERS}) GROUP BY ALL
"""

DAILY_BACKLOG = f"""
WITH spans AS (
    SELECT order_purchase_timestamp::DATE AS opens,
        if(order_delivered_customer_date < opens, opens, order_delivered_customer_date::DATE)
            AS closes
    FROM ({SOLD_ORDERS}) WHERE order_purchase_timestamp IS NOT NULL
)
SELECT activity_date,
    (SELECT count(*) FROM spans WHERE opens = activity_date) AS opened,
    (SELECT count(*) FROM spans WHERE closes = activity_date) AS closed,
    (SELECT count(*) FROM spans
        WHERE opens <= activity_date AND coalesce(closes, DATE 'infinity') > activity_date
    ) AS open_orders
FROM (SELECT opens FROM spans UNION SELECT closes FROM spans) AS days(activity_date)
WHERE activity_date IS NOT NULL
"""

SCORES_BY_DELAY = f"""
SELECT CASE WHEN delay_days >= 8 THEN 'late_8_plus' WHEN delay_days >= 4 THEN 'late_4_7'
        WHEN delay_days >= 1 THEN 'late_1_3' WHEN delay_days <= 0 THEN 'on_time'
        ELSE 'unknown' END AS delay_band,
    count(*) AS order_count, count(review_score) AS reviewed,
    avg(review_score) AS avg_review_score, avg((review_score <= 2)::INT) AS low_score_rate
FROM ({ORDER_FACTS}) GROUP BY ALL
"""

TERM_SCORES = r"""
WITH reviews AS (
    SELECT DISTINCT * EXCLUDE (ingestion_timestamp) FROM raw_reviews
    WHERE review_score BETWEEN 1 AND 5
), uses AS (
    SELECT review_score, unnest(list_distinct(list_transform(
        list_concat(regexp_extract_all(review_comment_title, '\pL+'),
            regexp_extract_all(review_comment_message, '\pL+')),
        lambda run: lower(run)))) AS word
    FROM reviews
)
SELECT word, count(*) AS review_count, count(*) FILTER (review_score <= 2) AS low_reviews,
    avg(review_score) AS avg_review_score
FROM uses GROUP BY word HAVING count(*) >= 5
"""
