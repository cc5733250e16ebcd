"""Independent DuckDB reference queries for the streaming jobs' final results on a snapshot."""

STATUS_CHANGES = """
WITH loads AS (
    SELECT order_id, ingestion_timestamp AS changed_at,
        lag(max(order_status)) OVER (PARTITION BY order_id ORDER BY ingestion_timestamp)
            AS previous_status,
        max(order_status) AS order_status
    FROM raw_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_status IS NOT NULL
    GROUP BY order_id, ingestion_timestamp
)
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY changed_at))::INT AS change_no,
    changed_at, previous_status, order_status
FROM loads WHERE order_status IS DISTINCT FROM previous_status
"""

DAILY_REVIEW_SCORES = """
SELECT review_creation_date, count(*) FILTER (NOT is_late) AS review_count,
    count(*) FILTER (NOT is_late AND review_score <= 2) AS low_reviews,
    avg(review_score) FILTER (NOT is_late) AS avg_review_score,
    count(*) FILTER (is_late) AS late_reviews
FROM (
    SELECT review_creation_date, review_score,
        min(ingestion_timestamp)::DATE - review_creation_date > 14 AS is_late
    FROM raw_reviews WHERE review_creation_date IS NOT NULL AND review_score BETWEEN 1 AND 5
    GROUP BY review_id, order_id, review_creation_date, review_score
)
GROUP BY review_creation_date
"""

PAYMENT_MATCHES = """
SELECT n.*, p.ingestion_timestamp AS payment_loaded_at, payment_sequential, payment_type,
    payment_value
FROM (
    SELECT DISTINCT order_id, ingestion_timestamp AS order_loaded_at FROM raw_orders
    WHERE order_id IS NOT NULL AND order_status IN ('delivered', 'shipped')
) n
LEFT JOIN raw_payments p ON p.order_id = n.order_id AND p.ingestion_timestamp
    BETWEEN order_loaded_at - INTERVAL 30 DAY AND order_loaded_at + INTERVAL 3 DAY
"""
