"""Map each query that has an exact expected result to its reference SQL."""

from feiralake.analytics import queries as analytics
from feiralake.analytics import sql as analytics_sql
from feiralake.bronze import queries as bronze
from feiralake.bronze import sql as bronze_sql
from feiralake.gold import queries as gold
from feiralake.gold import sql as gold_sql
from feiralake.plans import queries as plans
from feiralake.plans import sql as plans_sql
from feiralake.plans import steps
from feiralake.quality import queries as quality
from feiralake.quality import sql as quality_sql
from feiralake.silver import queries as silver
from feiralake.silver import sql as silver_sql
from feiralake.streaming import queries as streaming
from feiralake.streaming import sql as streaming_sql

EXPECTED_SQL = {
    bronze.bronze_customers: bronze_sql.LOADED_CUSTOMERS,
    bronze.bronze_orders: bronze_sql.LOADED_ORDERS,
    bronze.bronze_order_items: bronze_sql.LOADED_ITEMS,
    bronze.bronze_payments: bronze_sql.LOADED_PAYMENTS,
    bronze.bronze_products: bronze_sql.LOADED_PRODUCTS,
    bronze.bronze_reviews: bronze_sql.LOADED_REVIEWS,
    bronze.bronze_sellers: bronze_sql.LOADED_SELLERS,
    bronze.load_full_or_incremental: bronze_sql.TWO_LOADS,
    bronze.bronze_quarantine: bronze_sql.REJECTED_RECORDS,
    bronze.landing_file_audit: bronze_sql.FILE_AUDIT,
    bronze.dev_environment_sample: bronze_sql.SAMPLE_SIZES,
    silver.silver_orders_consolidated: silver_sql.ORDERS_CONSOLIDATED,
    silver.silver_payments_summary: silver_sql.PAYMENTS_SUMMARY,
    silver.silver_order_lines: silver_sql.ORDER_LINES,
    silver.silver_order_facts: silver_sql.ORDER_FACTS,
    silver.silver_customers_standardized: silver_sql.STANDARDIZED_CUSTOMERS,
    silver.silver_incremental_refresh: silver_sql.REFRESHED_CONSOLIDATED,
    silver.silver_partitioned_backfill: silver_sql.BACKFILLED_MONTHS,
    silver.orders_upsert: silver_sql.UPSERTED_ORDERS,
    silver.payments_summary_merge: silver_sql.MERGED_PAYMENT_TOTALS,
    silver.customer_address_history: silver_sql.ADDRESS_HISTORY,
    silver.customer_identity_clusters: silver_sql.IDENTITY_CLUSTERS,
    silver.silver_order_addresses: silver_sql.ADDRESSES_AT_PURCHASE,
    gold.gold_customer_summary: gold_sql.CUSTOMER_SUMMARY,
    gold.gold_product_summary: gold_sql.PRODUCT_SUMMARY,
    gold.gold_seller_summary: gold_sql.SELLER_SUMMARY,
    gold.gold_csv_export: gold_sql.EXPORTED_ROWS,
    gold.gold_revenue_reconciliation: gold_sql.REVENUE_RECONCILIATION,
    gold.gold_seller_summary_merge: gold_sql.SELLER_SUMMARY_CHANGES,
    gold.table_preview: gold_sql.FIRST_CUSTOMERS,
    gold.kpi_total_customers: gold_sql.TOTAL_CUSTOMERS,
    gold.kpi_total_revenue: gold_sql.TOTAL_REVENUE,
    gold.kpi_top_categories: gold_sql.TOP_CATEGORIES,
    gold.kpi_top_state: gold_sql.TOP_STATE,
    gold.kpi_top_seller: gold_sql.TOP_SELLER,
    gold.executive_summary: gold_sql.EXECUTIVE_REPORT,
    gold.gold_person_summary: gold_sql.PERSON_SUMMARY,
    gold.gold_category_summary_net: gold_sql.CATEGORY_SUMMARY_NET,
    gold.gold_seller_summary_net: gold_sql.SELLER_SUMMARY_NET,
    gold.gold_state_distribution: gold_sql.STATE_DISTRIBUTION,
    gold.revenue_cube: gold_sql.REVENUE_CUBE,
    gold.gold_seller_payouts: gold_sql.SELLER_PAYOUTS,
    gold.gold_receivables_schedule: gold_sql.RECEIVABLES_SCHEDULE,
    plans.warehouse_partial_delivery_run: plans_sql.PARTIAL_DELIVERY_CONTROL_TOTALS,
    plans.warehouse_catalog_run: plans_sql.TWO_RUNS_CONTROL_TOTALS,
    plans.warehouse_undo_load: plans_sql.CATEGORIES_AROUND_WITHDRAWAL,
    plans.warehouse_erase_personal_data: plans_sql.PERSONAL_VALUES_AROUND_ERASURE,
    plans.warehouse_full_run: plans_sql.FIRST_RUN_REPORT,
    plans.warehouse_incremental_run: plans_sql.PRODUCT_SUMMARY_AFTER_DELIVERIES,
    plans.warehouse_resume_after_stop: plans_sql.FIRST_RUN_CONTROL_TOTALS,
    steps.typed_item_files: bronze_sql.ITEMS_WITH_FILE,
    steps.typed_review_files: bronze_sql.REVIEWS_WITH_FILE,
    steps.stored_products: plans_sql.ALL_PRODUCTS,
    steps.appended_payments: plans_sql.ALL_PAYMENTS,
    steps.exported_product_summary: plans_sql.EXPORTED_PRODUCT_SUMMARY,
    steps.restamped_payments: plans_sql.RESTAMPED_PAYMENTS,
    steps.identified_order_versions: silver_sql.ORDERS_WITH_VALID_KEYS,
    steps.latest_order_versions: silver_sql.CURRENT_ORDERS,
    steps.sold_order_versions: silver_sql.SOLD_ORDERS,
    steps.orders_with_items: plans_sql.SOLD_ORDER_ITEMS,
    steps.orders_with_customers: plans_sql.SOLD_ORDERS_WITH_CUSTOMERS,
    steps.items_with_products: plans_sql.ITEMS_WITH_PRODUCTS,
    steps.items_with_sellers: plans_sql.ITEMS_WITH_SELLERS,
    steps.items_with_reviews: plans_sql.SOLD_ITEMS_WITH_REVIEWS,
    steps.consolidated_rows: silver_sql.CONSOLIDATED_ROWS,
    steps.paid_rows: gold_sql.PAID_ROWS,
    steps.item_revenues: plans_sql.ITEM_REVENUES,
    steps.payment_sums: plans_sql.PAYMENT_SUMS,
    steps.payment_methods: plans_sql.PAYMENT_METHODS,
    steps.category_units: plans_sql.CATEGORY_UNITS,
    steps.seller_orders: plans_sql.SELLER_ORDERS,
    steps.customer_order_values: plans_sql.CUSTOMER_ORDER_VALUES,
    steps.category_freight: plans_sql.CATEGORY_FREIGHT,
    steps.customer_scores: plans_sql.CUSTOMER_SCORES,
    steps.competing_sellers: plans_sql.ESTABLISHED_SELLERS,
    steps.seller_revenue_per_order: gold_sql.REVENUE_PER_ORDER,
    steps.top_category_rows: plans_sql.TOP_CATEGORY_ROWS,
    quality.profile_null_counts: quality_sql.NULL_COUNTS,
    quality.profile_duplicate_keys: quality_sql.DUPLICATE_KEYS,
    quality.profile_identity_conflicts: quality_sql.IDENTITY_CONFLICTS,
    quality.profile_orphan_keys: quality_sql.ORPHAN_KEYS,
    quality.profile_load_volumes: quality_sql.LOAD_VOLUMES,
    quality.approx_hot_keys: quality_sql.HOT_KEYS,
    quality.validate_value_rules: quality_sql.RULE_VIOLATIONS,
    quality.silver_drop_reasons: quality_sql.DROP_REASONS,
    quality.silver_fanout_audit: quality_sql.FANOUT_ORDERS,
    quality.payment_reconciliation: quality_sql.PAYMENT_RECONCILIATION,
    quality.item_price_outliers: quality_sql.PRICE_OUTLIERS,
    quality.profile_load_delays: quality_sql.LOAD_DELAYS,
    analytics.monthly_category_trend: analytics_sql.CATEGORY_TREND,
    analytics.top_products_per_category: analytics_sql.TOP_PRODUCTS,
    analytics.seller_revenue_concentration: analytics_sql.SELLER_CONCENTRATION,
    analytics.payment_method_mix: analytics_sql.PAYMENT_MIX,
    analytics.products_bought_together: analytics_sql.PRODUCT_PAIRS,
    analytics.frequent_category_sets: analytics_sql.FREQUENT_CATEGORIES,
    analytics.customer_cohort_retention: analytics_sql.COHORT_RETENTION,
    analytics.customer_rfm_scores: analytics_sql.RFM_SCORES,
    analytics.delivery_performance_by_route: analytics_sql.ROUTE_PERFORMANCE,
    analytics.order_status_funnel: analytics_sql.STATUS_FUNNEL,
    analytics.order_backlog_daily: analytics_sql.DAILY_BACKLOG,
    analytics.review_score_by_delay: analytics_sql.SCORES_BY_DELAY,
    analytics.review_term_scores: analytics_sql.TERM_SCORES,
    streaming.stream_order_status_changes: streaming_sql.STATUS_CHANGES,
    streaming.stream_payments_summary: silver_sql.PAYMENT_TOTALS,
    streaming.stream_gold_product_summary: gold_sql.PRODUCT_SUMMARY,
    streaming.stream_daily_review_scores: streaming_sql.DAILY_REVIEW_SCORES,
    streaming.stream_order_payment_match: streaming_sql.PAYMENT_MATCHES,
}
