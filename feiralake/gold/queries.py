"""Entry points that run the gold jobs and executive KPIs against a snapshot directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feiralake.entities import CATEGORY, SHIPPED_AT, PERSON_ID, PURCHASED_AT
from feiralake.gold import kpis, net
from feiralake.gold.export import export_summaries, read_all_exports
from feiralake.gold.payouts import seller_payouts
from feiralake.gold.receivables import RECEIVABLES_SCHEDULE, receivables_schedule
from feiralake.gold.reconciliation import reconcile_revenue
from feiralake.gold.seller_changes import merge_seller_summary
from feiralake.gold.star import read_star, refresh_star
from feiralake.gold.summaries import (
    CUSTOMER_SUMMARY,
    PRODUCT_SUMMARY,
    SELLER_SUMMARY,
    SUMMARIES,
    build_summaries_from_bronze,
    build_summary,
    summary_from_bronze,
)
from feiralake.operators.ranking import preview
from feiralake.session import map_concurrently, create_scratch_folder
from feiralake.silver.consolidated import build_consolidated
from feiralake.silver.order_lines import order_facts, order_lines, order_scores
from feiralake.silver.payments import build_payments_summary
from feiralake.sources.snapshot import (
    HISTORY_END,
    LOAD_TIME,
    as_of,
    create_empty_warehouse,
    read_bronze,
    create_snapshot_warehouse,
)
from feiralake.sources.warehouse import Warehouse

_AMOUNT_COLUMNS = ("freight_value", "line_revenue")


def warehouse_with_silver(
    spark: SparkSession, data_dir: str, env: str = "prd"
) -> Warehouse:
    """Create a scratch warehouse and build both silver tables from the snapshot."""
    warehouse = create_snapshot_warehouse(spark, data_dir, env)
    builders = (build_consolidated, build_payments_summary)
    map_concurrently(spark, lambda build: build(warehouse, LOAD_TIME), builders)
    return warehouse


def summary_from_snapshot(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Compute a gold summary directly from the snapshot without writing it."""
    return summary_from_bronze(read_bronze(spark, data_dir), name)


def gold_customer_summary(
    spark: SparkSession, data_dir: str, env: str = "prd"
) -> DataFrame:
    """Summarize order volume, revenue and review score per customer account and location."""
    return build_summary(warehouse_with_silver(spark, data_dir, env), CUSTOMER_SUMMARY)


def gold_product_summary(
    spark: SparkSession, data_dir: str, env: str = "prd"
) -> DataFrame:
    """Summarize units, revenue, orders and average freight per product category."""
    return build_summary(warehouse_with_silver(spark, data_dir, env), PRODUCT_SUMMARY)


def gold_seller_summary(
    spark: SparkSession, data_dir: str, env: str = "prd"
) -> DataFrame:
    """Summarize orders, revenue and review score per seller and location."""
    return build_summary(warehouse_with_silver(spark, data_dir, env), SELLER_SUMMARY)


def gold_csv_export(
    spark: SparkSession, data_dir: str, single_file: bool = False
) -> DataFrame:
    """Export the three gold tables as CSV and return the exported rows."""
    warehouse = create_snapshot_warehouse(spark, data_dir)
    folder = create_scratch_folder(spark)
    build_summaries_from_bronze(warehouse)
    export_summaries(warehouse, folder, single_file)
    return read_all_exports(warehouse, folder)


def gold_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the revenue totals of the three gold tables with total payments."""
    warehouse = warehouse_with_silver(spark, data_dir)
    map_concurrently(spark, lambda name: build_summary(warehouse, name), SUMMARIES)
    return reconcile_revenue(warehouse)


def gold_seller_summary_merge(
    spark: SparkSession, data_dir: str, history_end: datetime = HISTORY_END
) -> DataFrame:
    """Merge loads after `history_end` into the stored seller summary and return the changes."""
    warehouse = create_snapshot_warehouse(spark, data_dir)
    baseline = summary_from_bronze(as_of(warehouse, history_end).bronze, SELLER_SUMMARY)
    warehouse.publish("gold", SELLER_SUMMARY, baseline)
    refreshed = summary_from_bronze(warehouse.bronze, SELLER_SUMMARY)
    return merge_seller_summary(warehouse, refreshed, f"{LOAD_TIME:%Y-%m-%d}")


def table_preview(
    spark: SparkSession, data_dir: str, name: str = CUSTOMER_SUMMARY, count: int = 10
) -> DataFrame:
    """Return a deterministic preview of the first `count` rows of a stored gold table."""
    warehouse = create_empty_warehouse(spark)
    warehouse.table("gold", name).overwrite(
        summary_from_snapshot(spark, data_dir, name)
    )
    return preview(warehouse.read("gold", name), count)


def kpi_total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct customer accounts with paid sales."""
    return kpis.total_customers(
        summary_from_snapshot(spark, data_dir, CUSTOMER_SUMMARY)
    )


def kpi_total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue of all paid sales."""
    return kpis.total_revenue(summary_from_snapshot(spark, data_dir, CUSTOMER_SUMMARY))


def kpi_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three product categories by revenue."""
    return kpis.top_categories(summary_from_snapshot(spark, data_dir, PRODUCT_SUMMARY))


def kpi_top_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer state with the highest order volume."""
    return kpis.top_state(summary_from_snapshot(spark, data_dir, CUSTOMER_SUMMARY))


def kpi_top_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seller by revenue per order among those with at least ten orders."""
    return kpis.top_seller(summary_from_snapshot(spark, data_dir, SELLER_SUMMARY))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all executive KPIs in a single DataFrame."""
    warehouse = create_snapshot_warehouse(spark, data_dir)
    build_summaries_from_bronze(warehouse)
    return kpis.executive_report(warehouse)


def gold_person_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orders, revenue and review score per person, counting each order once."""
    summary = net.person_summary(order_facts(read_bronze(spark, data_dir)))
    return create_empty_warehouse(spark).publish("gold", net.PERSON_SUMMARY, summary)


def gold_category_summary_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare sales per category, counting each item once, with the published revenue."""
    lines = order_lines(
        read_bronze(spark, data_dir), "order_id", CATEGORY, *_AMOUNT_COLUMNS
    )
    summary = net.category_summary_net(
        lines, summary_from_snapshot(spark, data_dir, PRODUCT_SUMMARY)
    )
    return create_empty_warehouse(spark).publish(
        "gold", net.CATEGORY_SUMMARY_NET, summary
    )


def gold_seller_summary_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's own revenue, freight, late shipments and review score."""
    bronze = read_bronze(spark, data_dir)
    columns = (
        "order_id",
        "seller_id",
        "seller_state",
        SHIPPED_AT,
        "shipping_limit_date",
    )
    lines = order_lines(bronze, *columns, *_AMOUNT_COLUMNS)
    summary = net.seller_summary_net(lines, order_scores(bronze.reviews))
    return create_empty_warehouse(spark).publish(
        "gold", net.SELLER_SUMMARY_NET, summary
    )


def gold_state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of buyers, orders and revenue by customer state."""
    facts = order_facts(
        read_bronze(spark, data_dir), PERSON_ID, "customer_state", "revenue"
    )
    return net.state_distribution(facts)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, state and category with all subtotals, for BI tools."""
    columns = ("order_id", PURCHASED_AT, "customer_state", CATEGORY, "line_revenue")
    cube = net.revenue_cube(order_lines(read_bronze(spark, data_dir), *columns))
    return create_empty_warehouse(spark).publish("gold", net.REVENUE_CUBE, cube)


def gold_seller_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate payments to sellers by purchase month, exact to the cent."""
    bronze = read_bronze(spark, data_dir)
    lines = order_lines(bronze, "order_id", "seller_id", PURCHASED_AT, "line_revenue")
    return seller_payouts(lines, bronze.payments)


def gold_receivables_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount due and outstanding balance per purchase month and due month."""
    bronze = read_bronze(spark, data_dir)
    schedule = receivables_schedule(bronze.orders, bronze.payments)
    return create_empty_warehouse(spark).publish("gold", RECEIVABLES_SCHEDULE, schedule)


def gold_star_schema(
    spark: SparkSession, data_dir: str, history_end: datetime = HISTORY_END
) -> DataFrame:
    """Build and refresh the star schema, then return the sales facts joined to their dimensions."""
    warehouse = create_snapshot_warehouse(spark, data_dir)
    refresh_star(as_of(warehouse, history_end))
    refresh_star(warehouse)
    return read_star(warehouse).select(
        *("order_id", "order_item_id", "purchase_date"),
        *("customer_key", "product_key", "seller_key"),
        *(
            "customer_id",
            "customer_state",
            "product_id",
            CATEGORY,
            "seller_id",
            "seller_state",
        ),
        "line_revenue",
    )
