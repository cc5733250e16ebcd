"""The data-quality checks, run on a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from feiralake.quality import amounts, profiles, rules, silver_audits, sketches
from feiralake.sources.snapshot import read_bronze, create_snapshot_warehouse


def profile_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every bronze column."""
    return profiles.null_counts(read_bronze(spark, data_dir))


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate IDs in each bronze table."""
    return profiles.duplicate_keys(read_bronze(spark, data_dir))


def profile_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person IDs associated with multiple customer IDs or zip prefixes."""
    return profiles.identity_conflicts(read_bronze(spark, data_dir).customers)


def profile_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity between the bronze tables."""
    return profiles.orphan_keys(read_bronze(spark, data_dir))


def profile_load_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and duplicate rows per bronze table and load date."""
    return profiles.load_volumes(read_bronze(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every bronze column."""
    return sketches.column_cardinality(read_bronze(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed order, product, seller and person keys by their share of rows."""
    return sketches.hot_keys(read_bronze(spark, data_dir))


def validate_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bronze rows with invalid values and count them per rule and order."""
    return rules.validate_values(create_snapshot_warehouse(spark, data_dir))


def silver_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order reaches gold and, if not, why it was dropped."""
    return silver_audits.drop_reasons(read_bronze(spark, data_dir))


def silver_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose items are duplicated by join fan-out in the consolidated silver table."""
    return silver_audits.fanout_audit(read_bronze(spark, data_dir))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's payments against the price and freight of its items."""
    bronze = read_bronze(spark, data_dir)
    return amounts.reconcile_payments(bronze.items, bronze.payments)


def item_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose price is an outlier relative to the product's median."""
    return amounts.price_outliers(read_bronze(spark, data_dir).items)


def profile_load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of ingestion lag, in months from order purchase to load."""
    return profiles.load_delays(read_bronze(spark, data_dir))
