"""Registry of tables derived from a warehouse's stored tables, keyed by '<layer>.<name>'.

Tables are listed in dependency order.
"""

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from feiralake.analytics import baskets, buyers, delivery, reviews, sales
from feiralake.gold import net
from feiralake.gold.payouts import seller_payouts
from feiralake.gold.receivables import receivables_schedule
from feiralake.gold.reconciliation import reconcile_revenue
from feiralake.gold.sales import sales_from_silver
from feiralake.gold.summaries import (
    PRODUCT_SUMMARY,
    customer_summary,
    product_summary,
    seller_summary,
)
from feiralake.models.comments import commented_reviews, complaint_topics
from feiralake.models.recommendations import recommend
from feiralake.models.segments import segment_buyers
from feiralake.quality import amounts, profiles, silver_audits, sketches
from feiralake.quality.rules import validate_values
from feiralake.silver.consolidated import build_consolidated
from feiralake.silver.customers import (
    addresses_at_purchase,
    identity_clusters,
    standardize_customers,
)
from feiralake.silver.order_lines import (
    ORDER_FACTS,
    ORDER_LINES,
    order_facts,
    order_lines,
)
from feiralake.silver.payments import build_payments_summary
from feiralake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _read_order_lines(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("silver", ORDER_LINES)


def _read_order_facts(warehouse: Warehouse) -> DataFrame:
    return warehouse.read("silver", ORDER_FACTS)


# Tables whose jobs handle their own load timestamps and storage layout.
_BUILD_JOBS = {
    "silver.orders_consolidated": build_consolidated,
    "silver.payments_summary": build_payments_summary,
}

_TRANSFORMS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "silver.order_lines": lambda w: order_lines(w.bronze),
    "silver.order_facts": lambda w: order_facts(w.bronze),
    "silver.customers_standardized": lambda w: standardize_customers(
        w.bronze.customers
    ),
    "silver.identity_clusters": lambda w: identity_clusters(w.bronze.customers),
    "silver.order_addresses": lambda w: addresses_at_purchase(
        w.bronze.orders, w.bronze.customers
    ),
    "gold.customer_summary": lambda w: customer_summary(sales_from_silver(w)),
    "gold.product_summary": lambda w: product_summary(sales_from_silver(w)),
    "gold.seller_summary": lambda w: seller_summary(sales_from_silver(w)),
    "gold.person_summary": lambda w: net.person_summary(_read_order_facts(w)),
    "gold.category_summary_net": lambda w: net.category_summary_net(
        _read_order_lines(w), w.read("gold", PRODUCT_SUMMARY)
    ),
    "gold.seller_summary_net": lambda w: net.seller_summary_net(
        _read_order_lines(w), _read_order_facts(w)
    ),
    "gold.state_distribution": lambda w: net.state_distribution(_read_order_facts(w)),
    "gold.revenue_cube": lambda w: net.revenue_cube(_read_order_lines(w)),
    "gold.seller_payouts": lambda w: seller_payouts(
        _read_order_lines(w), w.bronze.payments
    ),
    "gold.receivables_schedule": lambda w: receivables_schedule(
        w.bronze.orders, w.bronze.payments
    ),
    "gold.category_trend": lambda w: sales.category_trend(_read_order_lines(w)),
    "gold.top_products": lambda w: sales.top_products(_read_order_lines(w)),
    "gold.seller_concentration": lambda w: sales.seller_concentration(
        _read_order_lines(w)
    ),
    "gold.payment_mix": lambda w: sales.payment_mix(w.bronze.orders, w.bronze.payments),
    "gold.product_pairs": lambda w: baskets.product_pairs(_read_order_lines(w)),
    "gold.frequent_categories": lambda w: baskets.frequent_categories(
        _read_order_lines(w)
    ),
    "gold.cohort_retention": lambda w: buyers.cohort_retention(_read_order_facts(w)),
    "gold.rfm_scores": lambda w: buyers.rfm_scores(_read_order_facts(w)),
    "gold.buyers_rollup": lambda w: buyers.buyers_rollup(_read_order_facts(w)),
    "gold.route_performance": lambda w: delivery.route_performance(
        _read_order_lines(w)
    ),
    "gold.delivery_percentiles": lambda w: delivery.delivery_percentiles(
        _read_order_lines(w)
    ),
    "gold.status_funnel": lambda w: delivery.status_funnel(w.bronze.orders),
    "gold.daily_backlog": lambda w: delivery.daily_backlog(w.bronze.orders),
    "gold.scores_by_delay": lambda w: reviews.scores_by_delay(_read_order_facts(w)),
    "gold.term_scores": lambda w: reviews.term_scores(w.bronze.reviews),
    "gold.buyer_segments": lambda w: segment_buyers(
        buyers.rfm_measures(_read_order_facts(w))
    ),
    "gold.recommendations": lambda w: recommend(_read_order_lines(w)),
    "gold.complaint_topics": lambda w: complaint_topics(
        commented_reviews(w.bronze.reviews)
    ),
    "quality.null_counts": lambda w: profiles.null_counts(w.bronze),
    "quality.duplicate_keys": lambda w: profiles.duplicate_keys(w.bronze),
    "quality.identity_conflicts": lambda w: profiles.identity_conflicts(
        w.bronze.customers
    ),
    "quality.orphan_keys": lambda w: profiles.orphan_keys(w.bronze),
    "quality.load_volumes": lambda w: profiles.load_volumes(w.bronze),
    "quality.load_delays": lambda w: profiles.load_delays(w.bronze),
    "quality.column_cardinality": lambda w: sketches.column_cardinality(w.bronze),
    "quality.hot_keys": lambda w: sketches.hot_keys(w.bronze),
    "quality.rule_breaches": validate_values,
    "quality.drop_reasons": lambda w: silver_audits.drop_reasons(w.bronze),
    "quality.fanout_audit": lambda w: silver_audits.fanout_audit(w.bronze),
    "quality.payment_reconciliation": lambda w: amounts.reconcile_payments(
        w.bronze.items, w.bronze.payments
    ),
    "quality.price_outliers": lambda w: amounts.price_outliers(w.bronze.items),
    "quality.revenue_reconciliation": reconcile_revenue,
}

DERIVED_TABLES = [*_BUILD_JOBS, *_TRANSFORMS]


def build_tables(
    warehouse: Warehouse, table_names: Iterable[str], mode: str = "overwrite"
) -> None:
    """Build the given tables from `DERIVED_TABLES` sequentially."""
    for table_name in table_names:
        if table_name in _BUILD_JOBS:
            _BUILD_JOBS[table_name](warehouse, mode=mode)
        else:
            warehouse.table(*table_name.split(".")).save(
                _TRANSFORMS[table_name](warehouse), mode
            )
        log.info("%s built", table_name)
