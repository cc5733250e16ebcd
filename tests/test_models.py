"""Evaluate the models on held-out data. Review comments in this module are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, sort_array

from feiralake.analytics.sql import RFM_MEASURES
from feiralake.entities import PRODUCTS, REVIEWS
from feiralake.models import comments, late_delivery, queries
from feiralake.models.fitting import load_model, save_model
from feiralake.models.forecast import forecast_demand
from feiralake.models.recommendations import PRIOR_VOTES, recommend
from feiralake.models.segments import segment_buyers
from feiralake.session import map_concurrently
from feiralake.silver.order_lines import order_lines
from feiralake.silver.sql import ORDER_FACTS, ORDER_LINES, latest_records_sql
from feiralake.sources.snapshot import read_bronze
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    executed_plan,
    run_sql,
)
from tests.snapshots import make_bronze_table, load_day, make_rows

BEFORE_CUTOFF = "order_purchase_timestamp < DATE '2024-09-01'"
REVIEW_COLUMNS = "review_id order_id review_score review_comment_message"

# Query -> (reference SQL for all but the last column, predicate the last column must satisfy).
SCORED_ROWS = {
    queries.predict_late_delivery: (
        f"""SELECT order_id, delay_days > 0 AS is_late FROM ({ORDER_FACTS})
        WHERE NOT {BEFORE_CUTOFF} AND delay_days IS NOT NULL""",
        "late_probability BETWEEN 0 AND 1",
    ),
    queries.predict_freight_value: (
        f"""SELECT order_id, order_item_id, freight_value FROM ({ORDER_LINES})
        WHERE NOT {BEFORE_CUTOFF} AND freight_value >= 0""",
        "predicted_freight BETWEEN 0 AND 1e12",
    ),
    queries.predict_low_review: (
        rf"""SELECT review_id, order_id,
            if(review_score BETWEEN 1 AND 5, review_score <= 2, NULL) AS is_low
        FROM ({latest_records_sql(REVIEWS)})
        WHERE regexp_matches(concat(review_comment_title, review_comment_message), '\pL')
            AND (is_low IS NOT NULL AND review_creation_date < DATE '2024-09-01') IS NOT TRUE""",
        "low_probability BETWEEN 0 AND 1",
    ),
    queries.impute_product_category: (
        f"""SELECT product_id, product_category_name,
            CASE WHEN product_category_name IS NULL THEN 'missing'
                WHEN md5(product_id)[1] IN ('0', '1', '2', '3') THEN 'test'
                ELSE 'train' END AS split_name
        FROM ({latest_records_sql(PRODUCTS)})""",
        "predicted_category IS NOT NULL",
    ),
    queries.customer_segments: (RFM_MEASURES, "segment BETWEEN 0 AND 4"),
    queries.forecast_category_demand: (
        f"""SELECT product_category_name, DATE '2024-09-02' + 7 * ahead::INT AS week_start,
            count(*) FILTER (date_trunc('week', order_purchase_timestamp) = week_start)
                AS actual_units
        FROM ({ORDER_LINES}), range(8) AS weeks(ahead) WHERE product_category_name IS NOT NULL
        GROUP BY 1, 2 HAVING min(order_purchase_timestamp) < DATE '2024-09-02'""",
        "forecast_units BETWEEN 0 AND 1e12",
    ),
}


def run_and_validate_query(spark, query, data_dir) -> pd.DataFrame:
    """Run the query, validate its rows and predictions, and return a pandas DataFrame."""
    expected_sql, condition = SCORED_ROWS[query]
    result = query(spark, data_dir)
    assert_matches_sql(result.select(result.columns[:-1]), expected_sql, data_dir)
    assert result.where(f"({condition}) IS NOT TRUE").isEmpty()
    return result.toPandas()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positive_ranks = scores.rank()[labels.astype(bool)]
    count = len(positive_ranks)
    return (positive_ranks.sum() - count * (count + 1) / 2) / (
        count * (len(scores) - count)
    )


def test_late_orders_rank_above_on_time_orders(spark, marketplace):
    orders = run_and_validate_query(spark, queries.predict_late_delivery, marketplace)
    assert area_under_roc(orders.is_late, orders.late_probability) > 0.75


def test_freight_predictions_beat_median_baseline(spark, marketplace):
    lines = run_and_validate_query(spark, queries.predict_freight_value, marketplace)
    median_sql = f"""SELECT median(freight_value) FROM ({ORDER_LINES})
        WHERE {BEFORE_CUTOFF} AND freight_value >= 0"""
    actual = lines.freight_value.astype(float)
    baseline = float(run_sql(median_sql, marketplace)[0][0])
    assert (actual - lines.predicted_freight).abs().mean() < 0.6 * (
        actual - baseline
    ).abs().mean()


def test_low_review_auc_exceeds_threshold(spark, marketplace):
    reviews = run_and_validate_query(
        spark, queries.predict_low_review, marketplace
    ).dropna()
    assert area_under_roc(reviews.is_low, reviews.low_probability) > 0.95


def test_imputed_categories_beat_majority_class_baseline(spark, marketplace):
    products = run_and_validate_query(
        spark, queries.impute_product_category, marketplace
    )
    train_labels = products[products.split_name == "train"].product_category_name
    test = products[products.split_name == "test"]
    assert set(products.predicted_category) <= set(train_labels)
    baseline_accuracy = (test.product_category_name == train_labels.mode()[0]).mean()
    assert (
        test.product_category_name == test.predicted_category
    ).mean() > baseline_accuracy + 0.4


def test_segments_have_low_within_cluster_variance(spark, marketplace):
    customers = run_and_validate_query(spark, queries.customer_segments, marketplace)
    log_spend = np.log1p(customers.monetary.astype(float).clip(lower=0))
    points = np.column_stack(
        [customers.recency_days, np.log(customers.frequency), log_spend]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(customers.segment) == set(range(5))
    centroids = np.array(
        [points[customers.segment == i].mean(axis=0) for i in range(5)]
    )
    assert list(centroids[:, -1]) == sorted(centroids[:, -1])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == customers.segment).mean() > 0.98
    assert ((points - centroids[customers.segment]) ** 2).sum() < 0.3 * (
        points**2
    ).sum()


def test_forecast_beats_trailing_eight_week_mean(spark, marketplace):
    forecast = run_and_validate_query(
        spark, queries.forecast_category_demand, marketplace
    )
    mean_sql = f"""SELECT product_category_name, count(*) / 8 FROM ({ORDER_LINES})
        WHERE order_purchase_timestamp::DATE BETWEEN '2024-07-08' AND '2024-09-01' GROUP BY 1"""
    baseline = forecast.product_category_name.map(
        dict(run_sql(mean_sql, marketplace))
    ).fillna(0)
    error = (forecast.actual_units - forecast.forecast_units).abs().sum()
    assert error < (forecast.actual_units - baseline).abs().sum()


@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_edge_case_or_missing_values_do_not_drop_rows(spark, request, data):
    data_dir = request.getfixturevalue(data)
    map_concurrently(
        spark, lambda query: run_and_validate_query(spark, query, data_dir), SCORED_ROWS
    )


def load_purchases(data_dir, condition):
    rows = run_sql(
        f"""SELECT DISTINCT customer_unique_id, product_id FROM ({ORDER_LINES})
        WHERE {condition} AND customer_unique_id IS NOT NULL AND product_id IS NOT NULL""",
        data_dir,
    )
    purchases = defaultdict(set)
    for customer, product in rows:
        purchases[customer].add(product)
    return purchases, Counter(product for _, product in rows)


def test_recommendations_match_brute_force_scoring(spark, snapshot, tmp_path):
    purchases, buyer_counts = load_purchases(snapshot, BEFORE_CUTOFF)
    shares = {
        product: count / buyer_counts.total() for product, count in buyer_counts.items()
    }

    def select_top_k(products, votes, k):
        def score(product):
            return (votes[product] + PRIOR_VOTES * shares[product]) * math.sqrt(
                shares[product]
            )

        return sorted(sorted(products), key=score, reverse=True)[:k]

    cooccurrences, expected = defaultdict(Counter), []
    for purchased in purchases.values():
        for product in purchased:
            cooccurrences[product].update(
                set(select_top_k(purchased, Counter(), 5)) - {product}
            )
    neighbors = {
        product: Counter(
            {other: votes[other] for other in select_top_k(votes, votes, 30)}
        )
        for product, votes in cooccurrences.items()
    }
    for customer, purchased in purchases.items():
        recommended = select_top_k(
            buyer_counts.keys() - purchased,
            sum(map(neighbors.get, purchased), Counter()),
            10,
        )
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(recommended, start=1)
        ]
    for table in ("raw_customers", "raw_orders", "raw_orders_items"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{snapshot}/{table}.parquet")
    assert_rows_equal(queries.recommend_products(spark, str(tmp_path)), expected)


def test_recommendations_beat_popularity_baseline(spark, marketplace):
    purchases, buyer_counts = load_purchases(marketplace, BEFORE_CUTOFF)
    holdout, _ = load_purchases(marketplace, f"NOT {BEFORE_CUTOFF}")
    popular = sorted(sorted(buyer_counts), key=buyer_counts.get, reverse=True)
    baseline_hits = sum(
        not holdout[customer].isdisjoint(
            [product for product in popular if product not in purchased][:10]
        )
        for customer, purchased in purchases.items()
    )
    rows = queries.recommend_products(spark, marketplace).collect()
    hits = {customer for customer, _, product in rows if product in holdout[customer]}
    assert len(hits) > 1.3 * baseline_hits


def test_delivery_timestamps_do_not_leak_into_features(spark, awkward):
    lines = order_lines(read_bronze(spark, awkward))
    delivery_columns = ("order_delivered_carrier_date", "order_delivered_customer_date")
    shifted = lines.withColumns(
        {name: col(name) + timedelta(days=40) for name in delivery_columns}
    )
    features = late_delivery.order_features(lines).drop("is_late").collect()
    assert_rows_equal(late_delivery.order_features(shifted).drop("is_late"), features)


def test_slow_second_seller_increases_late_probability(spark):
    def make_lines(order_id, delivered_at, *sellers):
        return [
            (order_id, load_day(0), load_day(200), delivered_at, "SP", "SP", seller)
            for seller in sellers
        ]

    train_rows = [
        line
        for n in range(40)
        for line in make_lines(f"late{n}", load_day(300), "quick", "slow")
    ]
    train_rows += [
        line
        for n in range(40)
        for line in make_lines(f"fine{n}", load_day(5), "quick", "steady")
    ]
    test_rows = make_lines("risky", None, "quick", "slow") + make_lines(
        "safe", None, "quick", "steady"
    )
    df = spark.createDataFrame(
        train_rows + test_rows, ["order_id", *late_delivery.INPUTS]
    )
    orders = late_delivery.order_features(df)
    scored = late_delivery.score_late_delivery(
        late_delivery.fit_late_delivery(orders), orders
    )
    probabilities = {row.order_id: row.late_probability for row in scored.collect()}
    assert probabilities["risky"] > probabilities["safe"] + 0.2


def test_reloaded_model_scores_case_insensitively(spark, warehouse):
    def make_reviews(*samples):
        rows = [(f"r{i}", "o", score, text) for i, (score, text) in enumerate(samples)]
        return comments.commented_reviews(
            make_bronze_table(spark, REVIEWS, make_rows(REVIEW_COLUMNS, *rows))
        )

    with pytest.raises(FileNotFoundError):
        load_model(warehouse, "mood")
    single_class = [(1, "péssimo")] * 5
    only_rare_words = [(1, "mau"), (5, "bom")]
    for training in (single_class, only_rare_words, [(1, "péssimo"), (5, "ótimo")] * 5):
        save_model(warehouse, "mood", comments.fit_low_review(make_reviews(*training)))
    unseen = make_reviews(
        (None, "Péssimo!"), (None, "PÉSSIMO"), (None, "ótimo"), (None, "inédito")
    )
    scored = comments.score_low_review(load_model(warehouse, "mood"), unseen).orderBy(
        "review_id"
    )
    negative, uppercase, positive, unknown = (
        row.low_probability for row in scored.collect()
    )
    assert negative == uppercase > unknown > positive


def test_forecast_follows_linear_trend_and_ignores_future_data(spark):
    start = datetime(2024, 9, 2)
    weekly_units = {week: 30 + week for week in range(-20, 0)} | {1: 500}
    lines = [
        ("toys", start + timedelta(weeks=week))
        for week in Counter(weekly_units).elements()
    ]
    schema = "product_category_name string, order_purchase_timestamp timestamp_ntz"
    df = spark.createDataFrame(
        [*lines, ("new", start), (None, start), ("toys", None)], schema
    )
    assert_rows_equal(
        forecast_demand(df, start.date(), weeks=2),
        [("toys", date(2024, 9, 2), 0, 30.0), ("toys", date(2024, 9, 9), 500, 31.0)],
    )


def test_first_week_forecast_is_independent_of_horizon(spark):
    start = datetime(2024, 9, 2)
    lines = [("toys", start - timedelta(weeks=week)) for week in (1, 1, 1, 2, 2, 3)]
    schema = "product_category_name string, order_purchase_timestamp timestamp_ntz"
    for weeks in (1, 8):
        forecast = forecast_demand(
            spark.createDataFrame(lines, schema), start.date(), weeks
        )
        assert forecast.orderBy("week_start").first().forecast_units == pytest.approx(4)


def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark):
    rows = [(0, 1, -5.0)] * 4 + [(9, 1, 0.0)] * 4
    customers = spark.createDataFrame(
        rows, "recency_days int, frequency long, monetary double"
    )
    profiles = segment_buyers(customers).distinct().collect()
    assert len(profiles) == len({profile.segment for profile in profiles}) == 2


def test_synthetic_complaint_topics_are_recovered(spark):
    vocabularies = {
        "delay": ["entrega", "atrasada", "demorou", "prazo"],
        "damage": ["caixa", "quebrada", "rachado", "amassado"],
        "billing": ["cobrança", "duplicada", "estorno", "cartão"],
    }
    rng = random.Random(5)
    rows = [
        (f"r{i}", topic, 1, "o que " + " e ".join(rng.sample(terms, 3)))
        for topic, terms in vocabularies.items()
        for i in range(30)
    ]
    rows += [
        ("happy", "o", 5, "entrega ótima"),
        ("mute", "o", 1, "😡"),
        ("unscored", "o", 0, "x"),
    ]
    reviews = comments.commented_reviews(
        make_bronze_table(spark, REVIEWS, make_rows(REVIEW_COLUMNS, *rows))
    )
    topics = comments.complaint_topics(reviews, topics=3, terms=4)
    actual = topics.select(
        "order_id", "topic_reviews", sort_array("topic_terms")
    ).distinct()
    assert_rows_equal(
        actual, [(topic, 30, sorted(terms)) for topic, terms in vocabularies.items()]
    )


def test_rare_recurring_complaints_get_separate_topics(spark):
    texts = ["atraso"] * 1500 + ["ferrugem"] * 3 + ["mofo"] * 2
    rows = [(f"r{i}", "o", 1, text) for i, text in enumerate(texts)]
    reviews = comments.commented_reviews(
        make_bronze_table(spark, REVIEWS, make_rows(REVIEW_COLUMNS, *rows))
    )
    topics = comments.complaint_topics(reviews, topics=3).select(
        "topic_reviews", "topic_terms"
    )
    assert_rows_equal(
        topics.distinct(), [(1500, ["atraso"]), (3, ["ferrugem"]), (2, ["mofo"])]
    )


@pytest.mark.parametrize("data", ["marketplace", "awkward", "empty"])
def test_every_complaint_gets_one_topic(spark, request, data):
    data_dir = request.getfixturevalue(data)
    complaints_sql = rf"""SELECT review_id, order_id FROM ({latest_records_sql(REVIEWS)})
        WHERE review_score IN (1, 2)
            AND regexp_matches(concat(review_comment_title, review_comment_message), '\pL')"""
    topics = queries.review_complaint_topics(spark, data_dir)
    assert_matches_sql(
        topics.dropna().select("review_id", "order_id"), complaints_sql, data_dir
    )


def test_recommendations_shuffle_on_numeric_keys_and_handle_heavy_buyers(spark):
    products = [f"p{i:04}" for i in range(2600)]
    purchases = [("large", product) for product in products[:2500]]
    purchases += [("small", product) for product in products[2500:]]
    result = recommend(
        spark.createDataFrame(purchases, ["customer_unique_id", "product_id"])
    )
    shuffles = re.findall(r"Exchange hashpartitioning\(.*", executed_plan(result))
    assert shuffles and not re.search(
        "customer_unique_id|product_id", "".join(shuffles)
    )
    offsets = {"large": 2500, "small": 0}
    expected = [
        (customer, n + 1, products[offset + n])
        for customer, offset in offsets.items()
        for n in range(10)
    ]
    assert_rows_equal(result, expected)


def test_features_are_deduplicated_without_hash_aggregate_on_kind(spark):
    sellers = [("SP", "one"), ("SP", "one"), ("SP", "other"), (None, None)]
    lines = [
        ("order", load_day(0), load_day(200), load_day(5), "SP", *seller)
        for seller in sellers
    ]
    df = spark.createDataFrame(lines, ["order_id", *late_delivery.INPUTS])
    features = late_delivery.order_features(df)
    assert not re.search(r"HashAggregate\(keys=\[[^]]*kind#", executed_plan(features))
    assert_rows_equal(
        features.where("kind = 'route'").select("value"), [("SP>SP",), (None,)]
    )
    assert features.count() == features.distinct().count() == 11
