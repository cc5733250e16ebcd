"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    stddev_pop,
    struct,
)

from feiralake.models.fitting import build_kmeans
from feiralake.session import map_concurrently


def segment_buyers(
    rfm: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a `segment` to the output of `rfm_measures` using k-means on standardized features.

    K-means can converge to a poor local optimum, so the lowest-cost model of `num_runs` is kept.
    Segments are numbered in ascending order of spending.
    """
    features = [
        col("recency_days"),
        log("frequency"),
        log1p(greatest("monetary", lit(0))),
    ]
    stat_exprs = [struct(avg(feature), stddev_pop(feature)) for feature in features]
    row_count, *feature_stats = rfm.agg(count("*"), *stat_exprs).first()
    if row_count < 2:
        return rfm.withColumn("segment", lit(0))
    scaled_features = array(
        *[
            _standardize(feature, *stats)
            for feature, stats in zip(features, feature_stats)
        ]
    )
    features_df = rfm.withColumn("features", array_to_vector(scaled_features))
    kmeans = build_kmeans(num_segments, "segment")
    models = map_concurrently(
        rfm.sparkSession,
        lambda seed: kmeans.fit(features_df, {kmeans.seed: seed}),
        range(num_runs),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_spend = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][-1]
    )
    segment = (array_position(lit(clusters_by_spend), col("segment")) - 1).cast("int")
    return (
        best_model.transform(features_df)
        .withColumn("segment", segment)
        .drop("features")
    )


def _standardize(feature: Column, mean: float, stddev: float) -> Column:
    # Floating-point error can give a constant feature a tiny nonzero standard deviation.
    return (feature - mean) / stddev if stddev > 1e-12 else lit(0.0)
