"""Text models for review comments: low-score classification and complaint topic clustering."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    sort_array,
    struct,
    upper,
    when,
)

from feiralake.entities import REVIEWS
from feiralake.functions.measures import has_low_score, has_valid_score, zero_if_null
from feiralake.functions.text import review_text, tokenize_words
from feiralake.models.fitting import (
    TableModel,
    add_columns_stage,
    build_kmeans,
    with_probability,
)
from feiralake.operators.joins import lookup_join
from feiralake.operators.ranking import ranking_order, top_k_per_group
from feiralake.operators.rows import count_rows, latest_per_key, drop_null_rows
from feiralake.session import materialize

LOW_REVIEW = "low_review"


def commented_reviews(reviews: DataFrame) -> DataFrame:
    """Return each review's latest version if it has `words`. `is_low` is null for invalid scores."""
    latest = latest_per_key(reviews, REVIEWS.key).where(review_text().rlike(r"\p{L}"))
    return latest.select(
        *REVIEWS.key,
        "review_creation_date",
        when(has_valid_score(), has_low_score()).alias("is_low"),
        # Converting via uppercase also case-folds equivalents such as the German sharp s and 'ss'.
        tokenize_words(upper(lower(review_text()))).alias("words"),
    )


def fit_low_review(comments: DataFrame, pseudocount: float = 5.0) -> TableModel:
    """Fit naive Bayes word weights on the `commented_reviews` that have a valid score.

    The vocabulary is not pruned. Each word is smoothed with `pseudocount` extra occurrences at the
    overall class ratio, which shrinks the weights of rare words toward zero.
    """
    training = drop_null_rows(comments, ["is_low"])
    count_exprs = [
        count_if("is_low").alias("low"),
        count_if(~col("is_low")).alias("high"),
    ]
    word_counts = materialize(
        _explode_words(training).groupBy("word").agg(*count_exprs)
    )
    low_reviews, high_reviews = (
        count + 1 for count in training.agg(*count_exprs).first()
    )
    low_words, high_words = word_counts.agg(
        zero_if_null(F.sum("low")) + 1, zero_if_null(F.sum("high")) + 1
    ).first()
    smoothing = pseudocount / (low_words + high_words)
    likelihood_ratio = (col("low") / low_words + smoothing) / (
        col("high") / high_words + smoothing
    )
    # Cast to decimal so that sums do not depend on row order.
    weights = word_counts.select(
        "word", log(likelihood_ratio).cast("decimal(12,9)").alias("weight")
    )
    log_odds = f"double(evidence) + double({math.log(low_reviews / high_reviews)})"
    sigmoid_stage = add_columns_stage(f"1 / (1 + exp(-({log_odds}))) AS prediction")
    return TableModel(weights, PipelineModel([sigmoid_stage]))


def score_low_review(model: TableModel, comments: DataFrame) -> DataFrame:
    weighted_words = lookup_join(_explode_words(comments), model.table, "word", "left")
    total_weight = zero_if_null(F.sum("weight")).alias("evidence")
    reviews = weighted_words.groupBy(*REVIEWS.key, "is_low").agg(total_weight)
    return with_probability(model.pipeline, reviews, "low_probability").drop("evidence")


def _explode_words(comments: DataFrame) -> DataFrame:
    word = explode_outer(array_distinct("words")).alias("word")
    return comments.select(*REVIEWS.key, "is_low", word)


def complaint_topics(
    comments: DataFrame, topics: int = 8, terms: int = 5, num_features: int = 2**18
) -> DataFrame:
    """Cluster the low-scoring `commented_reviews` into topics by text similarity.

    Each review gets a `topic`, the topic's size as `topic_reviews`, and the `topic_terms` that
    distinguish it from other complaints. Comments are too short to mix several topics, so they are
    clustered by the cosine similarity of their TF-IDF vectors. The vocabulary is not pruned: words
    are hashed into `num_features` dimensions, which should exceed the number of recurring words.
    """
    stop_words = lit(StopWordsRemover.loadDefaultStopWords("portuguese"))
    complaints = materialize(
        comments.where("is_low").select(
            *REVIEWS.key, array_except("words", stop_words).alias("words")
        )
    )
    num_complaints = complaints.count()
    if num_complaints < 2:
        clustered = complaints.withColumn("topic", lit(0))
    else:
        stages = [
            HashingTF(inputCol="words", outputCol="counts", numFeatures=num_features),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
            build_kmeans(topics, "topic"),
        ]
        model = Pipeline(stages=stages).fit(complaints)
        clustered = materialize(
            model.transform(complaints).select(*complaints.columns, "topic")
        )
    # Safe to broadcast: there is one row per topic, regardless of the input size.
    topic_summaries = broadcast(_describe_topics(clustered, num_complaints, terms))
    enriched = clustered.join(topic_summaries, "topic")
    return enriched.select(*REVIEWS.key, "topic", "topic_reviews", "topic_terms")


def _describe_topics(
    clustered: DataFrame, num_complaints: int, terms: int
) -> DataFrame:
    """Return each topic's size and its most overrepresented words relative to all complaints."""
    topic_sizes = count_rows(clustered, ["topic"], "topic_reviews")
    word_counts = count_rows(
        clustered.withColumn("word", explode("words")), ["topic", "word"], "uses"
    )
    overall_frequency = F.sum("uses").over(Window.partitionBy("word")) / num_complaints
    scored = word_counts.join(topic_sizes, "topic").withColumn(
        "excess", col("uses") / col("topic_reviews") - overall_frequency
    )
    top_terms = top_k_per_group(
        scored, ["topic"], ranking_order("excess", ["word"]), terms
    )
    sorted_terms = sort_array(collect_list(struct("rank", "word")))["word"]
    summaries = topic_sizes.join(
        top_terms.groupBy("topic").agg(sorted_terms.alias("terms")), "topic", "left"
    )
    return summaries.withColumn("topic_terms", coalesce("terms", array())).drop("terms")
