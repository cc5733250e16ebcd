"""Predict product categories from measurements, so that uncategorized revenue can be attributed."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, isnull, log, md5, when

from feiralake.entities import CATEGORY, PRODUCTS
from feiralake.functions.measures import zero_if_null
from feiralake.models.fitting import add_columns_stage, null_if_out_of_range
from feiralake.operators.rows import latest_per_key

PRODUCT_CATEGORY = "product_category"

_MEASUREMENT_COLUMNS = PRODUCTS.columns[2:]


def product_features(products: DataFrame) -> DataFrame:
    """Return the latest record for each product, with log-transformed measurements.

    `split_name` is 'missing' for products without a category. A quarter of the others, selected by
    a hash of the ID, are held out as 'test', and the rest are 'train'.
    """
    split = (
        when(isnull(CATEGORY), "missing")
        .when(md5("product_id") < "4", "test")
        .otherwise("train")
    )
    log_features = [
        log(null_if_out_of_range(name, limit=1e9)).alias(name)
        for name in _MEASUREMENT_COLUMNS
    ]
    latest = latest_per_key(products, PRODUCTS.key)
    return latest.select(
        "product_id", CATEGORY, split.alias("split_name"), *log_features
    )


def fit_categories(products: DataFrame) -> PipelineModel:
    """Fit Gaussian naive Bayes on the 'train' split, imputing missing values with the mean."""
    training = products.where(col("split_name") == "train")
    row_count, *means = training.agg(
        count("*"), *[zero_if_null(avg(c)) for c in _MEASUREMENT_COLUMNS]
    ).first()
    if row_count == 0:
        return PipelineModel([add_columns_stage("string(NULL) AS predicted_category")])
    impute_exprs = {
        f"filled_{c}": f"coalesce({c}, {mean}D)"
        for c, mean in zip(_MEASUREMENT_COLUMNS, means)
    }
    indexer = StringIndexer(inputCol=CATEGORY, outputCol="label").fit(training)
    stages = [
        add_columns_stage(
            *[f"{expr} AS {name}" for name, expr in impute_exprs.items()]
        ),
        VectorAssembler(inputCols=list(impute_exprs), outputCol="features"),
        NaiveBayes(modelType="gaussian", probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(indexer.transform(training))


def suggest_categories(model: PipelineModel, products: DataFrame) -> DataFrame:
    predictions = model.transform(products)
    return predictions.select(
        "product_id", CATEGORY, "split_name", "predicted_category"
    )
