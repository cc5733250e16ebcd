"""Helpers to fit, save and apply Spark ML models, with fallbacks for degenerate training data."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from feiralake.functions.times import utc_now
from feiralake.sources.warehouse import Warehouse

_TABLE = "table"


@dataclass(frozen=True)
class TableModel:
    """A model that keeps per-word or per-seller parameters in `table`, as they grow with the data.

    Input rows are joined to this lookup table before `pipeline` scores them.
    """

    table: DataFrame
    pipeline: PipelineModel

    def save(self, path: str) -> None:
        self.pipeline.save(path)
        self.table.write.parquet(f"{path}/{_TABLE}")


Model = PipelineModel | TableModel


def fit_or_constant(
    training: DataFrame, stages: Sequence[Estimator | Transformer], default: float
) -> PipelineModel:
    """Fit `stages` to the `label` column of `training`.

    If all labels are equal, the model predicts that label. With no rows, it predicts `default`.
    """
    min_label, max_label = training.agg(F.min("label"), F.max("label")).first()
    if min_label != max_label:
        return Pipeline(stages=list(stages)).fit(training)
    return constant_model(default if min_label is None else min_label)


def constant_model(prediction: float) -> PipelineModel:
    return PipelineModel([add_columns_stage(f"double({prediction}) AS prediction")])


def build_kmeans(num_clusters: int, output_col: str) -> KMeans:
    """Build a seeded k-means estimator that writes the cluster ID to `output_col`."""
    # Unlike the block solver, the row solver handles fewer distinct points than clusters.
    return KMeans(
        k=num_clusters,
        predictionCol=output_col,
        solver="row",
        tol=0.01,
        maxIter=40,
        seed=1,
    )


def add_columns_stage(*expressions: str) -> SQLTransformer:
    """Build a pipeline stage that adds columns from SQL expressions."""
    return SQLTransformer(statement=f"SELECT *, {', '.join(expressions)} FROM __THIS__")


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Score `df` and add the predicted probability of label 1 as `output_col`."""
    scored = model.transform(df)
    is_constant = "probability" not in scored.columns
    probability = (
        col("prediction") if is_constant else vector_to_array("probability")[1]
    )
    return scored.select(*df.columns, probability.alias(output_col))


def null_if_out_of_range(col_name: str, limit: float) -> Column:
    """Cast a column to double, replacing NaN and values outside (0, `limit`] with null."""
    value = col(col_name).cast("double")
    return when((value > 0) & (value <= limit), value)


def save_model(warehouse: Warehouse, name: str, model: Model) -> None:
    """Save a new version of a model. It becomes current only after the write completes."""
    version = f"{utc_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    model.save((warehouse.model_folder(name) / version).path)
    warehouse.ledger(f"model_{name}").finish(version)


def load_model(warehouse: Warehouse, name: str) -> Model:
    """Load the current version of a saved model."""
    versions = warehouse.ledger(f"model_{name}").finished()
    if not versions:
        raise FileNotFoundError(f"no model {name} has been stored in {warehouse.env}")
    folder = warehouse.model_folder(name) / versions[-1]
    pipeline = PipelineModel.load(folder.path)
    if folder.holds(_TABLE):
        return TableModel(
            warehouse.spark.read.parquet((folder / _TABLE).path), pipeline
        )
    return pipeline
