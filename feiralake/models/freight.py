"""Predict an item's freight cost from its weight, dimensions and route."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, greatest, lit, log1p

from feiralake.entities import ITEMS, PRODUCTS, PURCHASED_AT, Bronze
from feiralake.functions.measures import zero_if_null
from feiralake.models.fitting import fit_or_constant, null_if_out_of_range
from feiralake.silver.order_lines import with_latest_attributes

FREIGHT = "freight"

# Order line columns retained in the model input.
INPUT_COLUMNS = [
    *ITEMS.key,
    PURCHASED_AT,
    "freight_value",
    "seller_state",
    "customer_state",
]

_DIMENSION_COLUMNS = ["product_length_cm", "product_height_cm", "product_width_cm"]
_LOCATION_FEATURES = ["seller_state", "customer_state", "route"]
_NUMERIC_FEATURES = [
    "billed_kilos",
    "log_billed_kilos",
    "unweighed",
    "unmeasured",
    "within_state",
]

# Values above one tonne or ten metres are data entry errors and are treated as missing.
_MAX_GRAMS = 1e6
_MAX_CENTIMETRES = 1e3
# Standard volumetric weight divisor that carriers use to bill light, bulky parcels.
_LITRES_PER_KILO = 6


def parcel_features(order_lines: DataFrame, bronze: Bronze) -> DataFrame:
    """Return each order line with its freight cost, route and billable weight features."""
    parcels = with_latest_attributes(
        order_lines, bronze, PRODUCTS, ["product_weight_g", *_DIMENSION_COLUMNS]
    )
    weight_kg = null_if_out_of_range("product_weight_g", _MAX_GRAMS) / 1000
    length, height, width = (
        null_if_out_of_range(c, _MAX_CENTIMETRES) for c in _DIMENSION_COLUMNS
    )
    volume_litres = length * height * width / 1000
    billable_kg = zero_if_null(greatest(weight_kg, volume_litres / _LITRES_PER_KILO))
    within_state = coalesce(col("seller_state") == col("customer_state"), lit(False))
    return parcels.select(
        *INPUT_COLUMNS,
        concat("seller_state", lit(">"), "customer_state").alias("route"),
        billable_kg.alias("billed_kilos"),
        log1p(billable_kg).alias("log_billed_kilos"),
        weight_kg.isNull().alias("unweighed"),
        volume_litres.isNull().alias("unmeasured"),
        within_state.alias("within_state"),
    )


def fit_freight(parcels: DataFrame) -> PipelineModel:
    """Fit a linear regression with per-route effects in a single pass over `parcel_features`."""
    training = parcels.where(col("freight_value") >= 0)
    stages = [
        FeatureHasher(
            inputCols=_LOCATION_FEATURES, outputCol="places", numFeatures=1024
        ),
        VectorAssembler(inputCols=[*_NUMERIC_FEATURES, "places"], outputCol="features"),
        LinearRegression(solver="normal", regParam=0.002, standardization=False),
    ]
    return fit_or_constant(
        training.withColumn("label", expr("double(freight_value)")), stages, 0
    )


def quote_freight(model: PipelineModel, parcels: DataFrame) -> DataFrame:
    prediction = greatest("prediction", lit(0.0)).alias("predicted_freight")
    return model.transform(parcels).select(
        "order_id", "order_item_id", "freight_value", prediction
    )
