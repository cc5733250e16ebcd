"""Model training on warehouse tables and batch scoring into the gold layer."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from feiralake.models import categories, comments, freight, late_delivery
from feiralake.models.fitting import Model, load_model, save_model
from feiralake.models.forecast import forecast_demand
from feiralake.session import materialize
from feiralake.silver.order_lines import ORDER_LINES
from feiralake.sources.warehouse import Warehouse


class ModelSpec(NamedTuple):
    features: Callable[[Warehouse], DataFrame]
    fit: Callable[[DataFrame], Model]
    apply: Callable[[Model, DataFrame], DataFrame]


MODELS = {
    late_delivery.LATE_DELIVERY: ModelSpec(
        lambda w: late_delivery.order_features(w.read("silver", ORDER_LINES)),
        late_delivery.fit_late_delivery,
        late_delivery.score_late_delivery,
    ),
    freight.FREIGHT: ModelSpec(
        lambda w: freight.parcel_features(w.read("silver", ORDER_LINES), w.bronze),
        freight.fit_freight,
        freight.quote_freight,
    ),
    comments.LOW_REVIEW: ModelSpec(
        lambda w: comments.commented_reviews(w.bronze.reviews),
        comments.fit_low_review,
        comments.score_low_review,
    ),
    categories.PRODUCT_CATEGORY: ModelSpec(
        lambda w: categories.product_features(w.bronze.products),
        categories.fit_categories,
        categories.suggest_categories,
    ),
}


def train(warehouse: Warehouse, name: str) -> None:
    """Fit one of `MODELS` and save it as the current version."""
    spec = MODELS[name]
    save_model(warehouse, name, spec.fit(materialize(spec.features(warehouse))))


def score(warehouse: Warehouse, name: str) -> DataFrame:
    """Score with the saved model, then overwrite and return the gold table `<name>_predictions`."""
    spec = MODELS[name]
    predictions = spec.apply(load_model(warehouse, name), spec.features(warehouse))
    return warehouse.publish("gold", f"{name}_predictions", predictions)


def build_demand_forecast(warehouse: Warehouse, start: date) -> DataFrame:
    """Overwrite and return the gold table `demand_forecast`, with weekly forecasts from `start`."""
    forecast = forecast_demand(warehouse.read("silver", ORDER_LINES), start)
    return warehouse.publish("gold", "demand_forecast", forecast)
