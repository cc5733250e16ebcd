"""Value validation rules. Invalid rows are copied to quarantine; bronze is left unchanged."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from feiralake.entities import ITEMS, ORDERS, PAYMENTS, REVIEWS, Entity
from feiralake.functions.measures import has_valid_score
from feiralake.operators.rows import union_all
from feiralake.session import map_concurrently
from feiralake.silver.orders import MILESTONES
from feiralake.sources.warehouse import Warehouse


def value_rules() -> dict[Entity, dict[str, Column]]:
    """Return each entity's violation conditions by rule name. Nulls never violate a rule."""
    out_of_order = lit(False)
    for earlier, later in combinations(MILESTONES, 2):
        out_of_order |= col(later) < col(earlier)
    return {
        ORDERS: {"milestones_out_of_order": out_of_order},
        ITEMS: {
            "price_not_positive": col("price") <= 0,
            "freight_negative": col("freight_value") < 0,
        },
        PAYMENTS: {
            "payment_negative": col("payment_value") < 0,
            "installments_below_one": col("payment_installments") < 1,
        },
        REVIEWS: {"score_out_of_range": ~has_valid_score()},
    }


def find_rule_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Return rows that violate any of `rules`, listing the violated rules in `broken_rules`."""
    violated_rules = [when(condition, name) for name, condition in rules.items()]
    invalid_rows = df.where(coalesce(*violated_rules).isNotNull())
    return invalid_rows.withColumn(
        "broken_rules", array_compact(array(*violated_rules))
    )


def validate_values(warehouse: Warehouse) -> DataFrame:
    """Overwrite the `invalid_<entity>` quarantine tables and count violations by rule and order."""
    rules = value_rules()

    def quarantine_invalid_rows(entity: Entity) -> DataFrame:
        invalid_rows = find_rule_violations(
            warehouse.bronze.read(entity), rules[entity]
        )
        return warehouse.publish(
            "quarantine", f"invalid_{entity.name}", invalid_rows
        ).select(
            lit(entity.name).alias("table_name"),
            explode("broken_rules").alias("rule_name"),
            "order_id",
        )

    violations = union_all(
        map_concurrently(warehouse.spark, quarantine_invalid_rows, rules)
    )
    return violations.groupBy(violations.columns).agg(count("*").alias("bad_rows"))
