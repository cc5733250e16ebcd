"""Forecast weekly unit sales per category.

A single category's sales are too noisy to estimate a trend from. Its level is therefore its mean
over recent weeks, and its growth follows the marketplace-wide trend.
"""

from datetime import date
from itertools import combinations
from statistics import mean, median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    inline,
    lit,
    struct,
    when,
)

from feiralake.entities import CATEGORY, PURCHASED_AT
from feiralake.functions.measures import zero_if_null
from feiralake.functions.times import day_of
from feiralake.operators.rows import count_rows, drop_null_rows
from feiralake.session import materialize


def forecast_demand(
    order_lines: DataFrame,
    start_date: date,
    weeks: int = 8,
    level_weeks: int = 26,
    trend_weeks: int = 52,
) -> DataFrame:
    """Return forecast and actual units for `weeks` weeks from `start_date`, which must be a Monday.

    The forecast uses only order lines purchased before `start_date`.
    """
    if start_date.weekday() != 0:
        raise ValueError(f"weeks start on Monday, which {start_date} is not")
    week = floor(datediff(day_of(PURCHASED_AT), lit(start_date)) / 7)
    valid_lines = drop_null_rows(
        order_lines.withColumn("week", week), [CATEGORY, "week"]
    )
    weekly_sales = materialize(count_rows(valid_lines, [CATEGORY, "week"], "units"))
    trend_factors = _forecast_market_trend(
        weekly_sales, weeks, level_weeks, trend_weeks
    )

    def sum_units_between(first: int, last: int) -> Column:
        return zero_if_null(F.sum(when(col("week").between(first, last), col("units"))))

    forecasts = [
        struct(
            date_add(lit(start_date), 7 * step).alias("week_start"),
            sum_units_between(step, step).alias("actual_units"),
            (sum_units_between(-level_weeks, -1) * factor).alias("forecast_units"),
        )
        for step, factor in enumerate(trend_factors)
    ]
    return (
        weekly_sales.groupBy(CATEGORY)
        .agg(F.min("week").alias("first_week"), array(*forecasts).alias("outlook"))
        .where(col("first_week") < 0)
        .select(CATEGORY, inline("outlook"))
    )


def _forecast_market_trend(
    weekly_sales: DataFrame, weeks: int, level_weeks: int, trend_weeks: int
) -> list[float]:
    """Forecast weekly marketplace units as a fraction of the total over the last `level_weeks`.

    The trend is the median pairwise slope of weekly totals (Theil-Sen), which is robust to spikes.
    """
    recent = weekly_sales.where(col("week").between(-trend_weeks, -1))
    totals = dict(recent.groupBy("week").agg(F.sum("units")).collect())
    history = [
        (week, totals.get(week, 0)) for week in range(min(totals, default=-1), 0)
    ]
    slopes = [(y2 - y1) / (x2 - x1) for (x1, y1), (x2, y2) in combinations(history, 2)]
    slope = median(slopes or [0.0])
    level_times, level_units = zip(*history[-level_weeks:])
    forecasts = (
        mean(level_units) + slope * (step - mean(level_times)) for step in range(weeks)
    )
    return [max(units, 0.0) / max(sum(level_units), 1) for units in forecasts]
