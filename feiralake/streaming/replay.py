"""Backfill a streaming job from externally loaded bronze history."""

from collections.abc import Callable, Mapping
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feiralake.bronze.load import append_history
from feiralake.entities import LOADED_AT, Entity
from feiralake.functions.times import timestamp_ntz_literal
from feiralake.operators.rows import union_all
from feiralake.sources.warehouse import Warehouse


def replay(
    warehouse: Warehouse,
    history: Mapping[Entity, DataFrame],
    job: Callable[[Warehouse], None],
    num_periods: int = 3,
) -> None:
    """Append `history` to bronze one period at a time in ingestion order, running `job` after each.

    The job restarts between periods, which avoids processing the full history in one batch.
    """
    for period_no, period_filter in enumerate(
        _build_period_filters(history, num_periods)
    ):
        for entity, df in history.items():
            append_history(
                warehouse, entity, df.where(period_filter), f"replay-{period_no}"
            )
        job(warehouse)


def _build_period_filters(
    history: Mapping[Entity, DataFrame], num_periods: int
) -> list[Column]:
    """Build filters that split the ingestion time range into equal-length periods."""
    load_times = union_all(df.select(LOADED_AT) for df in history.values())
    min_ts, max_ts = load_times.agg(F.min(LOADED_AT), F.max(LOADED_AT)).first()
    if min_ts is None:
        return [lit(True)]
    cutoffs = [
        min_ts + (max_ts - min_ts) * i / num_periods for i in range(1, num_periods)
    ]
    cutoff_filters = [
        lit(True),
        *[col(LOADED_AT) >= timestamp_ntz_literal(cutoff) for cutoff in cutoffs],
        lit(False),
    ]
    return [
        since_start & ~since_end for since_start, since_end in pairwise(cutoff_filters)
    ]
