"""Join the order and payment streams to identify sales that were not paid on time.

An order event records that an order was ingested with a sold status. It matches the order's
payments ingested from `MATCH_LOOKBACK` before to `MATCH_LOOKAHEAD` after the event.

Spark's native stream-stream join would keep all of an order's payments in one state partition.
Instead, both streams are buffered in a table. Once both have advanced past an event's window, the
event is matched with a batch join, which can split skewed keys.
"""

from bisect import bisect_left
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
)

from feiralake.entities import LOADED_AT, ORDERS, PAYMENTS
from feiralake.functions.times import to_microseconds, timestamp_ntz_literal
from feiralake.operators.joins import null_safe_join
from feiralake.operators.rows import drop_null_rows
from feiralake.session import materialize
from feiralake.silver.orders import is_sold
from feiralake.sources.ledger import Ledger
from feiralake.sources.warehouse import Warehouse
from feiralake.streaming.core import BATCH_NO, append_batch, run_job, stream_bronze

PAYMENT_MATCHES = "order_payment_matches"
ARRIVALS = "order_payment_arrivals"

MATCH_LOOKBACK = timedelta(days=30)
MATCH_LOOKAHEAD = timedelta(days=3)

_ORDER_EVENT_KEYS = ["order_id", "order_loaded_at"]
_ORDER_PERIOD_KEYS = ["order_id", "period"]
_PAYMENT_COLUMNS = ["payment_sequential", "payment_type", "payment_value"]


def match_payments(
    warehouse: Warehouse, interval: str | None = None, days_per_batch: int | None = None
) -> None:
    """Append each order event with its payments (nulls if unmatched) once its window closes.

    Either stream may lag behind the other. Out-of-order payments are not matched to events that
    have already been finalized.
    """
    matches, arrivals = (
        warehouse.table("silver", name) for name in (PAYMENT_MATCHES, ARRIVALS)
    )
    ledger = warehouse.ledger(PAYMENT_MATCHES)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        append_batch(arrivals, batch_df, batch_no)
        buffered_df = arrivals.read()
        is_new = col(BATCH_NO) == batch_no
        min_load_times, max_load_times = _get_load_time_bounds(
            buffered_df.where(is_new)
        )
        prev_progress = _get_stream_progress(ledger, batch_no)
        progress = prev_progress | {
            name: max(ts, prev_progress.get(name, ts))
            for name, ts in max_load_times.items()
        }
        # Late order events that arrive behind the watermark are finalized immediately.
        is_due = (
            is_new | _loaded_since(_compute_watermark(prev_progress))
        ) & ~_loaded_since(_compute_watermark(progress))
        start_time = min(
            [
                _compute_watermark(prev_progress),
                *map(datetime.fromisoformat, min_load_times.values()),
            ]
        )
        if matches.exists():
            matches.clear_partition(BATCH_NO, str(batch_no))
        append_batch(
            matches,
            _match_due_orders(
                _read_recent_arrivals(buffered_df, ledger, batch_no, start_time), is_due
            ),
            batch_no,
        )
        ledger.finish(str(batch_no), **progress)

    orders = stream_bronze(warehouse, PAYMENT_MATCHES, ORDERS).select(
        lit(ORDERS.name).alias("entity"), "order_id", LOADED_AT, "order_status"
    )
    payments = stream_bronze(warehouse, PAYMENT_MATCHES, PAYMENTS).select(
        lit(PAYMENTS.name).alias("entity"), "order_id", LOADED_AT, *_PAYMENT_COLUMNS
    )
    combined_df = orders.unionByName(payments, allowMissingColumns=True)
    run_job(
        warehouse, PAYMENT_MATCHES, combined_df, process_batch, interval, days_per_batch
    )


def settle_open_notices(warehouse: Warehouse) -> DataFrame:
    """Match order events with open windows to the payments received so far; return all results.

    Call this after the stream has caught up and stopped. The rows are written under the next
    batch number, so that batch overwrites them if the stream restarts.
    """
    matches = warehouse.table("silver", PAYMENT_MATCHES)
    ledger = warehouse.ledger(PAYMENT_MATCHES)
    next_batch_no = max(map(int, ledger.finished())) + 1
    watermark = _compute_watermark(_get_stream_progress(ledger, next_batch_no))
    arrivals = _read_recent_arrivals(
        warehouse.read("silver", ARRIVALS), ledger, next_batch_no, watermark
    )
    append_batch(
        matches, _match_due_orders(arrivals, _loaded_since(watermark)), next_batch_no
    )
    return matches.read().drop(BATCH_NO)


def _match_due_orders(arrivals: DataFrame, is_due: Column) -> DataFrame:
    """Join order events satisfying `is_due` to their payments, keeping unmatched events.

    Timestamps are bucketed into periods the length of the match window, so each window spans two
    adjacent periods. The min and max payment timestamps per period determine whether an event has
    a match there. Only events that do are joined to that period's payments.
    """
    load_ts, order_ts, payment_ts = map(
        col, (LOADED_AT, "order_loaded_at", "payment_loaded_at")
    )
    window_start = order_ts - MATCH_LOOKBACK
    window_end = order_ts + MATCH_LOOKAHEAD
    arrivals = drop_null_rows(arrivals, ["order_id"])
    order_events = (
        arrivals.where(is_sold() & is_due)
        .select("order_id", load_ts)
        .toDF(*_ORDER_EVENT_KEYS)
        .distinct()
    )
    first_period = _period_index("order_loaded_at", -MATCH_LOOKBACK)
    windows = order_events.withColumn(
        "period", explode(array(first_period, first_period + 1))
    )
    payments = arrivals.where(col("entity") == PAYMENTS.name).select(
        "order_id",
        _period_index(LOADED_AT).alias("period"),
        load_ts.alias("payment_loaded_at"),
        *_PAYMENT_COLUMNS
    )
    payment_bounds = payments.groupBy(_ORDER_PERIOD_KEYS).agg(
        F.min(payment_ts).alias("from"), F.max(payment_ts).alias("to")
    )
    is_paid = coalesce(
        (col("to") >= window_start) & (col("from") <= window_end), lit(False)
    )
    windows = null_safe_join(windows, payment_bounds, _ORDER_PERIOD_KEYS, "left")
    windows = materialize(
        windows.select(*_ORDER_EVENT_KEYS, "period", is_paid.alias("is_paid"))
    )

    # An outer join cannot split skew on the payments side, so union unmatched events afterwards.
    candidates = null_safe_join(windows.where("is_paid"), payments, _ORDER_PERIOD_KEYS)
    matched = candidates.where(payment_ts.between(window_start, window_end)).select(
        *_ORDER_EVENT_KEYS, payment_ts, *_PAYMENT_COLUMNS
    )
    unmatched = (
        windows.groupBy(_ORDER_EVENT_KEYS)
        .agg(bool_or("is_paid").alias("any"))
        .where(~col("any"))
    )
    return matched.unionByName(
        unmatched.select(_ORDER_EVENT_KEYS), allowMissingColumns=True
    )


def _period_index(column: str, offset: timedelta = timedelta()) -> Column:
    microsecond = timedelta(microseconds=1)
    timestamp_us = to_microseconds(column) + offset // microsecond
    period_us = (MATCH_LOOKBACK + MATCH_LOOKAHEAD) // microsecond
    return call_function(
        "div", timestamp_us - pmod(timestamp_us, lit(period_us)), lit(period_us)
    )


def _read_recent_arrivals(
    arrivals: DataFrame, ledger: Ledger, batch_no: int, start_time: datetime
) -> DataFrame:
    """Return rows relevant to order events from `start_time` on, pruning older batch partitions."""

    def reaches_window_start(candidate_batch_no: int) -> bool:
        max_load_times = map(
            datetime.fromisoformat, ledger.outcome(str(candidate_batch_no)).values()
        )
        return any(start_time - ts <= MATCH_LOOKBACK for ts in max_load_times)

    first_batch_no = bisect_left(range(batch_no), True, key=reaches_window_start)
    within_lookback = (
        col(LOADED_AT) >= timestamp_ntz_literal(start_time) - MATCH_LOOKBACK
    )
    return arrivals.where((col(BATCH_NO) >= first_batch_no) & within_lookback)


def _loaded_since(start_time: datetime) -> Column:
    return col(LOADED_AT) >= timestamp_ntz_literal(start_time)


def _get_load_time_bounds(arrivals: DataFrame) -> tuple[dict[str, str], dict[str, str]]:
    """Return the min and max ingestion timestamps for each stream."""
    bounds = (
        arrivals.groupBy("entity").agg(F.min(LOADED_AT), F.max(LOADED_AT)).collect()
    )
    return (
        {entity: min_ts.isoformat() for entity, min_ts, _ in bounds},
        {entity: max_ts.isoformat() for entity, _, max_ts in bounds},
    )


def _get_stream_progress(ledger: Ledger, batch_no: int) -> dict[str, str]:
    """Return each stream's latest ingestion timestamp before `batch_no`."""
    return ledger.outcome(str(batch_no - 1)) if batch_no > 0 else {}


def _compute_watermark(progress: dict[str, str]) -> datetime:
    """Return the time before which all order events, and any matching payments, have arrived."""
    if len(progress) < 2:
        return datetime.min
    max_load_times = {
        entity: datetime.fromisoformat(ts) for entity, ts in progress.items()
    }
    return min(
        max_load_times[ORDERS.name], max_load_times[PAYMENTS.name] - MATCH_LOOKAHEAD
    )
