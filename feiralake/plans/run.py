"""The main pipeline: append delivered files to bronze, then rebuild silver, gold and exports."""

import logging
import uuid
from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from feiralake.bronze.load import load_files
from feiralake.entities import ENTITIES, ITEMS, PAYMENTS, Bronze, Entity
from feiralake.functions.times import utc_now
from feiralake.gold.export import export_summary
from feiralake.gold.reconciliation import check_revenue
from feiralake.gold.sales import sales_from_silver, with_order_counts
from feiralake.gold.summaries import SUMMARIES
from feiralake.operators.ids import unpack_ids
from feiralake.operators.rows import union_all
from feiralake.session import (
    map_concurrently,
    create_scratch_folder,
    scratch_table,
    working_folder,
)
from feiralake.silver.consolidated import ORDERS_CONSOLIDATED, build_consolidated
from feiralake.silver.payments import PAYMENTS_SUMMARY, build_payments_summary
from feiralake.silver.refresh import restate_consolidated
from feiralake.sources.ledger import Ledger
from feiralake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each of the seven entity names to one or more file or folder paths, or None if undelivered.
Delivery = Mapping[str, str | list[str] | None]

# Mutually independent stages, keyed by name.
Stages = dict[str, Callable[[], object]]

RUN_TABLES = {
    "bronze": list(ENTITIES),
    "silver": [ORDERS_CONSOLIDATED, PAYMENTS_SUMMARY],
    "gold": list(SUMMARIES),
}

# The column summed for each table's control total.
_CONTROL_AMOUNTS = {
    ITEMS.name: "price",
    PAYMENTS.name: "payment_value",
    ORDERS_CONSOLIDATED: "price",
    PAYMENTS_SUMMARY: "total_pago",
} | dict.fromkeys(SUMMARIES, "total_revenue")


def run_warehouse(
    warehouse: Warehouse,
    delivery: Delivery | str | None,
    export_folder: str,
    *,
    run_id: str | None = None,
    load_time: datetime | None = None,
    single_file: bool = True,
    stop_after: str | None = None,
    changed: Bronze | None = None,
) -> None:
    """Load a delivery into bronze and rebuild the downstream tables and exports.

    A string `delivery` is a folder with one subfolder per entity. Without a delivery, only the
    rebuild runs. A missing path or a failed stage aborts the run and propagates the error.
    Rerunning with the same `run_id` skips completed stages, retries the others and reuses the
    first attempt's load time. `stop_after` ends the run after the named stage, for example
    'bronze.orders' or 'gold.seller_summary'.

    Instead of a delivery, pass `changed` with all rows inserted into or deleted from bronze since
    the last completed run. The consolidated silver table then keeps its rows for unaffected orders.
    """
    if delivery is not None and changed is not None:
        raise ValueError("give either a delivery or the changed rows")
    run_id = run_id or uuid.uuid4().hex
    ledger = warehouse.ledger(f"run_{run_id}")
    first_attempt = ledger.start("run", load_time=(load_time or utc_now()).isoformat())
    load_time = datetime.fromisoformat(first_attempt["load_time"])
    log.info("run %s in %s, load time %s", run_id, warehouse.env, load_time)

    spark = warehouse.spark
    with working_folder(spark) as work_dir:
        layers = _plan_rebuild_stages(
            warehouse, export_folder, load_time, single_file, work_dir, changed
        )
        if delivery is not None:
            paths = (
                delivery_from_folder(delivery)
                if isinstance(delivery, str)
                else delivery
            )
            layers.insert(0, _plan_load_stages(warehouse, paths, load_time, run_id))
        for stages in (
            layers if stop_after is None else _stages_up_to(layers, stop_after)
        ):
            map_concurrently(
                spark, lambda stage: _run_once(ledger, *stage), stages.items()
            )
    if stop_after is None:
        ledger.finish("run")


def delivery_from_folder(folder: str) -> Delivery:
    """Build a delivery that maps each entity to `<folder>/<entity>`."""
    return {name: f"{folder}/{name}" for name in ENTITIES}


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and monetary total, if any, of every table that a run writes."""

    def compute_totals(layer: str, name: str) -> DataFrame:
        amount = (
            F.sum(_CONTROL_AMOUNTS[name]) if name in _CONTROL_AMOUNTS else lit(None)
        )
        return warehouse.read(layer, name).agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            amount.cast("decimal(38,2)").alias("amount"),
        )

    return union_all(
        compute_totals(layer, name)
        for layer, names in RUN_TABLES.items()
        for name in names
    )


def _plan_load_stages(
    warehouse: Warehouse, paths: Delivery, load_time: datetime, run_id: str
) -> Stages:
    if paths.keys() != ENTITIES.keys():
        raise ValueError(
            f"give a path, or say that there is none, for just {list(ENTITIES)}"
        )

    def load_entity(entity: Entity) -> None:
        if paths[entity.name]:
            load_files(warehouse, entity, paths[entity.name], load_time, run_id)
        elif not warehouse.table("bronze", entity.name).exists():
            # Create an empty table, since downstream layers require it to exist.
            load_files(
                warehouse,
                entity,
                create_scratch_folder(warehouse.spark),
                load_time,
                run_id,
            )

    return {
        f"bronze.{name}": partial(load_entity, entity)
        for name, entity in ENTITIES.items()
    }


def _plan_rebuild_stages(
    warehouse: Warehouse,
    export_folder: str,
    load_time: datetime,
    single_file: bool,
    work_dir: str,
    changed: Bronze | None,
) -> list[Stages]:
    jobs = {
        ORDERS_CONSOLIDATED: build_consolidated,
        PAYMENTS_SUMMARY: build_payments_summary,
    }
    silver = {
        name: partial(job, warehouse, load_time, "overwrite")
        for name, job in jobs.items()
    }
    if changed is not None:
        silver[ORDERS_CONSOLIDATED] = partial(
            restate_consolidated, warehouse, changed, load_time
        )
    export = partial(
        export_summary, warehouse, folder=export_folder, single_file=single_file
    )
    # The first summary to acquire the lock computes the payments join; the other two reuse it.
    join_lock = Lock()

    @cache
    def get_paid_sales() -> DataFrame:
        return scratch_table(
            with_order_counts(sales_from_silver(warehouse, packed=True)), work_dir
        )

    def publish_summary(name: str) -> None:
        with join_lock:
            sales = get_paid_sales()
        warehouse.publish("gold", name, unpack_ids(SUMMARIES[name](sales)))

    return [
        {f"silver.{name}": build for name, build in silver.items()},
        {f"gold.{name}": partial(publish_summary, name) for name in SUMMARIES},
        {"check.revenue": partial(check_revenue, warehouse)},
        {f"export.{name}": partial(export, name) for name in SUMMARIES},
    ]


def _stages_up_to(layers: list[Stages], last_stage: str) -> list[Stages]:
    for index, stages in enumerate(layers):
        if last_stage in stages:
            names = list(stages)
            final_layer = {
                name: stages[name] for name in names[: names.index(last_stage) + 1]
            }
            return [*layers[:index], final_layer]
    raise ValueError(f"a run has no stage {last_stage!r}")


def _run_once(ledger: Ledger, name: str, stage: Callable[[], object]) -> None:
    if ledger.is_finished(name):
        log.info("%s finished in an earlier attempt", name)
        return
    stage()
    ledger.finish(name)
    log.info("%s finished", name)
