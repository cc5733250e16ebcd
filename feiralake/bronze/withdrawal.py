"""Roll back faulty or duplicate bronze loads."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, concat_ws, lit

from feiralake.bronze.load import PARTITION_COLUMNS, record_rewrite
from feiralake.entities import LOADED_AT, Bronze, Entity
from feiralake.functions.times import timestamp_ntz_literal
from feiralake.sources.tables import Table
from feiralake.sources.warehouse import Warehouse


def withdraw_loads(
    warehouse: Warehouse, entity: Entity, start: datetime, end: datetime
) -> None:
    """Move rows loaded in the interval [`start`, `end`) to `quarantine.withdrawn_<entity>`.

    Only affected partitions are rewritten. Rows are quarantined before any are deleted, and an
    interrupted withdrawal can be completed by rerunning it.
    """
    table = warehouse.table("bronze", entity.name)
    loaded_at = col(LOADED_AT)
    is_withdrawn = (loaded_at >= timestamp_ntz_literal(start)) & (
        loaded_at < timestamp_ntz_literal(end)
    )
    candidate_df = table.read().where(
        col("load_month").between(f"{start:%Y-%m}", f"{end:%Y-%m}")
    )
    loads_df = candidate_df.groupBy(*PARTITION_COLUMNS).agg(
        bool_or(is_withdrawn).alias("some"), bool_and(is_withdrawn).alias("whole")
    )
    affected_loads = loads_df.where("some").collect()

    ledger = warehouse.ledger(
        f"withdrawal_{entity.name}_{start.isoformat()}_{end.isoformat()}"
    )
    if not ledger.unfinished():
        # Derive the ID from the completed withdrawal count so a retry overwrites a failed attempt.
        withdrawal_id = uuid.uuid5(
            uuid.NAMESPACE_OID, f"{start} {end} {len(ledger.finished())}"
        ).hex
        withdrawn_df = candidate_df.where(is_withdrawn).withColumn(
            "withdrawal", lit(withdrawal_id)
        )
        _withdrawn_table(warehouse, entity).overwrite_partitions(
            withdrawn_df, ["withdrawal"]
        )
        if affected_loads:
            record_rewrite(warehouse, entity)
            ledger.start(withdrawal_id)

    if partitions_to_rewrite := [
        f"{load.load_month}/{load.load_id}" for load in affected_loads if not load.whole
    ]:
        remaining_df = candidate_df.where(
            concat_ws("/", *PARTITION_COLUMNS).isin(partitions_to_rewrite)
            & ~is_withdrawn
        )
        table.overwrite_partitions(remaining_df, PARTITION_COLUMNS)
    for load in affected_loads:
        if load.whole:
            table.clear_partition("load_month", load.load_month, load_id=load.load_id)
    for withdrawal_id in ledger.unfinished():
        ledger.finish(withdrawal_id)


def read_withdrawn_rows(warehouse: Warehouse) -> Bronze:
    """Return all withdrawn rows, using the bronze table schemas."""

    def read_entity(entity: Entity) -> DataFrame:
        table = _withdrawn_table(warehouse, entity)
        bronze_df = warehouse.bronze.read(entity)
        return (
            table.read().select(bronze_df.columns)
            if table.exists()
            else bronze_df.limit(0)
        )

    return Bronze(read_entity)


def _withdrawn_table(warehouse: Warehouse, entity: Entity) -> Table:
    return warehouse.table("quarantine", f"withdrawn_{entity.name}")
