"""Incremental, exactly-once consumption of bronze loads by downstream jobs.

Progress is tracked as the set of consumed load IDs, so it does not depend on load timestamps and
new loads can be detected without scanning a table.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feiralake.bronze.load import load_ledger, rewrite_ledger
from feiralake.entities import LOADED_AT, Bronze, Entity
from feiralake.sources.warehouse import Warehouse

# Maps each entity name to the IDs of its finished "loads" and "rewrites".
Progress = dict[str, dict[str, list[str]]]


@dataclass(frozen=True)
class Increment:
    """A batch of new bronze rows, with a name that is stable across retries.

    If `is_everything` is true, the batch is a full refresh: it contains all bronze rows and
    replaces the job's stored output.
    """

    name: str
    rows: Bronze
    is_everything: bool


def consume_loads(
    warehouse: Warehouse,
    job: str,
    entities: Sequence[Entity],
    process_batch: Callable[[Increment], None],
    full_refresh: bool = False,
) -> None:
    """Call `process_batch` with any finished loads of `entities` that `job` has not consumed.

    An interrupted increment is replayed unchanged before the next one. A full refresh happens on the
    first run, when `full_refresh` is set, or when new rows cannot be identified: stored rows were
    modified, an unconsumed load was compacted, or bronze is external.
    """
    if warehouse.external_bronze:
        process_batch(Increment("external", warehouse.bronze, is_everything=True))
        return
    ledger = warehouse.ledger(f"consumed_by_{job}")
    finished_batches = ledger.finished()
    checkpoint = ledger.outcome(finished_batches[-1]) if finished_batches else None
    current_progress = {
        entity.name: _get_progress(warehouse, entity) for entity in entities
    }
    if current_progress == checkpoint and not full_refresh and not ledger.unfinished():
        return
    batch_id = f"{len(finished_batches) + 1:08d}"
    full_refresh = (
        full_refresh
        or not checkpoint
        or _requires_full_refresh(warehouse, entities, checkpoint)
    )
    first_attempt = ledger.start(
        batch_id, progress=current_progress, start_over=full_refresh
    )
    if full_refresh or first_attempt["start_over"]:
        process_batch(
            Increment(
                batch_id, _bronze_as_of(warehouse, current_progress), is_everything=True
            )
        )
        ledger.finish(batch_id, **current_progress)
        return
    batch_progress = first_attempt["progress"]
    new_load_ids = {
        name: set(batch_progress[name]["loads"]) - set(checkpoint[name]["loads"])
        for name in batch_progress
    }
    if any(new_load_ids.values()):
        process_batch(
            Increment(
                batch_id,
                _filter_by_load_ids(warehouse, new_load_ids),
                is_everything=False,
            )
        )
    ledger.finish(batch_id, **batch_progress)
    if batch_progress != current_progress:
        consume_loads(warehouse, job, entities, process_batch)


def _get_progress(warehouse: Warehouse, entity: Entity) -> dict[str, list[str]]:
    return {
        "loads": load_ledger(warehouse, entity).finished(),
        "rewrites": rewrite_ledger(warehouse, entity).finished(),
    }


def _requires_full_refresh(
    warehouse: Warehouse, entities: Sequence[Entity], checkpoint: Progress
) -> bool:
    """Check whether any table was rewritten since `checkpoint`, ignoring compaction of consumed loads."""
    for entity in entities:
        ledger = rewrite_ledger(warehouse, entity)
        consumed = checkpoint[entity.name]
        for rewrite_id in set(ledger.finished()) - set(consumed["rewrites"]):
            compacted_loads = ledger.outcome(rewrite_id).get("compacted")
            if compacted_loads is None or not set(compacted_loads) <= set(
                consumed["loads"]
            ):
                return True
    return False


def _filter_by_load_ids(warehouse: Warehouse, load_ids: dict[str, set[str]]) -> Bronze:
    def read(entity: Entity) -> DataFrame:
        df = warehouse.read("bronze", entity.name)
        entity_load_ids = load_ids[entity.name]
        return df.where(col("load_id").isin(entity_load_ids)).select(
            *entity.columns, LOADED_AT
        )

    return Bronze(read)


def _bronze_as_of(warehouse: Warehouse, progress: Progress) -> Bronze:
    """Return bronze as of `progress`. Loads not finished by then are left for a later increment."""

    def read(entity: Entity) -> DataFrame:
        df = warehouse.read("bronze", entity.name)
        ledger = load_ledger(warehouse, entity)
        pending_load_ids = {*ledger.unfinished(), *ledger.finished()} - set(
            progress[entity.name]["loads"]
        )
        return df.where(~col("load_id").isin(pending_load_ids)).select(
            *entity.columns, LOADED_AT
        )

    return Bronze(read)
