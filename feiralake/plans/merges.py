"""Incremental merges of bronze loads into each entity's silver table."""

from feiralake.bronze.increments import Increment, consume_loads
from feiralake.bronze.load import load_ledger
from feiralake.entities import CUSTOMERS, ORDERS, PAYMENTS, Entity
from feiralake.operators.merge import supports_merge
from feiralake.silver.customers import ADDRESS_HISTORY, update_address_history
from feiralake.silver.orders import CURRENT_ORDERS, upsert_orders
from feiralake.silver.payments import PAYMENTS_SUMMARY, merge_payments_summary
from feiralake.sources.warehouse import Warehouse


def _merge_orders(warehouse: Warehouse, new: Increment) -> None:
    upsert_orders(warehouse, new.rows.orders, new.is_everything)


def _merge_customers(warehouse: Warehouse, new: Increment) -> None:
    update_address_history(warehouse, new.rows.customers, new.is_everything)


def _merge_payments(warehouse: Warehouse, new: Increment) -> None:
    summary = warehouse.table("silver", PAYMENTS_SUMMARY)
    merge_payments_summary(summary, new.rows.payments, new.name, new.is_everything)


MERGES = {
    ORDERS: (CURRENT_ORDERS, _merge_orders),
    CUSTOMERS: (ADDRESS_HISTORY, _merge_customers),
    PAYMENTS: (PAYMENTS_SUMMARY, _merge_payments),
}


def merge_load(warehouse: Warehouse, entity: Entity, load_id: str) -> None:
    """Idempotently merge a load, and any other pending loads, into the entity's silver table.

    The first merge does a full refresh from bronze and partitions the table so that later merges
    can overwrite individual partitions. A full refresh also happens on the first merge after a
    pipeline run has rebuilt the payment summary.
    """
    if not load_ledger(warehouse, entity).is_finished(load_id):
        raise LookupError(f"bronze {entity.name} has no finished load {load_id!r}")
    name, merge = MERGES[entity]
    full_refresh = not supports_merge(warehouse.table("silver", name))
    consume_loads(
        warehouse, name, [entity], lambda new: merge(warehouse, new), full_refresh
    )
