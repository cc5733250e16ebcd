"""Test shop data with one order, customer, product and seller for each of a few synthetic ids."""

from datetime import datetime
from decimal import Decimal

from feiralake.bronze.load import import_history
from feiralake.entities import ENTITIES, LOADED_AT, Entity
from feiralake.sources.warehouse import Warehouse

DIGEST = "0123456789abcdef" * 2
# Hex digests, plus ids that could be mistaken for a digest or for its decoded bytes.
IDS = [
    DIGEST,
    "ff" * 16,
    "fe" * 16,
    "61" * 16,
    "a" * 16,
    DIGEST.upper(),
    f"{DIGEST}\n",
    "",
    " é",
]
BASE_TIMESTAMP = datetime(2023, 5, 1)


def make_shop_row(entity: Entity, id_value: str | None, **overrides: object) -> dict:
    """Build a row of `entity` with every string id column set to `id_value`."""
    row = {column: id_value for column in entity.columns if column.endswith("_id")}
    row |= dict.fromkeys(("price", "freight_value", "payment_value"), Decimal(1))
    row |= {"order_item_id": 1, "order_status": "shipped", LOADED_AT: BASE_TIMESTAMP}
    row |= {"review_comment_message": "fine"} | overrides
    return {column: row.get(column) for column in (*entity.columns, LOADED_AT)}


def write_shop_tables(
    warehouse: Warehouse, extra_rows: dict[Entity, list[dict]] | None = None
) -> None:
    for entity in ENTITIES.values():
        rows = [make_shop_row(entity, id_value) for id_value in IDS] + (
            extra_rows or {}
        ).get(entity, [])
        df = warehouse.spark.createDataFrame(rows, entity.bronze_schema)
        import_history(warehouse, entity, df)
