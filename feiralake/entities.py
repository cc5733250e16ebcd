"""Schemas and bronze table accessors for the seven marketplace source entities."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Commonly used column names.
LOADED_AT = "ingestion_timestamp"
PERSON_ID = "customer_unique_id"
CATEGORY = "product_category_name"
PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY = "order_estimated_delivery_date"

TEXT = StringType()
INTEGER = IntegerType()
FLOAT = FloatType()
AMOUNT = DecimalType(10, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True, eq=False)
class Entity:
    """A source entity, defined by its business key and its fields in file order.

    Key uniqueness is not enforced. `multiline` means quoted fields may contain line breaks.
    """

    name: str
    key: tuple[str, ...]
    fields: dict[str, DataType]
    multiline: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.fields)

    @property
    def text_schema(self) -> StructType:
        """The raw file schema, with every field as a string."""
        return StructType([StructField(name, TEXT) for name in self.fields])

    @property
    def bronze_schema(self) -> StructType:
        """The typed schema, with the load timestamp as the last field."""
        fields = self.fields | {LOADED_AT: TIMESTAMP}
        return StructType(
            [StructField(name, data_type) for name, data_type in fields.items()]
        )


CUSTOMERS = Entity(
    "customers",
    key=("customer_id",),
    fields={
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
)
ORDERS = Entity(
    "orders",
    key=("order_id",),
    fields={
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIMESTAMP,
        "order_approved_at": TIMESTAMP,
        "order_delivered_carrier_date": TIMESTAMP,
        "order_delivered_customer_date": TIMESTAMP,
        "order_estimated_delivery_date": TIMESTAMP,
    },
)
ITEMS = Entity(
    "orders_items",
    key=("order_id", "order_item_id"),
    fields={
        "order_id": TEXT,
        "order_item_id": INTEGER,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIMESTAMP,
        "price": AMOUNT,
        "freight_value": AMOUNT,
    },
)
PAYMENTS = Entity(
    "payments",
    key=("order_id", "payment_sequential"),
    fields={
        "order_id": TEXT,
        "payment_sequential": INTEGER,
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": AMOUNT,
    },
)
PRODUCTS = Entity(
    "products",
    key=("product_id",),
    fields={
        "product_id": TEXT,
        "product_category_name": TEXT,
        # These two column names are misspelled in the source data.
        "product_name_lenght": INTEGER,
        "product_description_lenght": INTEGER,
        "product_photos_qty": INTEGER,
        "product_weight_g": FLOAT,
        "product_length_cm": FLOAT,
        "product_height_cm": FLOAT,
        "product_width_cm": FLOAT,
    },
)
REVIEWS = Entity(
    "reviews",
    key=("review_id", "order_id"),
    fields={
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INTEGER,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": DATE,
        "review_answer_timestamp": TEXT,
    },
    multiline=True,
)
SELLERS = Entity(
    "sellers",
    key=("seller_id",),
    fields={
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
)

ENTITIES = {
    entity.name: entity
    for entity in (CUSTOMERS, ORDERS, ITEMS, PAYMENTS, PRODUCTS, REVIEWS, SELLERS)
}


@dataclass(frozen=True)
class Bronze:
    """Storage-independent accessor for the seven bronze tables. Tables are read lazily."""

    read: Callable[[Entity], DataFrame]

    @property
    def customers(self) -> DataFrame:
        return self.read(CUSTOMERS)

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.read(ITEMS)

    @property
    def payments(self) -> DataFrame:
        return self.read(PAYMENTS)

    @property
    def products(self) -> DataFrame:
        return self.read(PRODUCTS)

    @property
    def reviews(self) -> DataFrame:
        return self.read(REVIEWS)

    @property
    def sellers(self) -> DataFrame:
        return self.read(SELLERS)

    def where(self, condition: Column) -> Bronze:
        """Return a view with every table filtered by `condition`."""
        return Bronze(lambda entity: self.read(entity).where(condition))

    def replacing(self, target_entity: Entity, df: DataFrame) -> Bronze:
        """Return a view with the table for `target_entity` replaced by `df`."""
        return Bronze(
            lambda entity: df if entity is target_entity else self.read(entity)
        )
