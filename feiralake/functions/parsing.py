"""Parse raw string fields into typed columns. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_replace, size, split, when
from pyspark.sql.types import DataType

from feiralake.entities import DATE, FLOAT, TIMESTAMP, Entity

_PLAIN_NUMBER = r"\A[+-]?(?:\d+\.?\d*|\.\d+)\z"
# Possessive quantifiers prevent a regex stack overflow on very long comments.
_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"'


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast `text` to `data_type`, returning null for malformed, invalid or out-of-range values."""
    value = text.try_cast(data_type)
    if data_type == FLOAT:
        # The cast alone would also accept "5f" and "NaN".
        return when(text.rlike(_PLAIN_NUMBER), value)
    if data_type in (DATE, TIMESTAMP):
        # The cast alone would also accept "2025", "2025-01" and the years 0 and 12345.
        has_date_prefix = (
            (text.substr(5, 1) == "-") & (text.substr(8, 1) == "-") & (text > "0001")
        )
        return when(has_date_prefix, value)
    return value


def typed_fields(entity: Entity) -> list[Column]:
    """Cast the entity's string columns to their declared types, preserving column names."""
    return [
        parse_field(col(name), data_type).alias(name)
        for name, data_type in entity.fields.items()
    ]


def field_count(record: Column) -> Column:
    """Count the fields in a CSV record, ignoring commas inside quoted fields."""
    delimiter_count = _count_commas(regexp_replace(record, _QUOTED_FIELD, ""))
    return (
        when(record.contains('"'), delimiter_count).otherwise(_count_commas(record)) + 1
    )


def _count_commas(text: Column) -> Column:
    return size(split(text, ",")) - 1
