"""Compact ID encodings that reduce shuffle size.

Row size is dominated by 32-digit hexadecimal IDs, which shuffle compression cannot shrink. These
are packed into 16 bytes. Any other ID keeps its text, prefixed with padding to exceed that length,
so packing is lossless. Packed IDs work as join and grouping keys but do not preserve sort order.
Use `pack_sortable_ids` when order matters, at the cost of one extra byte.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    octet_length,
    regexp_extract,
    rpad,
    substr,
    substring,
    unhex,
    when,
)

from feiralake.entities import PERSON_ID

ID_COLUMNS = (
    "order_id",
    "customer_id",
    PERSON_ID,
    "product_id",
    "seller_id",
    "review_id",
)

_DIGEST_BYTES = 16
_DIGEST_PATTERN = rf"\A[0-9a-f]{{{2 * _DIGEST_BYTES}}}\z"
_PADDING = " " * (_DIGEST_BYTES + 1)
_BELOW, _EQUAL, _ABOVE = "<=>"


def pack_ids(rows: DataFrame, names: Collection[str] = ID_COLUMNS) -> DataFrame:
    """Pack the ID columns in `names`, skipping missing columns and preserving nulls."""

    def pack(raw_id: Column) -> Column:
        # The planner estimates binary at five times the size of string and would stop broadcasting.
        digest = unhex(raw_id).cast("string")
        return when(raw_id.rlike(_DIGEST_PATTERN), digest).otherwise(
            concat(lit(_PADDING), raw_id)
        )

    return _convert_columns(rows, names, pack)


def unpack_ids(rows: DataFrame, names: Collection[str] = ID_COLUMNS) -> DataFrame:
    """Restore IDs packed by `pack_ids`."""

    def unpack(packed_id: Column) -> Column:
        digest = when(octet_length(packed_id) == _DIGEST_BYTES, lower(F.hex(packed_id)))
        return digest.otherwise(substr(packed_id, lit(len(_PADDING) + 1)))

    return _convert_columns(rows, names, unpack)


def pack_sortable_ids(rows: DataFrame, names: Collection[str]) -> DataFrame:
    """Pack the ID columns in `names` using an order-preserving encoding.

    Each ID is encoded as the bytes of the lexicographically adjacent digest, a marker for how the
    ID compares to that digest, and the original text if the two differ. Missing columns are
    skipped and nulls are preserved.
    """
    hex_length = 2 * _DIGEST_BYTES

    def pack(raw_id: Column) -> Column:
        hex_prefix = regexp_extract(raw_id, rf"\A[0-9a-f]{{0,{hex_length}}}", 0)
        is_above = raw_id.rlike(rf"\A([0-9a-f]{{{hex_length}}}|[0-9a-f]*+[^\x00-f])")
        is_between = raw_id.rlike(r"\A[0-9a-f]*+[:-`]")
        padding = when(is_above, "f" * hex_length).when(is_between, "a").otherwise("")
        adjacent_digest = unhex(
            rpad(concat(hex_prefix, padding), hex_length, "0")
        ).cast("string")
        fallback = concat(
            adjacent_digest, when(is_above, _ABOVE).otherwise(_BELOW), raw_id
        )
        digest = concat(unhex(raw_id).cast("string"), lit(_EQUAL))
        return when(raw_id.rlike(_DIGEST_PATTERN), digest).otherwise(fallback)

    return _convert_columns(rows, names, pack)


def unpack_sortable_ids(rows: DataFrame, names: Collection[str]) -> DataFrame:
    """Restore IDs packed by `pack_sortable_ids`."""

    def unpack(packed_id: Column) -> Column:
        id_bytes = packed_id.cast("binary")
        is_digest = substring(id_bytes, _DIGEST_BYTES + 1, 1).cast("string") == _EQUAL
        digest = when(is_digest, lower(F.hex(substring(id_bytes, 1, _DIGEST_BYTES))))
        return digest.otherwise(substr(id_bytes, lit(_DIGEST_BYTES + 2)).cast("string"))

    return _convert_columns(rows, names, unpack)


def rebalanced(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance `rows` by `columns` into evenly sized partitions, packing IDs for the shuffle."""
    return unpack_ids(pack_ids(rows).hint("rebalance", *columns))


def _convert_columns(
    rows: DataFrame, names: Collection[str], convert: Callable[[Column], Column]
) -> DataFrame:
    string_columns = [
        name for name, dtype in rows.dtypes if name in names and dtype == "string"
    ]
    return rows.withColumns({name: convert(col(name)) for name in string_columns})
