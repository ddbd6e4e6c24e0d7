"""Table size estimation for broadcast joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from shelfcast.functions.values import quoted

MAX_BROADCAST_BYTES = 64 * 2**20
VALUE_BYTES = 16
ELEMENT_BYTES = 8
# Nested values are estimated from their JSON size, scaled up to allow for offsets and padding.
BYTES_PER_JSON_BYTE = 4


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size in bytes, including string and array contents."""
    return F.expr(
        " + ".join(
            _size_expression(quoted(field.name), field.dataType) for field in df.schema
        )
    )


def fits_broadcast(n_bytes: int) -> bool:
    """Check whether a table's total :func:`estimate_row_bytes` is within the broadcast limit."""
    return n_bytes <= MAX_BROADCAST_BYTES


def _size_expression(column: str, kind: DataType) -> str:
    payload_size = "0"
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        payload_size = f"{ELEMENT_BYTES} * array_size({column})"
    elif isinstance(kind, (StringType, BinaryType)):
        payload_size = f"octet_length({column})"
    elif isinstance(kind, (ArrayType, MapType, StructType)):
        payload_size = f"{BYTES_PER_JSON_BYTE} * octet_length(to_json({column}))"
    return f"{VALUE_BYTES} + coalesce({payload_size}, 0)"
