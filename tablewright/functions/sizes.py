"""Expressions that estimate the in-memory size of decoded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

_SLOT_BYTES = 8


def decoded_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's bytes in a Spark row: a fixed-width slot plus any variable-length data."""
    slot_size = F.lit(_SLOT_BYTES).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        payload_size = F.octet_length(value)
    elif isinstance(data_type, StructType):
        variable_fields = [
            field for field in data_type if _is_variable_length(field.dataType)
        ]
        fixed_size = F.lit(_SLOT_BYTES * (len(data_type) - len(variable_fields)))
        payload_size = sum(
            (
                decoded_bytes(value[field.name], field.dataType)
                for field in variable_fields
            ),
            fixed_size,
        )
    elif isinstance(data_type, ArrayType):
        payload_size = F.aggregate(
            value,
            slot_size,
            lambda acc, x: acc + decoded_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, MapType):
        keys_size = decoded_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        payload_size = keys_size + decoded_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    else:
        return slot_size
    return slot_size + F.coalesce(payload_size, F.lit(0))


def _is_variable_length(data_type: DataType) -> bool:
    return isinstance(
        data_type, (StringType, BinaryType, StructType, ArrayType, MapType)
    )
