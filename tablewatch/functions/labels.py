"""Type labels: the text a schema snapshot stores for each column's type."""

from __future__ import annotations

from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
    StructType,
)

INTEGRAL_TYPES = (ByteType, ShortType, IntegerType, LongType)


def type_label(data_type: DataType) -> str:
    """Spark's Python text of a type, e.g. ``DecimalType(12,2)``.

    Nested nullability is part of the label (``ArrayType(IntegerType(), False)``),
    so a change inside a nested type shows as a type change of the column.
    """
    return str(data_type)


def is_numeric(data_type: DataType) -> bool:
    """Numeric columns are the only ones that get a minimum and maximum."""
    return isinstance(data_type, NumericType)


def schema_labels(schema: StructType) -> dict[str, str]:
    """Top-level column name to type label, as a snapshot records it."""
    return {field.name: type_label(field.dataType) for field in schema.fields}
