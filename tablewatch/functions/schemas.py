"""Schema-map expressions: parse stored snapshots and compare two of them.

A schema is a ``map<string,string>`` from column name to type label. Names and
labels compare as exact text; column order and nullability play no part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

SCHEMA_TYPE = MapType(StringType(), StringType())


def parse_schema(json_text: Column) -> Column:
    """Parse a JSON object of name to label; key order, spacing and escapes do not matter."""
    return F.from_json(json_text, SCHEMA_TYPE)


def schema_json(schema: Column) -> Column:
    """Encode a schema map as JSON object text."""
    return F.to_json(schema)


def empty_schema() -> Column:
    return F.create_map().cast(SCHEMA_TYPE)


def or_empty(schema: Column) -> Column:
    """A missing predecessor compares as an empty schema."""
    return F.coalesce(schema, empty_schema())


def added_columns(current: Column, previous: Column) -> Column:
    """Names only in ``current``, sorted by code point."""
    return F.array_sort(F.array_except(F.map_keys(current), F.map_keys(previous)))


def removed_columns(current: Column, previous: Column) -> Column:
    """Names only in ``previous``, sorted by code point."""
    return F.array_sort(F.array_except(F.map_keys(previous), F.map_keys(current)))


def type_changed_columns(current: Column, previous: Column) -> Column:
    """Names in both whose labels differ, sorted by code point."""
    return F.array_sort(
        F.filter(
            F.map_keys(current),
            lambda k: F.map_contains_key(previous, k)
            & ~F.element_at(previous, k).eqNullSafe(F.element_at(current, k)),
        )
    )


def any_change(added: Column, removed: Column, type_changed: Column) -> Column:
    return (F.size(added) + F.size(removed) + F.size(type_changed)) > 0
