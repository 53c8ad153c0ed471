"""Catalog captures: live table schemas as a metadata catalog reports them.

A capture is one table's full column list at one moment, one row per column.
Captures become schema maps with one aggregate per capture; the list each
capture collects is bounded by its table's width.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.functions.schemas import SCHEMA_TYPE

IDENTITY = ["datasource", "table_name"]


def distinct_catalog_rows(catalog_columns: DataFrame) -> DataFrame:
    """Repeated rows share ``(capture_id, ordinal_position)``; keep one."""
    return catalog_columns.dropDuplicates(["capture_id", "ordinal_position"])


def capture_schemas(catalog_columns: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id, datasource, table_name, captured_at, schema``."""
    rows = distinct_catalog_rows(catalog_columns)
    entries = F.array_sort(F.collect_list(F.struct("ordinal_position", "column_name", "data_type")))
    return rows.groupBy("capture_id", *IDENTITY, "captured_at").agg(
        F.map_from_entries(
            F.transform(entries, lambda e: F.struct(e["column_name"], e["data_type"]))
        ).cast(SCHEMA_TYPE).alias("schema")
    )


def unmonitored_tables(catalog_columns: DataFrame, schema_versions: DataFrame,
                       data_profile: DataFrame) -> DataFrame:
    """Catalog identities never snapshotted nor profiled, with first capture time and width.

    ``columns`` counts the distinct column names of the identity's latest
    capture by ``(captured_at, capture_id)``.
    """
    rows = distinct_catalog_rows(catalog_columns)
    seen = schema_versions.select(*IDENTITY).unionByName(data_profile.select(*IDENTITY)).distinct()
    per_capture = rows.groupBy("capture_id", *IDENTITY, "captured_at").agg(
        F.count_distinct("column_name").alias("columns")
    )
    per_table = per_capture.groupBy(*IDENTITY).agg(
        F.min("captured_at").alias("first_captured_at"),
        F.max_by("columns", F.struct("captured_at", "capture_id")).alias("columns"),
    )
    return per_table.join(seen, IDENTITY, "left_anti").select(
        *IDENTITY, "first_captured_at", F.col("columns").cast("bigint")
    )
