"""Column profiling: null share, exact distinct and duplicate counts, numeric min and max.

The full profile reads its source once. Every row is stacked into one row per
column, ``(ordinal, slot_1 .. slot_T)``, where each column writes its value into
the slot of its canonical type and leaves the others NULL. Two aggregations
follow:

1. group by ``(ordinal, slots)`` and count: one row per distinct value of each
   column (plus one for its NULLs). Partial aggregation collapses repeated
   values before the shuffle, so a value held by a third of all rows costs one
   row per map task, not a third of the shuffle.
2. group by ``ordinal``: rows are the sum of the counts, NULLs the count of the
   all-NULL group, distinct values the number of other groups, min and max per
   numeric slot. Again partial aggregation keeps this to a handful of rows per
   task, whatever the cardinality.

Values are aggregated in their own type (short decimals as their unscaled
bigint, which keeps equality and order) and rendered as text only at the end,
so 9 sorts below 100, ``0.0`` equals ``-0.0`` and NaN is one value (Spark
normalises floating-point grouping keys), and ``9007199254740993`` stays apart
from ``9007199254740992``. Maps group by their entries whatever the order.

Columns are renamed by position before any expression is built, so names with
dots, spaces or backticks never need quoting; the real names travel as data.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    StructType,
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    TimestampType,
    VariantType,
)

from tablewatch.functions.labels import INTEGRAL_TYPES, is_numeric, type_label
from tablewatch.functions.numbers import percent_2dp, render_number

PROFILE_COLUMNS = [
    "ordinal",
    "column_name",
    "null_percentage",
    "distinct_count",
    "duplicate_count",
    "min_value",
    "max_value",
    "data_type",
]

def _value_columns(df: DataFrame, group_cols: Sequence[str]) -> list[StructField]:
    return [f for f in df.schema.fields if f.name not in set(group_cols)]


def _by_position(df: DataFrame) -> DataFrame:
    """The columns as ``_c1 .. _cN``: names may repeat but for case, and hold any sign."""
    return df.toDF(*[f"_c{i}" for i in range(1, len(df.columns) + 1)])


def _positional(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[StructField]]:
    """Rename value columns to ``_c1 .. _cN`` by position; group columns to ``_g1 ..``."""
    fields = _value_columns(df, group_cols)
    at = {name: f"_c{i}" for i, name in enumerate(df.columns, 1)}
    renamed = _by_position(df).select(
        *[F.col(at[g]).alias(f"_g{i}") for i, g in enumerate(group_cols, 1)],
        *[F.col(at[f.name]).alias(f"_c{i}") for i, f in enumerate(fields, 1)],
    )
    return renamed, fields


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def canonical_value(value: Column, data_type: DataType) -> tuple[str, DataType, Column] | None:
    """Slot key, slot type and canonical value of a column, or None for NullType.

    Integral types share a bigint slot and floats a double slot: both casts are
    exact and injective, so distinct counts and min/max are unchanged, and the
    rendered text is the same. Decimals share a slot per scale. Variants have
    no equality, so they are compared by their JSON text.
    """
    if isinstance(data_type, NullType):
        return None
    if isinstance(data_type, INTEGRAL_TYPES):
        return "long", LongType(), value.cast("bigint")
    if isinstance(data_type, (FloatType, DoubleType)):
        return "double", DoubleType(), value.cast("double")
    if isinstance(data_type, DecimalType):
        dt = DecimalType(38, data_type.scale)
        return f"decimal_{data_type.scale}", dt, value.cast(dt)
    if isinstance(data_type, VariantType):
        return "variant_json", StringType(), F.to_json(value)
    return data_type.json(), data_type, value


def _slot_value(value: Column, data_type: DataType) -> tuple[str, DataType, Column] | None:
    """Like ``canonical_value``, but fixed-width types share the bigint slot.

    Booleans, dates and timestamps map to bigints one-to-one (0/1, days and
    microseconds since the epoch), which keeps the grouping key narrow without
    changing which values are equal; their min and max are never rendered.
    """
    if isinstance(data_type, BooleanType):
        return "long", LongType(), value.cast("bigint")
    if isinstance(data_type, DateType):
        return "long", LongType(), F.unix_date(value).cast("bigint")
    if isinstance(data_type, TimestampType):
        return "long", LongType(), F.unix_micros(value)
    return canonical_value(value, data_type)


@dataclass(frozen=True)
class SlotLayout:
    """Slots of the stacked rows, and the ordinals whose min and max are reported."""

    slots: tuple[tuple[str, DataType], ...]
    numeric_ordinals: tuple[int, ...]


def _layout(slots: dict[str, tuple[str, DataType]], fields: Sequence[StructField]) -> SlotLayout:
    return SlotLayout(
        tuple(slots.values()),
        tuple(i for i, f in enumerate(fields, 1) if is_numeric(f.dataType)),
    )


def column_metadata(spark: SparkSession, fields: Sequence[StructField]) -> DataFrame:
    """One row per column: ordinal (1-based), real name and type label."""
    rows = [
        F.struct(
            F.lit(i).alias("_ord"),
            F.lit(f.name).alias("column_name"),
            F.lit(type_label(f.dataType)).alias("data_type"),
        )
        for i, f in enumerate(fields, 1)
    ]
    # Built from literals on the JVM side: no Python worker, no RDD.
    return spark.range(1).select(F.inline(F.array(*rows)))


def _column_slots(fields: Sequence[StructField], slots: dict[str, tuple[str, DataType]]
                  ) -> list[tuple[str | None, Column | None]]:
    """Per column ``_c<i>``: its slot and canonical value, or ``(None, None)`` for NullType.

    Slot types not yet in ``slots`` are added to it, so several tables can
    share one layout.
    """
    per_column: list[tuple[str | None, Column | None]] = []
    for i, f in enumerate(fields, 1):
        canon = _slot_value(F.col(f"_c{i}"), f.dataType)
        if canon is None:
            per_column.append((None, None))
            continue
        key, dt, expr = canon
        if key not in slots:
            slots[key] = (f"_s{len(slots) + 1}", dt)
        per_column.append((slots[key][0], expr))
    return per_column


def _stack(renamed: DataFrame, gcols: Sequence[str], per_column: Sequence[tuple[str | None, Column | None]],
           slot_list: Sequence[tuple[str, DataType]], first_ordinal: int = 1) -> DataFrame:
    """One output row per input row and column: ``(_g1.., _ord, _s1.._sT)``.

    One struct per column, gathered in an array and exploded: every struct has
    the same slot layout, so the array is well typed. Ordinals start at
    ``first_ordinal``.
    """
    def row_for(ordinal: int, slot: str | None, expr: Column | None) -> Column:
        fields_ = [F.lit(ordinal).alias("_ord")]
        for name, dt in slot_list:
            if slot == name and expr is not None:
                fields_.append(expr.alias(name))
            else:
                fields_.append(F.lit(None).cast(dt).alias(name))
        return F.struct(*fields_)

    structs = [row_for(first_ordinal + k, s, e) for k, (s, e) in enumerate(per_column)]
    return renamed.select(*gcols, F.inline(F.array(*structs)))


def value_counts(df: DataFrame, group_cols: Sequence[str] = ()) -> tuple[DataFrame, SlotLayout]:
    """First stage of the profile: one row per group, column and distinct value, with its count.

    Returns ``(_g1.., _ord, _s1.._sT, _n)`` and the slot layout.
    NULLs of a column form one row whose slots are all NULL. The result is also
    the exact state an incremental profile keeps: merging two of them is a
    union followed by a sum of ``_n``.
    """
    renamed, fields = _positional(df, group_cols)
    gcols = [f"_g{i}" for i in range(1, len(group_cols) + 1)]
    if not fields:
        raise ValueError("a table without columns has nothing to profile")
    slots: dict[str, tuple[str, DataType]] = {}
    per_column = _column_slots(fields, slots)
    slot_list = list(slots.values())
    slot_names = [name for name, _ in slot_list]
    layout = _layout(slots, fields)
    stacked = _stack(renamed, gcols, per_column, slot_list)
    counts = stacked.groupBy(*gcols, "_ord", *slot_names).agg(F.count(F.lit(1)).alias("_n"))
    return counts, layout


def has_value(layout: SlotLayout) -> Column:
    """Whether a row of value counts holds a value; if not, it counts a column's NULLs."""
    found = F.lit(False)
    for name, _ in layout.slots:
        found = found | F.col(name).isNotNull()
    return found


def numeric_slots(layout: SlotLayout) -> list[tuple[str, DataType]]:
    return [(name, dt) for name, dt in layout.slots if is_numeric(dt)]


def bound_text(layout: SlotLayout, suffix: str) -> Column:
    """Minimum or maximum as text, from the numeric slots' ``<slot>_<suffix>`` columns."""
    parts = [render_number(F.col(f"{name}_{suffix}"), dt) for name, dt in numeric_slots(layout)]
    if not parts or not layout.numeric_ordinals:
        return F.lit(None).cast("string")
    # The bigint slot also holds booleans, dates and timestamps: only
    # numeric columns report a min and max.
    return F.when(F.col("_ord").isin(*layout.numeric_ordinals), F.coalesce(*parts))


def stats_from_counts(counts: DataFrame, layout: SlotLayout, group_cols: Sequence[str] = ()) -> DataFrame:
    """Second stage: fold value counts into per-column statistics.

    Returns ``(_g1.., _ord, rows, nulls, distinct_count, min_value, max_value)``.
    """
    gcols = [f"_g{i}" for i in range(1, len(group_cols) + 1)]
    filled = has_value(layout)
    aggs = [
        F.sum("_n").alias("rows"),
        F.coalesce(F.sum(F.when(~filled, F.col("_n"))), F.lit(0)).alias("nulls"),
        F.count(F.when(filled, F.lit(1))).alias("distinct_count"),
    ]
    for name, _ in numeric_slots(layout):
        aggs += [F.min(name).alias(f"{name}_min"), F.max(name).alias(f"{name}_max")]
    stats = counts.groupBy(*gcols, "_ord").agg(*aggs)

    return stats.select(
        *gcols,
        "_ord",
        "rows",
        "nulls",
        "distinct_count",
        bound_text(layout, "min").alias("min_value"),
        bound_text(layout, "max").alias("max_value"),
    )


def _value_text(slot: Column, data_type: DataType) -> Column:
    """A slot's value as text in the notation of the column that it came from."""
    if is_numeric(data_type):
        return render_number(slot, canonical_value(slot, data_type)[1])
    if isinstance(data_type, BooleanType):
        return slot.cast("boolean").cast("string")
    if isinstance(data_type, DateType):
        return F.date_from_unix_date(slot.cast("int")).cast("string")
    if isinstance(data_type, TimestampType):
        return F.timestamp_micros(slot).cast("string")
    if isinstance(data_type, BinaryType):
        return F.hex(slot)
    if isinstance(data_type, (ArrayType, MapType, StructType)):
        return F.to_json(slot)
    return slot.cast("string")


def repeated_values(df: DataFrame, key: str) -> DataFrame:
    """The values behind each column's duplicate_count, one row per column and value.

    Columns: column_name, ``first_<key>`` (the smallest key that holds the value), is_null,
    value (as text), occurrences, duplicates. A column's duplicates add up to
    its duplicate_count in ``table_profile``: every NULL counts, and every other value
    but for its first occurrence. Values are equal as they are there.
    """
    fields = list(df.schema.fields)
    slots: dict[str, tuple[str, DataType]] = {}
    per_column = _column_slots(fields, slots)
    names = [name for name, _ in slots.values()]
    keyed = _by_position(df).withColumn("_key", F.col(f"_c{df.columns.index(key) + 1}"))
    stacked = _stack(keyed, ["_key"], per_column, list(slots.values()))
    counts = stacked.groupBy("_ord", *names).agg(F.count(F.lit(1)).alias("occurrences"), F.min("_key").alias(f"first_{key}"))

    is_null = F.lit(True)
    for name in names:
        is_null = is_null & F.col(name).isNull()
    text = F.lit(None).cast("string")
    for i, (f, (slot, _)) in enumerate(zip(fields, per_column), 1):
        if slot is not None:
            text = F.when(F.col("_ord") == i, _value_text(F.col(slot), f.dataType)).otherwise(text)
    repeated = counts.withColumn("is_null", is_null).where(F.col("is_null") | (F.col("occurrences") > 1))
    meta = column_metadata(df.sparkSession, fields)
    return repeated.join(F.broadcast(meta), "_ord").select(  # one row per column of the schema
        "column_name", f"first_{key}", "is_null", text.alias("value"), "occurrences",
        (F.col("occurrences") - F.when(F.col("is_null"), 0).otherwise(1)).alias("duplicates"),
    )


def column_stats(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact per-column statistics from one scan of ``df``.

    Returns ``(_g1.., _ord, rows, nulls, distinct_count, min_value, max_value)``
    with one row per group and column that has at least one row. ``group_cols``
    lets one scan profile several logical tables, e.g. one per source file.
    """
    counts, layout = value_counts(df, group_cols)
    return stats_from_counts(counts, layout, group_cols)


def profile_from_stats(spark: SparkSession, fields: Sequence[StructField], stats: DataFrame) -> DataFrame:
    """Join per-column statistics onto the column list: one profile row per column."""
    meta = column_metadata(spark, fields)
    joined = meta.join(stats, "_ord", "left")
    return joined.select(*profile_columns())


def profile_columns() -> list[Column]:
    """The profile of a column from its rows, nulls, distinct_count, min_value and max_value."""
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    distinct = F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint")
    return [
        F.col("_ord").alias("ordinal"),
        F.col("column_name"),
        percent_2dp(F.coalesce(F.col("nulls"), F.lit(0)), rows).alias("null_percentage"),
        distinct.alias("distinct_count"),
        (rows - distinct).alias("duplicate_count"),
        F.col("min_value"),
        F.col("max_value"),
        F.col("data_type"),
    ]


def table_profile(df: DataFrame) -> DataFrame:
    """Profile every top-level column of ``df`` in one pass.

    One row per column, in schema order: ordinal (1-based), column_name,
    null_percentage (NULL for an empty table), distinct_count (exact, NULL not
    counted), duplicate_count (rows - distinct, so NULLs are duplicates),
    min_value and max_value (numeric columns only, as text), data_type.
    """
    # The statistics side has one row per column: its size is bounded by the
    # schema, never by the data. Joining from the column list keeps a row for
    # every column even when the table is empty.
    return profile_from_stats(df.sparkSession, list(df.schema.fields), column_stats(df))


def grouped_profile(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Profile each group of ``df`` (e.g. each source file) as its own table, in one scan.

    Returns the group columns under their own names followed by the profile
    columns. Groups without rows do not appear.
    """
    fields = _value_columns(df, group_cols)
    meta = column_metadata(df.sparkSession, fields)
    stats = column_stats(df, group_cols)
    joined = stats.join(F.broadcast(meta), "_ord", "inner")
    gsel = [F.col(f"_g{i}").alias(g) for i, g in enumerate(group_cols, 1)]
    return joined.select(*gsel, *profile_columns())


def multi_table_profile(tables: Iterable[tuple[str | Sequence[str], DataFrame]],
                        label_cols: Sequence[str] = ("table_name",)) -> DataFrame:
    """Profile many tables in one job; each table is scanned once.

    ``tables`` yields ``(label, DataFrame)``; a label is one string per name in
    ``label_cols`` (a plain string when there is one). Each table keeps its own
    slot layout, so its stacked rows carry only the slot types its columns
    use; the per-table plans are unioned and run as one job. (One layout shared
    by all tables would save stages but widen every stacked row with the other
    tables' slot types, which costs more in shuffle bytes than it saves.)
    Returns the label columns followed by the profile columns.
    """
    parts = []
    for label, df in tables:
        values = (label,) if isinstance(label, str) else tuple(label)
        if len(values) != len(label_cols):
            raise ValueError(f"label {label!r} does not match the label columns {list(label_cols)}")
        labels = [F.lit(v).cast("string").alias(c) for c, v in zip(label_cols, values)]
        parts.append(table_profile(df).select(*labels, *PROFILE_COLUMNS))
    if not parts:
        raise ValueError("no tables to profile")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Single-metric operators. These need no distinct counts, so they run as one
# global aggregate: each task folds its rows into one buffer and only those
# buffers are shuffled.
# ---------------------------------------------------------------------------


def _unpivot_one_row(agg_row: DataFrame, names: Sequence[str], value_cols: Sequence[Sequence[str]],
                     out_names: Sequence[str]) -> DataFrame:
    """Turn a one-row aggregate into one row per column, carrying the real names."""
    structs = []
    for i, name in enumerate(names):
        structs.append(
            F.struct(
                F.lit(i + 1).alias("ordinal"),
                F.lit(name).alias("column_name"),
                *[F.col(c).alias(o) for c, o in zip(value_cols[i], out_names)],
            )
        )
    return agg_row.select(F.inline(F.array(*structs)))


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows, NULL-filled and repeated rows included."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def row_counts(tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """One ``(table_name, row_count)`` row per table, in one job."""
    parts = [row_count(df).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_counts(df: DataFrame) -> DataFrame:
    """``(ordinal, column_name, rows, null_count)`` per column, from one global aggregate.

    Only SQL NULL counts: '', NaN, [] and a struct of NULL fields are values.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"_c{i + 1}").isNull()).alias(f"_n{i}") for i in range(len(fields))]
    row = _by_position(df).agg(*aggs)
    return _unpivot_one_row(
        row,
        [f.name for f in fields],
        [("_rows", f"_n{i}") for i in range(len(fields))],
        ["rows", "null_count"],
    )


def null_percentages(df: DataFrame) -> DataFrame:
    """``(column_name, null_percentage)``: NULLs / rows * 100, two decimals, NULL if empty."""
    counts = null_counts(df)
    return counts.select(
        "ordinal", "column_name", percent_2dp(F.col("null_count"), F.col("rows")).alias("null_percentage")
    )


def numeric_min_max(df: DataFrame) -> DataFrame:
    """``(column_name, min_value, max_value)``; NULL for non-numeric columns.

    Values compare in their own type (NaN above everything) and are rendered
    as text afterwards; floats are widened to double first.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    cols = []
    for i, f in enumerate(fields):
        if is_numeric(f.dataType):
            c = F.col(f"_c{i + 1}")
            aggs += [
                render_number(F.min(c), f.dataType).alias(f"_lo{i}"),
                render_number(F.max(c), f.dataType).alias(f"_hi{i}"),
            ]
            cols.append((f"_lo{i}", f"_hi{i}"))
        else:
            aggs += [F.lit(None).cast("string").alias(f"_lo{i}"), F.lit(None).cast("string").alias(f"_hi{i}")]
            cols.append((f"_lo{i}", f"_hi{i}"))
    row = _by_position(df).agg(*aggs)
    return _unpivot_one_row(row, [f.name for f in fields], cols, ["min_value", "max_value"])


# ---------------------------------------------------------------------------
# Approximate profile: no value shuffle at all. Each row is stacked into one
# row per column holding a 64-bit hash of the column's normalised value; one
# HyperLogLog++ sketch per column is folded in every task and merged once.
# ---------------------------------------------------------------------------

# Relative standard deviation of the HyperLogLog++ estimate. 0.01 keeps every
# column within 5% (five standard deviations) for 16 KB of state per column.
APPROX_RSD = 0.01


def _sketch_value(c: Column, data_type: DataType) -> Column:
    """Normalise a value so equal values hash equally: -0.0 as 0.0, one NaN, sorted map entries, at any depth."""
    if isinstance(data_type, (FloatType, DoubleType)):
        d = c.cast("double")
        return F.when(F.isnan(d), F.lit(float("nan"))).when(d == 0.0, F.lit(0.0)).otherwise(d)
    if isinstance(data_type, MapType):
        def entry(e: Column) -> Column:
            return F.struct(_sketch_value(e["key"], data_type.keyType), _sketch_value(e["value"], data_type.valueType))

        return F.array_sort(F.transform(F.map_entries(c), entry))
    if isinstance(data_type, ArrayType):
        return F.transform(c, lambda x: _sketch_value(x, data_type.elementType))
    if isinstance(data_type, StructType):
        parts = [_sketch_value(c.getField(f.name), f.dataType).alias(f"_{i}") for i, f in enumerate(data_type.fields)]
        return F.when(c.isNotNull(), F.struct(*parts))
    if isinstance(data_type, VariantType):
        return F.to_json(c)
    return c


def _sketch_bits(rsd: float) -> int:
    """Base-2 logarithm of the registers that a sketch of this relative standard deviation needs."""
    return min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))


def _approx_stats(df: DataFrame, rsd: float) -> DataFrame:
    """Per column: rows, nulls, estimated distinct values, numeric min and max (rendered)."""
    fields = list(df.schema.fields)
    numeric_types = sorted({canonical_value(F.lit(None), f.dataType)[0] for f in fields if is_numeric(f.dataType)})
    slot_type = {}
    for f in fields:
        if is_numeric(f.dataType):
            key, dt, _ = canonical_value(F.lit(None), f.dataType)
            slot_type[key] = dt
    slot_name = {k: f"_m{i}" for i, k in enumerate(numeric_types)}

    rows = []
    for i, f in enumerate(fields, 1):
        c = F.col(f"_c{i}")
        parts = [
            F.lit(i).alias("_ord"),
            F.when(c.isNotNull(), F.xxhash64(_sketch_value(c, f.dataType))).alias("_h"),
        ]
        mine = canonical_value(c, f.dataType)[0] if is_numeric(f.dataType) else None
        for key in numeric_types:
            if key == mine:
                parts.append(canonical_value(c, f.dataType)[2].alias(slot_name[key]))
            else:
                parts.append(F.lit(None).cast(slot_type[key]).alias(slot_name[key]))
        rows.append(F.struct(*parts))
    stacked = _by_position(df).select(F.inline(F.array(*rows)))
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_h").isNull()).alias("nulls"),
        F.hll_sketch_estimate(F.hll_sketch_agg("_h", F.lit(_sketch_bits(rsd)))).alias("distinct_count"),
    ]
    for key in numeric_types:
        aggs += [F.min(slot_name[key]).alias(f"{slot_name[key]}_min"), F.max(slot_name[key]).alias(f"{slot_name[key]}_max")]
    stats = stacked.groupBy("_ord").agg(*aggs)

    def rendered(suffix: str) -> Column:
        parts = [render_number(F.col(f"{slot_name[k]}_{suffix}"), slot_type[k]) for k in numeric_types]
        return F.coalesce(*parts, F.lit(None).cast("string")) if parts else F.lit(None).cast("string")

    return stats.select("_ord", "rows", "nulls", "distinct_count",
                        rendered("min").alias("min_value"), rendered("max").alias("max_value"))


def approx_distinct_counts(df: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``(ordinal, column_name, approx_distinct_count)``, one scan, sketches only."""
    meta = column_metadata(df.sparkSession, list(df.schema.fields))
    stats = _approx_stats(df, rsd)
    joined = meta.join(stats, "_ord", "left")
    return joined.select(
        F.col("_ord").alias("ordinal"),
        "column_name",
        F.coalesce(F.col("distinct_count"), F.lit(0)).alias("approx_distinct_count"),
    )


def approx_table_profile(df: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Profile with exact null share and min/max and estimated distinct counts.

    One scan; duplicate_count = rows - estimate, never below 0.
    """
    meta = column_metadata(df.sparkSession, list(df.schema.fields))
    stats = _approx_stats(df, rsd)
    joined = meta.join(stats, "_ord", "left")
    rows = F.coalesce(F.col("rows"), F.lit(0))
    nulls = F.coalesce(F.col("nulls"), F.lit(0))
    distinct = F.least(F.coalesce(F.col("distinct_count"), F.lit(0)), rows - nulls)
    return joined.select(
        F.col("_ord").alias("ordinal"),
        "column_name",
        percent_2dp(nulls, rows).alias("null_percentage"),
        distinct.alias("distinct_count"),
        F.greatest(rows - distinct, F.lit(0)).alias("duplicate_count"),
        "min_value",
        "max_value",
        "data_type",
    )


# ---------------------------------------------------------------------------
# Stamping and reporting.
# ---------------------------------------------------------------------------


def profile_row_id(run_id: Column, datasource: Column, table_name: Column, column_name: Column) -> Column:
    """Stable 64-bit id of a stored profile row: equal across replays of one run."""
    return F.xxhash64(F.lit("data_profile"), run_id, datasource, table_name, column_name)


def profile_records(profile: DataFrame, datasource: str | Column, table_name: str | Column,
                    run_id: str, run_time) -> DataFrame:
    """Stamp a profile with table identity, run id and run time, in the stored layout.

    ``datasource`` and ``table_name`` may be literals or columns of
    ``profile``; all rows of a run share one id and one time.
    """
    ds = datasource if isinstance(datasource, Column) else F.lit(datasource)
    tn = table_name if isinstance(table_name, Column) else F.lit(table_name)
    rid = F.lit(run_id)
    when = F.lit(run_time).cast("timestamp")
    return profile.select(
        profile_row_id(rid, ds, tn, F.col("column_name")).alias("id"),
        ds.cast("string").alias("datasource"),
        tn.cast("string").alias("table_name"),
        when.alias("profile_date"),
        F.col("column_name"),
        F.col("null_percentage").cast("double"),
        F.col("distinct_count").cast("bigint"),
        F.col("duplicate_count").cast("bigint"),
        F.col("min_value").cast("string"),
        F.col("max_value").cast("string"),
        rid.alias("run_id"),
    )


def profile_report(data_profile: DataFrame, run_id: str | None = None) -> DataFrame:
    """Dashboard view of stored profiles: one row per stored id, values unchanged."""
    rows = data_profile
    if run_id is not None:
        rows = rows.where(F.col("run_id") == F.lit(run_id))
    return rows.select(
        "id", "table_name", "column_name", "null_percentage", "distinct_count",
        "duplicate_count", "min_value", "max_value",
    ).dropDuplicates(["id"])
