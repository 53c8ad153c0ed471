"""Types that the values of text columns really have, and the values that don't fit them.

Exports hold every field as text. A column is an integer, number or date column if more than
half of its values in all files fit, and a text column otherwise. Spaces around values are
ignored, and a value without anything else is NULL. All columns but the one that names the file must be text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.operators.profiling import quote_name

#: How values of each type are written, in the order in which types are tried, and the type they are stored with.
#: The possessive quantifiers keep long runs of digits from being tried again and again.
FORMATS = {
    "integer": (r"^[+-]?[0-9]++\z", "bigint"),
    "number": (r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+\z", "double"),
    "date": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date"),
}


def trimmed(value: Column) -> Column:
    """The value without spaces around it; NULL if nothing is left."""
    return F.nullif(F.trim(value), F.lit(""))


def as_type(value: Column, kind: str) -> Column:
    """A trimmed value as ``kind``; NULL if it doesn't fit."""
    if kind == "text":
        return value
    written, stored = FORMATS[kind]
    return F.when(value.rlike(written), value.try_cast(stored))


def value_fits(df: DataFrame, file: str) -> DataFrame:
    """By file and column: the values, those that fit each type, and the range of integers and numbers."""
    cells = [F.struct(F.lit(c).alias("column_name"), trimmed(F.col(quote_name(c))).alias("value")) for c in df.columns if c != file]
    values = df.select(F.col(quote_name(file)).alias("file"), F.inline(F.array(*cells)))
    typed = values.select("file", "column_name", "value", *[as_type(F.col("value"), kind).alias(kind) for kind in FORMATS])
    ranges = [
        # Adding zero turns -0.0 into 0.0, which would otherwise be either.
        (f(F.col(kind)).cast("double") + F.lit(0.0)).alias(f"{name}_{kind}")
        for kind in ("integer", "number") for name, f in (("min", F.min), ("max", F.max))
    ]
    return typed.groupBy("file", "column_name").agg(F.count("value").alias("value_count"), *[F.count(kind).alias(kind) for kind in FORMATS], *ranges)


def detected_types(fits: DataFrame, columns: list[str]) -> dict[str, str]:
    """The type of each column, from the counts of all files; text without values."""
    whole = fits.groupBy("column_name").agg(*[F.sum(c).alias(c) for c in ("value_count", *FORMATS)])
    # One row per column of the table.
    found = {r.column_name: next((kind for kind in FORMATS if 2 * r[kind] > r.value_count), "text") for r in whole.collect()}
    return {c: found.get(c, "text") for c in columns}


def typed_rows(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """The rows with each column in ``types`` as its type; values that don't fit are NULL."""
    return df.select(*[as_type(trimmed(F.col(quote_name(c))), types[c]).alias(c) if c in types else F.col(quote_name(c)) for c in df.columns])


def misfits(df: DataFrame, types: dict[str, str], file: str) -> DataFrame:
    """One row for each value that doesn't fit its column's type, as it was written: file, column_name, detected_type and value."""
    cells = []
    for c, kind in types.items():
        value = trimmed(F.col(quote_name(c)))
        fails = value.isNotNull() & as_type(value, kind).isNull()
        cells.append(F.when(fails, F.struct(F.lit(c).alias("column_name"), F.lit(kind).alias("detected_type"), F.col(quote_name(c)).alias("value"))))
    return df.select(F.col(quote_name(file)).alias("file"), F.inline(F.array_compact(F.array(*cells))))


def file_report(fits: DataFrame, types: dict[str, str], file: str) -> DataFrame:
    """By file and column: the detected type, values, misfits, and the range of integers and numbers."""
    kind = F.element_at(F.create_map(*[F.lit(x) for pair in types.items() for x in pair]), F.col("column_name"))

    def of_type(choices: dict[str, Column]) -> Column:
        return F.coalesce(*[F.when(F.col("detected_type") == name, c) for name, c in choices.items()])

    fitting = of_type({k: F.col(k) for k in FORMATS} | {"text": F.col("value_count")})
    ranges = [of_type({k: F.col(f"{name}_{k}") for k in ("integer", "number")}).alias(f"{name}_value") for name in ("min", "max")]
    return fits.withColumn("detected_type", kind).select(
        F.col("file").alias(file), "column_name", "detected_type", "value_count", (F.col("value_count") - fitting).alias("misfit_count"), *ranges)

