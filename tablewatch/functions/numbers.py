"""Numeric helpers: percentages rounded the monitor's way, and value rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FloatType


def round_2dp(x: Column) -> Column:
    """Round a double to two decimals, half to even on its exact binary value.

    This is what Python's ``round(x, 2)`` does. ``format_number`` rounds the
    exact binary value half-even, whereas ``round`` and ``bround`` do not
    (1/32*100 must give 3.12, 1/4000*100 must give 0.03). The grouping
    separator cannot appear because callers only pass magnitudes below 1000.
    """
    return F.format_number(x, 2).cast("double")


def percent_2dp(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` to two decimals; NULL when ``whole`` is 0 or NULL."""
    share = F.try_divide(part.cast("double"), whole.cast("double"))
    return round_2dp(share * F.lit(100.0))


def render_number(value: Column, data_type: DataType) -> Column:
    """Render a numeric value as text; floats are widened to double first."""
    if isinstance(data_type, FloatType):
        value = value.cast("double")
    return value.cast("string")
