"""Positions of pattern matches in whole texts, with Spark's own functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Items walked through at a time. Arrays are copied when they grow, so they grow in two steps.
BLOCK = 128


def bound(value: Column, body) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items."""
    def cut(every: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(every), F.lit(BLOCK)), lambda i: i < F.size(every))
        return F.transform(starts, lambda i: F.slice(every, i + 1, BLOCK))

    return bound(items, cut)


def walked(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step(at, item)`` gives for each item, where ``at`` is 0 first and then the step's own first value.

    ``kind`` is the type of the results. The time grows in proportion to the number of items.
    """
    def state(at: Column, out: Column) -> Column:
        return F.struct(at.alias("at"), out.alias("out"))

    def add(done: Column, item: Column) -> Column:
        at, result = step(done["at"], item)
        return state(at, F.concat(done["out"], F.array(result)))

    def add_block(done: Column, part: Column) -> Column:
        inner = F.aggregate(part, state(done["at"], F.array().cast(f"array<{kind}>")), add)
        return bound(inner, lambda i: state(i["at"], F.concat(done["out"], F.array(i["out"]))))

    start = state(F.lit(0), F.array().cast(f"array<array<{kind}>>"))
    return F.aggregate(blocks(items), start, add_block, lambda done: F.flatten(done["out"]))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches, in order, as structs of start, end and value.

    Positions count code points from 0, ends are exclusive. The pattern must not
    match the empty string. No match or a null text gives an empty array.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pieces = F.arrays_zip(between.alias("gap"), found.alias("value"))

    def place(at: Column, piece: Column) -> tuple[Column, Column]:
        start, end = at + F.char_length(piece["gap"]), at + F.char_length(piece["gap"]) + F.char_length(piece["value"])
        return end, F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"))

    kind = "struct<start:int,end:int,value:string>"
    placed = walked(F.filter(pieces, lambda pair: pair["value"].isNotNull()), place, kind)
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(f"array<{kind}>"))
