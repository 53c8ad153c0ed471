"""Typed loads of text exports against a plain reading of the same values."""

from __future__ import annotations

import datetime as dt
import os
import random
import re

from tablewatch.plans.jobs import typed_load
from tablewatch.store import Generations

WRITTEN = ["7", "-007", "+3", "9223372036854775807", "9223372036854775808", "1.5", ".5", "5.", "1e3", "-0.0", "1E+2", ".", "1e", "2024-02-29",
           "2023-02-29", "2024-1-1", "x", "NaN", "1,5", "", "  ", " 12 ", "\t4", "5\n", "٣", None]


def read_plainly(value):
    """The value as each type that it fits."""
    found = {}
    if re.fullmatch("[+-]?[0-9]+", value) and -(2**63) <= int(value) < 2**63:
        found["integer"] = int(value)
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value):
        found["number"] = float(value)
    if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        try:
            found["date"] = dt.date.fromisoformat(value)
        except ValueError:
            pass
    return found


def test_typed_load_equals_a_plain_reading(spark, scratch):
    rnd = random.Random(1)
    names = ["whole", "a.b", "c`d", "value", "none"]
    weights = [[40 if read_plainly((v or "").strip(" ")).get(kind) is not None else 1 for v in WRITTEN] for kind in ("integer", "number", "date", "text")]
    rows = [(f"f{rnd.randrange(3)}", *[rnd.choices(WRITTEN, w)[0] for w in weights], None) for _ in range(400)]
    exports = spark.createDataFrame(rows, "`column_name` string, " + ", ".join(f"`{n.replace('`', '``')}` string" for n in names))
    found = [tuple(r) for r in typed_load(exports, "column_name", scratch).collect()]

    expected, loaded, aside = [], [[r[0]] for r in rows], []
    for i, name in enumerate(names, 1):
        values = [(r[0], r[i], (r[i] or "").strip(" ")) for r in rows]
        fits = [read_plainly(v) for _, _, v in values]
        given = sum(v != "" for _, _, v in values)
        kind = next((k for k in ("integer", "number", "date") if 2 * sum(k in f for f in fits) > given), "text")
        typed = [(v or None) if kind == "text" else f.get(kind) for (_, _, v), f in zip(values, fits)]
        for row, value in zip(loaded, typed):
            row.append(value)
        wrong = [(file, name, kind, written) for (file, written, v), t in zip(values, typed) if v and t is None]
        aside += wrong
        for file in sorted({r[0] for r in rows}):
            own = [t for (f, _, v), t in zip(values, typed) if f == file and t is not None]
            numbers = own if kind in ("integer", "number") else []
            expected.append((file, name, kind, sum(f == file and v != "" for f, _, v in values), sum(w[0] == file for w in wrong),
                             float(min(numbers)) if numbers else None, float(max(numbers)) if numbers else None))
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert {e[2] for e in expected} == {"integer", "number", "date", "text"}
    folder = Generations(spark, scratch).current_folder()
    assert sorted(map(repr, map(tuple, spark.read.parquet(f"{folder}/rows").collect()))) == sorted(map(repr, map(tuple, loaded)))
    assert sorted(map(tuple, spark.read.parquet(f"{folder}/misfits").collect())) == sorted(aside) != []


def test_typed_load_without_rows(spark, scratch):
    assert typed_load(spark.createDataFrame([], "f string, a string"), "f", scratch).collect() == []
