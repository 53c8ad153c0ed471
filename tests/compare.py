"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "data_profile", "schema_versions", "alert_candidates", "catalog_columns", "crm_contacts",
    "contact_feed", "lineitem", "orders", "events", "documents", "pages", "embeddings", "customer",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _number_text(v):
    try:
        return ("num", _float(float(v)))
    except (TypeError, ValueError):
        return ("text", v)


def _float(x: float):
    if math.isnan(x):
        return "nan"
    if math.isinf(x):
        return "inf" if x > 0 else "-inf"
    if x == 0:
        return 0.0
    return float(f"{x:.12g}")


def canon(v, *, as_json=False, as_number=False):
    if v is None:
        return None
    if as_json and isinstance(v, str):
        return canon(json.loads(v))
    if as_number and isinstance(v, str):
        return _number_text(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return _float(v)
    if isinstance(v, decimal.Decimal):
        return _float(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        if set(v.keys()) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((str(k), canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return canon(v.asDict(recursive=True))
    return v


def rows_of(records, columns, json_cols=(), number_cols=()):
    out = []
    for r in records:
        vals = r.asDict(recursive=True) if hasattr(r, "asDict") else dict(zip(columns, r))
        out.append(tuple(
            canon(vals[c], as_json=c in json_cols, as_number=c in number_cols) for c in columns
        ))
    return Counter(out)


def assert_same(spark_df, con, sql, json_cols=(), number_cols=(), ignore=()):
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    cols = [c for c in spark_df.columns if c not in ignore]
    missing = [c for c in cols if c not in duck_cols]
    assert not missing, f"reference SQL lacks columns {missing}"
    mine = rows_of(spark_df.collect(), spark_df.columns, json_cols, number_cols)
    mine = Counter({tuple(v for c, v in zip(spark_df.columns, k) if c in cols): n for k, n in mine.items()})
    theirs = rows_of(duck_rows, duck_cols, json_cols, number_cols)
    theirs = Counter({tuple(v for c, v in zip(duck_cols, k) if c in cols): n for k, n in theirs.items()})
    only_mine = mine - theirs
    only_theirs = theirs - mine
    assert not only_mine and not only_theirs, (
        f"{sum(only_mine.values())} rows only in Spark, e.g. {list(only_mine)[:3]}; "
        f"{sum(only_theirs.values())} rows only in SQL, e.g. {list(only_theirs)[:3]}"
    )
