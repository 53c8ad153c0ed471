"""Keys and anomalies on small random tables against plain comparisons."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from tablewatch.operators.anomalies import profile_anomalies


def keys_by_comparison(names, rows):
    found = []
    for size in range(1, len(names) + 1):
        for chosen in combinations(range(len(names)), size):
            cells = [tuple(r[i] for i in chosen) for r in rows]
            known = any(set(k) <= set(chosen) for k in found)
            if not known and all(None not in c for c in cells) and len(set(cells)) == len(cells):
                found.append(chosen)
    return sorted(",".join(names[i] for i in k) for k in found)


def test_anomalies_do_not_depend_on_blocks(spark):
    rnd = random.Random(1)
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    values = [None if i % 7 == 0 else rnd.randint(100, 110) + 30 * (i % 40 == 39) for i in range(200)]
    rows = [(i, "db", "t", start + dt.timedelta(hours=9 * i), "c", 5.0, v, 3, None, None, f"r{i}") for i, v in enumerate(values)]
    history = spark.createDataFrame(rows, "id long, datasource string, table_name string, profile_date timestamp, column_name string, null_percentage double, distinct_count long, duplicate_count long, min_value string, max_value string, run_id string")
    expected = []
    for i, v in enumerate(values):
        before = [x for x in values[:i] if x is not None][-30:]
        if v is not None and len(before) >= 10 and not 2 * min(before) - max(before) <= v <= 2 * max(before) - min(before):
            expected.append((f"r{i}", float(v), float(min(before)), float(max(before))))
    assert expected
    for block in (31, 50, 10_000):
        found = profile_anomalies(history.union(history), block).collect()
        assert sorted((r.run_id, r.value, r.low, r.high) for r in found) == sorted(expected)
        assert {r.metric for r in found} == {"distinct_count"}


def test_anomalies_read_the_compared_metrics_only(spark, scratch):
    spark.sql("select 1L id, 'db' datasource, 't' table_name, timestamp'2024-01-01' profile_date, 'c' column_name, 5.0D null_percentage, "
              "1L distinct_count, 2L duplicate_count, '1' min_value, '9' max_value, 'r' run_id").write.parquet(f"{scratch}/history")
    found = profile_anomalies(spark.read.parquet(f"{scratch}/history"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "distinct_count" in plan and "min_value" not in plan
