"""The sliced predecessor lookup equals a plain lag, with and without hot buckets."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewatch.operators.ordering import with_previous


@pytest.mark.parametrize("slice_micros", [3_600_000_000, 60_000_000])
def test_matches_plain_lag(spark, slice_micros):
    rnd = random.Random(3)
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(2000):
        key = rnd.choice(["hot", "hot", "hot", "a", "b"])
        if key == "hot" and i % 2:
            # A burst: many rows of the hot key within two hours, some at the same instant.
            when = t0 + dt.timedelta(seconds=rnd.randrange(0, 7200) // 10 * 10)
        else:
            when = t0 + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))
        rows.append((i, key, when, rnd.choice([None, "x", "y"])))
    df = spark.createDataFrame(rows, "id bigint, k string, t timestamp, v string")
    mine = {r["id"]: (r["prev_id"], r["prev_v"], r["prev__exists"])
            for r in with_previous(df, ["k"], "t", "id", ["id", "v"], slice_micros=slice_micros).collect()}
    w = Window.partitionBy("k").orderBy("t", "id")
    ref = {r["id"]: (r["p"], r["pv"], r["p"] is not None)
           for r in df.select("id", F.lag("id").over(w).alias("p"), F.lag("v").over(w).alias("pv")).collect()}
    assert mine == ref
