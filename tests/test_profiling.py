"""Column profiling: small hand-made tables with odd values, and laws on random ones."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewatch.operators import profiling as P


def _profile(df):
    return {r["column_name"]: r.asDict() for r in P.table_profile(df).collect()}


def test_mixed_table_by_hand(spark):
    schema = ("id bigint, email string, age int, balance decimal(10,2), score double, "
              "active boolean, signup date, bonus int")
    d = decimal.Decimal
    rows = [
        (1, "a@x.test", 30, d("10.50"), 1.5, True, dt.date(2024, 1, 1), None),
        (2, "b@x.test", 9, d("-3.25"), 1.5, False, dt.date(2024, 1, 2), None),
        (3, "a@x.test", None, d("100.00"), 2.0, True, dt.date(2024, 1, 2), None),
        (4, None, 100, d("10.50"), None, None, None, None),
        (5, "", 30, None, -0.5, True, dt.date(2024, 3, 1), None),
        (6, "A@x.test", None, d("0.00"), 2.0, False, dt.date(2024, 1, 1), None),
    ]
    p = _profile(spark.createDataFrame(rows, schema))
    expected = {
        "id": (0.0, 6, 0, "1", "6"),
        "email": (16.67, 4, 2, None, None),
        "age": (33.33, 3, 3, "9", "100"),
        "balance": (16.67, 4, 2, "-3.25", "100.00"),
        "score": (16.67, 3, 3, "-0.5", "2.0"),
        "active": (16.67, 2, 4, None, None),
        "signup": (16.67, 3, 3, None, None),
        "bonus": (100.0, 0, 6, None, None),
    }
    for name, (pct, distinct, dup, lo, hi) in expected.items():
        r = p[name]
        assert (r["null_percentage"], r["distinct_count"], r["duplicate_count"], r["min_value"], r["max_value"]) \
            == (pct, distinct, dup, lo, hi), name
    assert [r["ordinal"] for r in P.table_profile(spark.createDataFrame(rows, schema)).orderBy("ordinal").collect()] \
        == list(range(1, 9))


def test_decimals_of_every_width_keep_exact_values(spark):
    # Precision up to 18 is counted as unscaled bigints, wider decimals in their own slot.
    d = decimal.Decimal
    rows = [
        (d("-99999999999999.9999"), d("12345"), d("-0.01"), d("1.10")),
        (d("99999999999999.9999"), d("-12345"), d("0.01"), d("1.1")),
        (d("0.0001"), d("0"), None, d("99999999999999999.99")),
        (d("0.0001"), None, d("-0.01"), d("-0.5")),
    ]
    schema = "a decimal(18,4), b decimal(5,0), c decimal(3,2), w decimal(19,2)"
    p = _profile(spark.createDataFrame(rows, schema))
    assert (p["a"]["distinct_count"], p["a"]["min_value"], p["a"]["max_value"]) == \
        (3, "-99999999999999.9999", "99999999999999.9999")
    assert (p["b"]["distinct_count"], p["b"]["min_value"], p["b"]["max_value"]) == (3, "-12345", "12345")
    assert (p["c"]["distinct_count"], p["c"]["min_value"], p["c"]["max_value"]) == (2, "-0.01", "0.01")
    assert (p["w"]["distinct_count"], p["w"]["min_value"], p["w"]["max_value"]) == \
        (3, "-0.50", "99999999999999999.99")


def test_empty_table_gives_a_row_per_column(spark):
    p = _profile(spark.createDataFrame([], "a int, b string"))
    assert set(p) == {"a", "b"}
    for r in p.values():
        assert r["distinct_count"] == 0 and r["duplicate_count"] == 0
        assert r["null_percentage"] is None and r["min_value"] is None and r["max_value"] is None


@pytest.mark.parametrize("nulls,rows,expected", [(1, 32, 3.12), (1, 4000, 0.03), (1, 3, 33.33), (2, 3, 66.67)])
def test_percentage_rounds_like_python(spark, nulls, rows, expected):
    data = [(None,)] * nulls + [(1,)] * (rows - nulls)
    p = _profile(spark.createDataFrame(data, "v int"))
    assert p["v"]["null_percentage"] == expected == round(nulls / rows * 100, 2)


def test_floating_point_values(spark):
    df = spark.createDataFrame([(float("nan"),), (float("nan"),), (0.0,), (-0.0,), (1.5,), (None,)], "v double")
    r = _profile(df)["v"]
    assert r["distinct_count"] == 3 and r["duplicate_count"] == 3
    assert r["max_value"] == "NaN"
    assert float(r["min_value"]) == 0.0


def test_large_integers_are_not_widened(spark):
    df = spark.createDataFrame([(9007199254740992,), (9007199254740993,)], "v bigint")
    r = _profile(df)["v"]
    assert r["distinct_count"] == 2 and r["max_value"] == "9007199254740993"


def test_float_is_widened_before_rendering(spark):
    assert _profile(spark.createDataFrame([(0.1,)], "v float"))["v"]["min_value"] == "0.10000000149011612"
    assert float(_profile(spark.createDataFrame([(1e7,)], "v double"))["v"]["min_value"]) == 1e7


def test_nested_values(spark):
    arrays = spark.createDataFrame([(["a, b"],), (["a", "b"],), ([],), (None,)], "v array<string>")
    assert _profile(arrays)["v"]["distinct_count"] == 3
    structs = spark.sql("SELECT * FROM VALUES (named_struct('a', CAST(NULL AS INT))), (named_struct('a', 1)), "
                        "(CAST(NULL AS STRUCT<a: INT>)) AS t(v)")
    r = _profile(structs)["v"]
    assert r["distinct_count"] == 2 and r["null_percentage"] == 33.33
    maps = spark.sql("SELECT * FROM VALUES (map('a', 1, 'b', 2)), (map('b', 2, 'a', 1)), "
                     "(CAST(NULL AS MAP<STRING, INT>)) AS t(v)")
    assert _profile(maps)["v"]["distinct_count"] == 1
    variants = spark.sql("SELECT parse_json(j) AS v FROM VALUES ('{\"a\":1,\"b\":2}'), ('{\"b\":2,\"a\":1}') AS t(j)")
    assert _profile(variants)["v"]["distinct_count"] == 1


def test_awkward_column_names(spark):
    df = spark.createDataFrame([(1, 2, 3, 4)], ["a.b", "with space", "back`tick", " lead"])
    assert set(_profile(df)) == {"a.b", "with space", "back`tick", " lead"}


def test_type_labels(spark):
    df = spark.sql("SELECT CAST(1 AS TINYINT) a, CAST(1 AS DECIMAL(12,2)) b, map('k', 1) c, array(CAST(1.0 AS FLOAT)) d")
    labels = {r["column_name"]: r["data_type"] for r in P.table_profile(df).collect()}
    assert labels == {
        "a": "ByteType()",
        "b": "DecimalType(12,2)",
        "c": "MapType(StringType(), IntegerType(), False)",
        "d": "ArrayType(FloatType(), False)",
    }


def test_profile_reads_the_source_once_without_python(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.range(100).selectExpr("id", "CAST(id % 7 AS STRING) s", "id * 0.5 d").write.parquet(path)
    plan = P.table_profile(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_planning_starts_no_job(spark):
    df = spark.range(100).groupBy((F.col("id") % 3).alias("k")).count()
    spark.sparkContext.setJobGroup("planning", "planning")
    P.table_profile(df)
    P.approx_table_profile(df)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert list(jobs) == []


@pytest.mark.parametrize("scale", [0, 2, 7, 8, 12, 18])
def test_decimals_keep_all_digits(spark, scale):
    text = f"0.{'123456789012345678'[:scale]}" if scale else "7"
    df = spark.range(1).select(F.lit(text).cast(f"decimal(18,{scale})").alias("d"), F.lit(text).cast(f"decimal(38,{scale})").alias("wide"))
    both = [{r["column_name"]: (r["min_value"], r["max_value"]) for r in f(df).collect()} for f in (P.table_profile, P.numeric_min_max)]
    assert both[0] == both[1]
    assert {decimal.Decimal(low) for low, _ in both[0].values()} == {decimal.Decimal(text)}


def test_local_times_in_a_daylight_saving_gap_stay_apart(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' t UNION ALL SELECT timestamp_ntz'2024-03-10 03:30:00'")
        assert P.table_profile(df).first()["distinct_count"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_columns_that_differ_in_case_only(spark):
    df = spark.createDataFrame([("a", 1), ("a", None)], "x string, y int").toDF("Email", "email")
    for profile in (P.table_profile, P.approx_table_profile):
        rows = {r["column_name"]: (r["distinct_count"], r["duplicate_count"]) for r in profile(df).collect()}
        assert rows == {"Email": (1, 1), "email": (1, 1)}
    assert {r["column_name"]: r["null_count"] for r in P.null_counts(df).collect()} == {"Email": 0, "email": 1}
    assert {r["column_name"]: r["max_value"] for r in P.numeric_min_max(df).collect()} == {"Email": None, "email": "1"}


def test_approximate_profile_of_nested_maps(spark):
    df = spark.sql("SELECT named_struct('m', map('a', 1, 'b', 2)) s UNION ALL SELECT named_struct('m', map('b', 2, 'a', 1))")
    assert P.approx_distinct_counts(df).first()["approx_distinct_count"] == 1


def test_grouped_profile_equals_profile_per_group(spark):
    df = spark.createDataFrame([("f1", 1, "x"), ("f1", 1, None), ("f2", 2, "y"), ("f2", None, "y")],
                               "f string, n int, s string")
    grouped = {(r["f"], r["column_name"]): r for r in P.grouped_profile(df, ["f"]).collect()}
    for f in ("f1", "f2"):
        single = _profile(df.where(f"f = '{f}'").drop("f"))
        for name, r in single.items():
            g = grouped[(f, name)]
            assert (g["null_percentage"], g["distinct_count"], g["duplicate_count"], g["min_value"]) == \
                (r["null_percentage"], r["distinct_count"], r["duplicate_count"], r["min_value"])



def test_multi_table_profile_equals_profile_per_table(spark):
    # Tables of different widths and slot types, an empty one and a NULL-typed column,
    # so ordinals and slots are shared across tables.
    d = decimal.Decimal
    tables = [
        (("db", "mixed"), spark.createDataFrame(
            [(1, "a", d("1.50"), True), (1, None, d("-2.00"), None), (3, "a", None, False)],
            "n bigint, s string, m decimal(8,2), b boolean")),
        (("db", "empty"), spark.createDataFrame([], "x double, y date")),
        (("files", "mixed"), spark.createDataFrame(
            [(0.5, None, dt.datetime(2024, 1, 1)), (float("nan"), None, None), (-0.0, None, None), (0.0, None, None)],
            "f double, z void, t timestamp")),
    ]
    got = {(r["datasource"], r["table_name"], r["column_name"]): r.asDict()
           for r in P.multi_table_profile(tables, label_cols=("datasource", "table_name")).collect()}
    expected = {}
    for (ds, name), df in tables:
        for r in P.table_profile(df).collect():
            expected[(ds, name, r["column_name"])] = {"datasource": ds, "table_name": name, **r.asDict()}
    assert got == expected
    assert got[("files", "mixed", "f")]["distinct_count"] == 3  # 0.5, NaN and 0.0 = -0.0
    assert got[("db", "empty", "x")]["null_percentage"] is None


def test_multi_table_profile_needs_one_label_per_label_column(spark):
    df = spark.range(3)
    with pytest.raises(ValueError, match="label columns"):
        P.multi_table_profile([("only_a_name", df)], label_cols=("datasource", "table_name"))
    with pytest.raises(ValueError, match="no tables"):
        P.multi_table_profile([])


def test_multi_table_profile_reads_each_source_once(spark, tmp_path):
    paths = []
    for i in range(3):
        path = str(tmp_path / f"t{i}")
        spark.range(50).selectExpr("id", f"CAST(id % {i + 2} AS STRING) s").write.parquet(path)
        paths.append(path)
    plan = P.multi_table_profile([(f"t{i}", spark.read.parquet(p)) for i, p in enumerate(paths)])
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan parquet") == 3
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


values = st.one_of(st.none(), st.integers(-5, 5))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(values, st.one_of(st.none(), st.sampled_from(["a", "b", "", " a"]))), max_size=40))
def test_profile_laws(spark, rows):
    df = spark.createDataFrame(rows, "n int, s string")
    p = _profile(df)
    again = _profile(df.repartition(3))
    for name, r in p.items():
        nulls = sum(1 for row in rows if row[0 if name == "n" else 1] is None)
        truth = len({row[0 if name == "n" else 1] for row in rows} - {None})
        assert r["distinct_count"] == truth
        assert r["distinct_count"] + r["duplicate_count"] == len(rows)
        assert r["duplicate_count"] >= nulls
        assert again[name] == r


def test_single_metric_operators_agree_with_profile(spark, sf_small):
    df = spark.read.parquet(f"{sf_small}/crm_contacts.parquet")
    p = _profile(df)
    for r in P.null_percentages(df).collect():
        assert r["null_percentage"] == p[r["column_name"]]["null_percentage"]
    for r in P.numeric_min_max(df).collect():
        assert (r["min_value"], r["max_value"]) == (p[r["column_name"]]["min_value"], p[r["column_name"]]["max_value"])


def test_approximate_profile_is_close(spark, sf_mid):
    df = spark.read.parquet(f"{sf_mid}/crm_contacts.parquet")
    exact = _profile(df)
    for r in P.approx_table_profile(df).collect():
        e = exact[r["column_name"]]
        assert r["null_percentage"] == e["null_percentage"]
        assert (r["min_value"], r["max_value"]) == (e["min_value"], e["max_value"])
        if e["distinct_count"] == 0:
            assert r["distinct_count"] == 0
        else:
            assert math.isclose(r["distinct_count"], e["distinct_count"], rel_tol=0.05)
        assert r["duplicate_count"] >= 0


def test_profile_records_stamp(spark):
    df = spark.createDataFrame([(1, "a")], "a int, b string")
    recs = P.profile_records(P.table_profile(df), "postgresql", "public.t", "run-1", dt.datetime(2024, 2, 1))
    rows = recs.collect()
    assert {r["run_id"] for r in rows} == {"run-1"}
    assert {r["profile_date"] for r in rows} == {dt.datetime(2024, 2, 1)}
    assert len({r["id"] for r in rows}) == 2
    again = P.profile_records(P.table_profile(df), "postgresql", "public.t", "run-1", dt.datetime(2024, 2, 1))
    assert sorted(r["id"] for r in again.collect()) == sorted(r["id"] for r in rows)
