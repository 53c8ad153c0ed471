"""Walking previous_schema_id links."""

from __future__ import annotations

from tablewatch.operators.chains import schema_version_chains

SCHEMA = ("id bigint, datasource string, table_name string, detected_schema string, "
          "detected_on timestamp, change_detected boolean, previous_schema_id bigint")


def test_roots_depths_breaks_and_cycles(spark):
    links = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 6: 99, 7: 6, 8: 9, 9: 8, 10: 8, 11: 11}
    rows = [(i, "pg", "t", "{}", None, False, p) for i, p in links.items()] + [(3, "pg", "t", "{}", None, False, 2)]
    out = {r["id"]: (r["root_id"], r["depth"], r["broken"])
           for r in schema_version_chains(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[1] == (1, 0, False)
    assert out[5] == (1, 4, False)
    assert out[6] == (6, 0, True)
    assert out[7] == (6, 1, True)
    assert out[8] == (None, None, True) and out[10] == (None, None, True) and out[11] == (None, None, True)
    assert len(out) == len(links)


def test_long_chain(spark):
    n = 300
    rows = [(i, "pg", "t", "{}", None, False, i - 1 if i > 1 else None) for i in range(1, n + 1)]
    out = {r["id"]: (r["root_id"], r["depth"]) for r in schema_version_chains(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(out[i] == (1, i - 1) for i in range(1, n + 1))
