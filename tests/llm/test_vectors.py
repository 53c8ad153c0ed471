"""Vector codes against plain comparisons with every entry."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewatch.llm import vector_codes
from tablewatch.llm.queries import embedding_codes


def codes_by_comparing_all(vectors, entries=16):
    """Codes, errors and codebooks of (key, vector) pairs, worked out entry by entry."""
    points = {k: [int(np.floor(4096 * x)) for x in v] for k, v in vectors if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    width = len(next(iter(points.values()))) // 8
    parts = {k: [v[p * width : (p + 1) * width] for p in range(8)] for k, v in points.items()}
    books = [[parts[k][p] for k in sorted(parts)[:entries]] for p in range(8)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(books[p]))

    for _ in range(6):
        chosen = [{k: nearest(p, v[p])[1] for k, v in parts.items()} for p in range(8)]
        for p in range(8):
            for i in range(len(books[p])):
                own = [parts[k][p] for k, c in chosen[p].items() if c == i]
                if own:
                    books[p][i] = [sum(x) // len(own) for x in zip(*own)]
    last = {k: [nearest(p, v[p]) for p in range(8)] for k, v in parts.items()}
    return {k: ("".join(f"{i:02x}" for _, i in v), sum(d for d, _ in v)) for k, v in last.items()}, books


@pytest.mark.parametrize("n", [5, 300])
def test_codes_equal_comparing_all_entries(spark, n):
    rnd = np.random.default_rng(n)
    rows = [(i, (rnd.integers(-3, 4, 16) / 8 + rnd.normal(0, 0.001, 16) * (i % 3)).tolist(), "x") for i in range(n)]
    rows += [(n + i, rows[0][1], None) for i in range(5)]  # repeated vectors
    rows += [(-1, None, "x"), (-2, [None] * 16, "x"), (-3, [float("nan")] * 16, "x"), (-4, [float("-inf")] * 16, "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, code string").withColumn("a.b", F.col("vec_id"))
    books = vector_codes.fit_codebooks(table.repartition(5), "vec_id", "embedding")
    found = {r.vec_id: (r.code, r.error) for r in vector_codes.encode_vectors(table, books, "embedding").collect()}
    codes, entries = codes_by_comparing_all([(k, v) for k, v, _ in rows])
    assert found == codes
    assert [b.tolist() for b in books] == entries


def test_search_visits_the_nearest_entry_first_of_equal_ones():
    book = vector_codes.Codebook(np.array([[0, 0], [4, 0], [0, 0], [2, 0], [-2, 0]]))
    index, distance = book.nearest(np.array([[0, 0], [3, 0], [2, 0], [-1, 0], [90, 1]]))
    assert index.tolist() == [0, 1, 3, 0, 1] and distance.tolist() == [0, 1, 0, 1, 86**2 + 1]


def test_embedding_errors_by_label(spark, tmp_path):
    rows = [(i, [float(i % 7), 1.0] * 4, i % 2 or None) for i in range(40)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = embedding_codes(spark, str(tmp_path)).collect()
    codes, _ = codes_by_comparing_all([(k, v) for k, v, _ in rows])
    totals = {odd: sum(codes[k][1] for k in codes if k % 2 == odd) for odd in (0, 1)}
    assert len(found) == 40 and all(r.label_error == totals[r.vec_id % 2] for r in found)


def test_empty_and_unfit_tables(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty, "vec_id", "embedding"), "embedding").columns == ["vec_id", "code", "error"]
    with pytest.raises(ValueError):
        vector_codes.fit_codebooks(spark.createDataFrame([(1, [1.0] * 9)], "vec_id long, embedding array<float>"), "vec_id", "embedding")
