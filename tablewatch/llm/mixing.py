"""Mixing documents so that each domain gets its target share of the tokens.

A text can belong to several domains in part. A classifier learned from a labelled
table gives each document's membership in every domain. Rates, how often each document
is used, then follow from least squares over the expected token totals of the domains,
by projected gradient steps: each step is one aggregation over all documents, and its
outcome is one number for each domain. A token here is a word between white space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.bpe import Memo
from tablewatch.scratch import checkpoint_root

#: Labelled documents that the classifier is learned from, those with the smallest hash of their id.
FIT_ROWS = 20_000
BUCKETS = 1 << 13

#: Neighbouring words say much the same: a text counts as so many independent words at most.
INDEPENDENT_WORDS = 20

STEPS = 30
CLOSE_ENOUGH, SMALLEST_STEP = 1e-4, 1e-3

word_buckets = Memo(lambda word: xxhash.xxh3_64_intdigest(word) % BUCKETS, 50_000)


def buckets_of(text: str | None) -> np.ndarray:
    words = (text or "").lower().encode().split()
    return np.fromiter(map(word_buckets.__getitem__, words), np.int64, len(words))


def learn_domains(docs: DataFrame, labelled: DataFrame, key: str, text: str, domain: str) -> tuple[list[str], np.ndarray]:
    """Domain names and, for each word bucket and domain, its log-likelihood.

    Null domains are ignored. What comes to the driver are the counts of BUCKETS words by domain.
    """
    known = labelled.where(F.col(domain).isNotNull()).select(key, F.col(domain).cast("string").alias("domain"))
    known = known.orderBy(F.xxhash64(key), "domain").limit(FIT_ROWS)
    rows = docs.select(key, text).join(F.broadcast(known), key).select("domain", text)  # FIT_ROWS small rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                totals.setdefault(name, np.zeros(BUCKETS, np.int64))
                totals[name] += np.bincount(buckets_of(value.as_py()), minlength=BUCKETS)
        for name, found in totals.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"domain": [name] * len(used), "bucket": used, "n": found[used]})

    counted = rows.mapInArrow(count, "domain string, bucket long, n long").groupBy("domain", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(counted.column("domain").to_pylist()))
    table = np.full((BUCKETS, len(names)), 0.5)
    at = np.array([names.index(d) for d in counted.column("domain").to_pylist()], np.int64)
    table[counted.column("bucket").to_numpy(), at] += counted.column("n").to_numpy()
    return names, np.log(table / table.sum(axis=0, keepdims=True))


def domain_memberships(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", domain: str = "lang") -> DataFrame:
    """For each row: the key, ``n_tokens``, and ``domains``, a map from domain to membership.

    Memberships add up to 1. A null or empty text belongs to all domains alike. Without
    any labelled document the map is empty. Other columns are left out.
    """
    names, likelihood = learn_domains(docs, labelled, key, text, domain)
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, n_tokens long, shares array<double>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [buckets_of(value.as_py()) for value in batch.column(1)]
            sizes = np.array([len(b) for b in found], np.int64)
            scores = np.array([likelihood[b].sum(axis=0) for b in found]).reshape(len(found), len(names))
            scores *= (np.minimum(sizes, INDEPENDENT_WORDS) / np.maximum(sizes, 1))[:, None]
            shares = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) if names else scores
            shares /= shares.sum(axis=1, keepdims=True) if names else 1
            ends = pa.array(np.arange(len(found) + 1) * len(names), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.ListArray.from_arrays(ends, pa.array(shares.ravel()))], names=[key, "n_tokens", "shares"])

    checkpoint_root(docs.sparkSession)
    shares = docs.select(key, text).mapInArrow(run, schema).checkpoint()
    every = F.array(*map(F.lit, names)).cast("array<string>")
    return shares.select(key, "n_tokens", F.map_from_arrays(every, "shares").alias("domains"))


def domain_totals(memberships: DataFrame, rate: Column | None = None) -> dict[str, float]:
    """Expected tokens of each domain at given rates, or as the documents are."""
    parts = memberships.select((F.col("n_tokens") * (F.lit(1.0) if rate is None else rate)).alias("n"), F.explode("domains").alias("domain", "share"))
    return {row["domain"]: row["n"] for row in parts.groupBy("domain").agg(F.sum(F.col("n") * F.col("share")).alias("n")).collect()}


def flattened(memberships: DataFrame, power: float = 0.7) -> dict[str, float]:
    """Target tokens by domain: shares to the given power, and no domain below what it has."""
    have = {d: n for d, n in domain_totals(memberships).items() if n > 0}
    scale = max((n / n**power for n in have.values()), default=0.0)
    return {d: scale * n**power for d, n in have.items()}


def fit_rates(memberships: DataFrame, targets: dict[str, float], lowest: float = 0.0) -> DataFrame:
    """Add ``rate``, how often to use each document, so that domain totals come closest to the targets.

    Rates start at 1 and never fall below ``lowest``. Domains without a target have 0 as theirs.
    Steps go along the gradient of the squared distance and are projected onto the allowed rates. They are
    weighted so that overlapping domains do not slow each other down. Rates at ``lowest`` that would fall
    further take no part in that, and a step that leads away from the targets is made smaller.
    """
    domains = sorted(set(targets) | set(domain_totals(memberships)))
    if not domains:
        return memberships.withColumn("rate", F.lit(1.0))
    shares = [F.coalesce(F.col("domains")[d], F.lit(0.0)) for d in domains]
    tokens, k = F.col("n_tokens"), len(domains)
    wanted = np.array([targets.get(d, 0.0) for d in domains])

    def after(steps: list[tuple[np.ndarray, np.ndarray]]) -> DataFrame:
        """The rates after some steps, each with the gap before it and its weights by domain."""

        @F.pandas_udf("double")
        def rate(rows: pd.Series) -> pd.Series:
            own = np.stack(rows.to_numpy())
            found = np.full(len(own), max(1.0, lowest))
            for gap, step in steps:
                free = (found > lowest) | (own @ gap < 0)
                found = np.where(free, np.maximum(lowest, found - own @ step), found)
            return pd.Series(found)

        return memberships.withColumn("rate", rate(F.array(*shares)))

    def gap_of(rates: DataFrame) -> np.ndarray:
        row = rates.agg(*[F.sum(tokens * s * F.col("rate")) for s in shares]).first()
        return np.array([n or 0.0 for n in row]) - wanted

    steps: list[tuple[np.ndarray, np.ndarray]] = []
    rates, size = after(steps), 1.0
    gap = gap_of(rates)
    for _ in range(STEPS):
        if np.abs(gap).max() <= CLOSE_ENOUGH * max(1.0, wanted.sum()) or size < SMALLEST_STEP:
            break
        free = (F.col("rate") > lowest) | (sum((s * float(g) for s, g in zip(shares, gap)), F.lit(0.0)) < 0)
        products = rates.where(free).agg(*[F.sum(tokens * a * b) for a in shares for b in shares]).first()
        overlap = np.array([p or 0.0 for p in products]).reshape(k, k)
        step = (gap, size * np.linalg.pinv(overlap) @ gap)
        moved = after([*steps, step])
        gap_then = gap_of(moved)
        if np.linalg.norm(gap_then) < np.linalg.norm(gap):
            steps, rates, gap, size = [*steps, step], moved, gap_then, min(1.0, 2 * size)
        else:
            size /= 4
    return rates


def mixed(docs: DataFrame, rates: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each row as often as its rate says; a hash of the key decides about the fraction.

    Of several rates for one key the highest counts; rows without a rate are used once.
    """
    part = F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(1_000_000)) / 1_000_000
    rates = rates.groupBy(key).agg(F.max("rate").alias("rate"))
    copies = rates.select(F.col(key).alias("__key"), F.floor(F.col("rate") + part).cast("int").alias("__copies"))
    joined = docs.join(copies, docs[key] == copies["__key"], "left").withColumn("__copies", F.coalesce("__copies", F.lit(1)))
    repeated = joined.where(F.col("__copies") > 0).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
