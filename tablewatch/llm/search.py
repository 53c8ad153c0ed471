"""Exact BM25 search of many queries over all documents, shard by shard.

Document frequencies and the mean length are those of the whole table, so scores do not
depend on the shard. A shard holds an inverted index whose postings are cut into blocks
of neighbouring documents, each with its highest score. The blocks with the highest sums of
these bounds give a query its first k-th score. Terms that together stay below it cannot
bring in a document, so only the others' postings are read, and these only in blocks whose bound
reaches it: all other blocks are skipped. The documents found there are pivots, which are
scored in the order of their own bounds until no other can reach the k best.

Shards and bundles of queries are stored once. Every task reads one bundle and a group of
shards, one shard at a time, so no copy of the queries is written for each shard. What a query
has found in one shard is the score to reach in the next one. The groups' best are then merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.llm.columns import keep_freed_memory
from tablewatch.llm.groups import grouped
from tablewatch.scratch import scratch_path

K1, B = 1.2, 0.75

#: Postings in a shard on average, and documents in a block.
SHARD_POSTINGS = 2_000_000
BLOCK = 32

#: Terms in a bundle of queries on average, and groups of shards.
BUNDLE_TERMS = 1_000_000
GROUPS = 8

#: Blocks scored first, documents scored next (then twice as many each time), and room for rounding.
FIRST_BLOCKS = 4
STEP = 64
SLACK = 1 + 1e-9

find_words = re.compile(r"\w+").findall


def terms_of(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct words of a text as sorted hashes, and how often each occurs."""
    hashes = b"".join(map(xxhash.xxh3_64_digest, find_words((text or "").lower())))
    return np.unique(np.frombuffer(hashes, ">i8").astype(np.int64), return_counts=True)


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Documents by term. The row with the null term has the numbers of documents and tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms_of(t.as_py()) for t in batch.column(1)]
            terms, n = np.unique(np.concatenate([np.empty(0, np.int64), *(t for t, _ in found)]), return_counts=True)
            tokens = [0] * len(terms) + [int(sum(c.sum() for _, c in found))]
            yield pa.RecordBatch.from_pydict({"term": [*terms.tolist(), None], "n": [*n.tolist(), len(found)], "tokens": tokens})

    return docs.mapInArrow(run, "term long, n long, tokens long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("tokens").alias("tokens"))


def with_terms(rows: DataFrame) -> DataFrame:
    """Replace the texts of (key, text) by arrays of terms and counts."""
    kind = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms_of(t.as_py()) for t in batch.column(1)]
            columns = [pa.array([x[i] for x in found], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["key", "terms", "counts"])

    return rows.mapInArrow(run, f"key {kind}, terms array<long>, counts array<long>")


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one after the other."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def gathered(rows: DataFrame, parts: int) -> DataFrame:
    """The rows (key, terms, values) dealt into parts, each one row: its keys in order, and packed numbers.

    These are the terms of each key, all terms of the part, and for each term of a key its place among them and its value.
    """
    kind = rows.schema["key"].dataType.simpleString()
    dealt = rows.select(F.pmod(F.xxhash64("key"), F.lit(parts)).cast("int").alias("part"), "key", "terms", "values")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, ["part"]):
            keys = table.column("key").combine_chunks()
            sizes = pc.list_value_length(table.column("terms")).to_numpy()
            terms, places = np.unique(pc.list_flatten(table.column("terms")).to_numpy(), return_inverse=True)
            numbers = [sizes.astype(np.int32), terms, places.astype(np.int32), pc.list_flatten(table.column("values")).to_numpy()]
            yield pa.RecordBatch.from_arrays(
                [table.column("part")[:1].combine_chunks(), pa.array([keys.to_pylist()], pa.list_(keys.type)), *(pa.array([n.tobytes()], pa.binary()) for n in numbers)],
                names=["part", "keys", "sizes", "terms", "places", "values"],
            )

    placed = dealt.repartitionById(parts, "part").sortWithinPartitions("part", "key")
    return placed.mapInArrow(run, f"part int, keys array<{kind}>, sizes binary, terms binary, places binary, values binary")


def unpacked(columns: list[pa.Array], row: int, values: type) -> list:
    """Keys, sizes, terms, places and values of a part."""
    numbers = [np.frombuffer(c[row].as_buffer(), kind) for c, kind in zip(columns[1:], (np.int32, np.int64, np.int32, values))]
    return [columns[0][row].as_py(), *numbers]


class Shard:
    """The inverted index of some documents, and their terms in document order."""

    def __init__(self, keys: list, sizes: np.ndarray, terms: np.ndarray, places: np.ndarray, counts: np.ndarray, mean: float):
        self.keys, self.terms, self.doc_term = keys, terms, places
        self.doc_start = np.r_[0, np.cumsum(sizes)]
        tf = counts.astype(float)
        length = np.repeat(np.add.reduceat(counts, self.doc_start[:-1], dtype=np.int64), sizes)
        self.doc_score = tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / mean))
        by_term = np.argsort(self.doc_term, kind="stable")
        self.owner = np.repeat(np.arange(len(keys), dtype=np.int32), sizes)[by_term]
        self.score, term, block = self.doc_score[by_term], self.doc_term[by_term], self.owner // BLOCK
        self.start = np.searchsorted(term, np.arange(len(self.terms) + 1))
        new = np.flatnonzero(np.r_[True, (term[1:] != term[:-1]) | (block[1:] != block[:-1])])
        self.entry_block, self.entry_max = block[new], np.maximum.reduceat(self.score, new)
        self.entry_at = np.r_[new, len(term)]
        self.entry_start = np.searchsorted(term[new], np.arange(len(self.terms) + 1))
        self.highest = np.maximum.reduceat(self.score, self.start[:-1])
        self.weights = np.zeros(len(self.terms))

    def block_bounds(self, at: np.ndarray) -> np.ndarray:
        """The most that these terms can add to the score of a document, by block."""
        entries = ranges(self.entry_start[at], self.entry_start[at + 1])
        weights = np.repeat(self.weights[at], self.entry_start[at + 1] - self.entry_start[at])
        return np.bincount(self.entry_block[entries], weights * self.entry_max[entries], minlength=-(-len(self.keys) // BLOCK))

    def scores(self, docs: np.ndarray) -> np.ndarray:
        starts, ends = self.doc_start[docs], self.doc_start[docs + 1]
        places = ranges(starts, ends)
        return np.bincount(np.repeat(np.arange(len(docs)), ends - starts), self.weights[self.doc_term[places]] * self.doc_score[places], minlength=len(docs))

    def best(self, at: np.ndarray, weights: np.ndarray, k: int, least: float = 0.0) -> list[tuple[float, int]]:
        """Scores and places of the k best documents that reach ``least``; of equal ones those with smaller keys.

        The query's terms are given by their places among the shard's.
        """
        self.weights[at] = weights
        found: list[tuple[float, int]] = []

        def meet(docs: np.ndarray) -> None:
            nonlocal found, least
            scores = self.scores(docs)
            hit = np.flatnonzero((scores > 0) & (scores >= least))
            found = sorted([*found, *zip((-scores[hit]).tolist(), docs[hit].tolist())])[:k]
            least = max(least, -found[-1][0]) if len(found) == k else least

        # The most promising blocks give a first k-th score.
        whole = self.block_bounds(at)
        blocks = np.argsort(-whole, kind="stable")[:FIRST_BLOCKS]
        first = ranges(blocks * BLOCK, np.minimum((blocks + 1) * BLOCK, len(self.keys)))
        meet(first)
        # Terms that cannot reach it together need no look at their postings. Sums are
        # rounded, so a bound just below the k-th score may still hold an equal one.
        at = at[np.argsort(self.weights[at] * self.highest[at], kind="stable")]
        weak = np.cumsum(self.weights[at] * self.highest[at]) * SLACK < least
        telling = at[~weak]
        entries = ranges(self.entry_start[telling], self.entry_start[telling + 1])
        own = np.repeat(self.weights[telling], self.entry_start[telling + 1] - self.entry_start[telling])
        reached = whole[self.entry_block[entries]] * SLACK >= least
        entries, own = entries[reached], own[reached]
        postings = ranges(self.entry_at[entries], self.entry_at[entries + 1])
        own = np.repeat(own, self.entry_at[entries + 1] - self.entry_at[entries]) * self.score[postings]
        bounds = np.bincount(self.owner[postings], own, minlength=len(self.keys))
        bounds[first] = 0
        docs = np.flatnonzero(bounds)
        bounds = (bounds[docs] + self.block_bounds(at[weak])[docs // BLOCK]) * SLACK
        docs, bounds = docs[bounds >= least], bounds[bounds >= least]
        order, start, step = np.argsort(-bounds, kind="stable"), 0, STEP
        while start < len(order) and bounds[order[start]] >= least:
            meet(docs[order[start : start + step]])
            start, step = start + step, 2 * step
        self.weights[at] = 0
        return [(-score, place) for score, place in found]


def search(docs: DataFrame, queries: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The k documents with the highest BM25 score for each query: query_id, rank, key and score.

    Both tables have the columns ``key`` and ``text``; a query's words count once each. Equal
    scores rank by key. Null and empty texts are not found, and as queries find nothing.
    Keys must be unique and not null.
    """
    named = [F.col(key).alias("key"), F.col(text).alias("text")]
    docs, queries = docs.select(*named).where(F.col("key").isNotNull()), queries.select(*named)
    kind = docs.schema["key"].dataType.simpleString()
    frequencies = document_frequencies(docs).checkpoint()
    whole = frequencies.where(F.col("term").isNull()).first()
    n, tokens = (whole["n"], whole["tokens"]) if whole else (0, 0)
    postings = frequencies.where(F.col("term").isNotNull()).agg(F.sum("n")).first()[0] or 0
    shards = max(1, -(-postings // SHARD_POSTINGS))
    mean = tokens / n if tokens else 1.0

    rarity = F.log1p((F.lit(n) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = with_terms(queries).select("key", F.explode("terms").alias("term")).join(frequencies.select("term", rarity.alias("weight")), "term")
    asked = weighted.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("q"))
    asked = asked.select("key", F.col("q.term").alias("terms"), F.col("q.weight").alias("values")).checkpoint()
    bundles = max(1, -(-(asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // BUNDLE_TERMS))
    held = with_terms(docs).where(F.size("terms") > 0).select("key", "terms", F.col("counts").cast("array<int>").alias("values"))
    index, path = gathered(held, shards), scratch_path(docs.sparkSession, "search")
    index.write.parquet(path)
    index = docs.sparkSession.read.schema(index.schema).parquet(path).coalesce(GROUPS)
    packed = gathered(asked, bundles).checkpoint()
    # Every query meets every shard: the asked-for comparison of a set of queries with all rows.
    met = index.hint("shuffle_replicate_nl").crossJoin(packed.toDF(*[f"q_{c}" for c in packed.columns]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep_freed_memory()
        shard, at, best = None, None, {}
        for batch in batches:
            for row in range(batch.num_rows):
                number, bundle = batch.column("part")[row].as_py(), batch.column("q_part")[row].as_py()
                if at != number:
                    shard = None
                    shard, at = Shard(*unpacked(batch.columns[1:6], row, np.int32), mean), number
                asking, sizes, terms, places, weights = unpacked(batch.columns[7:], row, np.float64)
                place = np.minimum(np.searchsorted(shard.terms, terms), len(shard.terms) - 1)
                known = shard.terms[place] == terms
                found = best.setdefault(bundle, [(q, []) for q in asking])
                ends = np.cumsum(sizes)
                for (_, own), start, end in zip(found, ends - sizes, ends):
                    there = known[places[start:end]]
                    least = -own[-1][0] if len(own) == k else 0.0
                    new = shard.best(place[places[start:end][there]], weights[start:end][there], k, least)
                    own[:] = sorted([*own, *((-score, shard.keys[d]) for score, d in new)])[:k]
        for found in best.values():
            rows = [(q, key, -score) for q, own in found for score, key in own]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(("query_id", "key", "score"), map(list, zip(*rows)))))

    found = met.mapInArrow(run, f"query_id {kind}, key {kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return found.select("query_id", F.row_number().over(order).alias("rank"), F.col("key").alias(key), "score").where(F.col("rank") <= k)
