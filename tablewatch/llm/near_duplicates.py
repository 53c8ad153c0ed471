"""Near-duplicate documents by an inverted join of MinHash signature coordinates.

Each distinct text is posted under its signature's coordinate-value pairs. Texts with
T of M equal coordinates must share one of any M - T + 1, so only that prefix of
coordinates is posted. Within a posting list, equal coordinates are counted against one
text after another, and texts already tied to a group are skipped, so a list yields
at most one pair for each of its texts. This gives candidate groups. In these, links
are decided on the full sets of shingles in the same skipping way, and the linked
texts' components are the groups of near-duplicates. Lists and groups of any size are
cut into blocks, every two of which meet in a task.

A pair of the required similarity 0.75 falls short of T equal coordinates with a
probability of about 1 in 20,000.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.bpe import Memo
from tablewatch.llm.groups import connected, grouped, in_blocks
from tablewatch.scratch import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 75  # in hundredths

COORDINATES = 40
MATCHES = 19
PREFIX = COORDINATES - MATCHES + 1

#: Texts of a posting list, and shingles of a candidate group, that meet in one block.
LIST_BLOCK = 4_000
SHINGLE_BLOCK = 2_000_000

_random = np.random.default_rng(20240229)
FACTORS = _random.integers(1, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, COORDINATES, dtype=np.uint64)
POWERS = FACTORS[:SHINGLE_WORDS]

word_hashes = Memo(xxhash.xxh3_64_intdigest, 50_000)


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode().lower().split()


def shingles(words: list[bytes]) -> np.ndarray:
    """Sorted hashes of the distinct runs of five words; a shorter text is one run."""
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))
    runs = max(1, len(words) - SHINGLE_WORDS + 1)
    mixed = np.full(runs, min(len(words), SHINGLE_WORDS), np.uint64)
    for i in range(min(len(words), SHINGLE_WORDS)):
        mixed += hashes[i : i + runs] * POWERS[i]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * FACTORS[-1])


def signature(found: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set of shingles."""
    low = np.full(COORDINATES, 2**64 - 1, np.uint64)
    for start in range(0, len(found), 4096):
        part = found[start : start + 4096, None] * FACTORS + OFFSETS
        np.minimum(low, part.min(axis=0), out=low)
    return (low >> np.uint64(32)).astype(np.uint32)


def sketches(docs: DataFrame, key: str, text: str) -> DataFrame:
    """For each row: key, number of shingles, digest of its words, posted coordinates and marks."""
    schema = f"key {docs.schema[key].dataType.simpleString()}, n_shingles long, digest binary, posted array<int>, marks binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, posted, marks = [], [], [], []
            for value in batch.column(1):
                words = words_of(value.as_py())
                found = shingles(words)
                low = signature(found)
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(b" ".join(words)))
                posted.append(low[:PREFIX].astype(np.int32))
                marks.append(low.astype(np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(posted, pa.list_(pa.int32())), pa.array(marks, pa.binary())],
                names=["key", "n_shingles", "digest", "posted", "marks"],
            )

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, schema)


def tied_pairs(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Pairs that connect all alike items among n, without looking at items already tied.

    ``alike(i, others)`` tells which of the others are alike to item i.
    """
    pairs, left = [], np.arange(n)
    while len(left):
        waiting, left = [left[0]], left[1:]
        while waiting and len(left):
            item = waiting.pop()
            hit = alike(item, left)
            found, left = left[hit], left[~hit]
            pairs += [(item, other) for other in found]
            waiting += list(found)
    return pairs


def edges_of(rows: DataFrame, keys: list[str], comparer: Callable[[pa.Table], Callable]) -> DataFrame:
    """Pairs (a, b) of nodes that connect the alike rows of each block."""
    kind = rows.schema["node"].dataType.simpleString()
    groups = [*keys, "block_a", "block_b"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, right = [], []
        for table in grouped(batches, groups):
            if table.num_rows > 1:
                nodes = table.column("node").to_pylist()
                for a, b in tied_pairs(len(nodes), comparer(table)):
                    left.append(nodes[a])
                    right.append(nodes[b])
            if len(left) > 50_000:
                yield pa.RecordBatch.from_pydict({"a": left, "b": right})
                left, right = [], []
        if left:
            yield pa.RecordBatch.from_pydict({"a": left, "b": right})

    return rows.mapInArrow(run, f"a {kind}, b {kind}")


def by_marks(table: pa.Table) -> Callable:
    """Alike are signatures with enough equal coordinates."""
    marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, COORDINATES)
    return lambda i, others: (marks[others] == marks[i]).sum(axis=1) >= MATCHES


def by_shingles(table: pa.Table) -> Callable:
    """Alike are sets of shingles of the required similarity."""
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    sizes = np.array(list(map(len, sets)))
    starts = np.cumsum([0, *sizes])
    values, ids = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(ids, kind="stable")]
    first = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=len(values)))])

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        own = ids[starts[i] : starts[i + 1]]
        lengths = first[own + 1] - first[own]
        places = np.repeat(first[own] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(owners[places], minlength=len(sets))[others]
        return 100 * common >= SIMILARITY * (sizes[i] + sizes[others] - common)

    return alike


def with_shingles(docs: DataFrame) -> DataFrame:
    """Replace the last column, a text, by the bytes of its sorted shingles."""
    names = [*docs.columns[:-1], "shingles"]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in docs.schema.fields[:-1]] + ["shingles binary"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(words_of(t.as_py())).tobytes() for t in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.binary())], names=names)

    return docs.mapInArrow(run, schema)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row: the key, n_shingles, component_id and kept.

    ``component_id`` is the smallest key reachable over links of similarity 0.75 or more,
    and the document with that key is kept. Texts that are null or have no words, and rows
    without a key, are linked with nothing and kept. Keys name documents: a row repeated
    under its key gives a row each time. Other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    rows = sketches(docs, key, text).checkpoint()
    linked = rows.where((F.col("n_shingles") > 0) & F.col("key").isNotNull())
    texts = linked.groupBy("digest").agg(F.min("key").alias("node"), F.first("posted").alias("posted"), F.first("marks").alias("marks"))

    postings = texts.select("node", "marks", F.posexplode("posted").alias("coordinate", "value"))
    lists = in_blocks(postings, ["coordinate", "value"], "node", F.lit(1), LIST_BLOCK)
    candidates = connected(edges_of(lists, ["coordinate", "value"], by_marks))

    members = docs.select(F.col(key).alias("node"), F.col(text).alias("text")).join(candidates, "node").select("node", "component", "text")
    sets = with_shingles(members)
    groups = in_blocks(sets, ["component"], "node", F.length("shingles") / 8, SHINGLE_BLOCK)
    links = edges_of(groups, ["component"], by_shingles)

    # A text stands for its copies under their smallest key.
    components = connected(links)
    named = texts.select("digest", "node").join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    found = rows.join(named, (rows["digest"] == named["digest"]) & (F.col("n_shingles") > 0), "left")
    component = F.coalesce("component", "key")
    return found.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("key")).alias("kept"))
