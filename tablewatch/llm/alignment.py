"""How the tokens of two tokenizers lie on each other in the same texts.

Each tokenizer cuts a text's bytes into tokens, which gives two sparse incidence matrices
of tokens and bytes, A and B. The product A·Bᵀ holds how many bytes two tokens share:
their links. Where tokens of both end at the same byte, a group ends, and the product of
the incidence matrices of tokens and groups ties the tokens that share a group.

Both tokenizers encode most words on their own. So texts are cut into such pieces,
the products are formed for new pieces only, and texts are put together from them. Links
are then counted over the whole corpus: the most frequent ones by a table of fixed size
that every task holds, all others by a join.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate, chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tablewatch.llm.bpe import byte_symbols
from tablewatch.llm.columns import computed
from tablewatch.scratch import checkpoint_root, scratch_path

SPACE = "▁"

#: A piece begins with a single space or line feed between two other characters.
PIECES = re.compile(r"[ \n]\S*(?:(?!(?<=\S)[ \n]\S)\s+\S*)*")

#: Pieces that a worker remembers, twice, and the longest ones among them.
REMEMBERED, LONGEST = 100_000, 64

#: Products formed at a time, and links with their count in every task.
BLOCK = 1 << 18
FREQUENT = 1 << 18


class Csr:
    """A sparse matrix by rows: where each row starts, its columns and their values."""

    def __init__(self, starts: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int):
        self.starts, self.columns, self.values, self.width = starts, columns, values, width

    @classmethod
    def runs(cls, lengths: np.ndarray) -> Csr:
        """Rows of ones side by side, such as tokens on the bytes of a text."""
        starts = np.r_[0, np.cumsum(lengths)]
        return cls(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64), int(starts[-1]))

    @classmethod
    def members(cls, groups: np.ndarray, width: int) -> Csr:
        """One one in each row, such as tokens in their groups."""
        return cls(np.arange(len(groups) + 1), groups, np.ones(len(groups), np.int64), width)

    def transposed(self) -> Csr:
        order = np.argsort(self.columns, kind="stable")
        rows = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))[order]
        return Csr(np.r_[0, np.cumsum(np.bincount(self.columns, minlength=self.width))], rows, self.values[order], len(self.starts) - 1)

    def product(self, other: Csr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, columns and values of the product, row by row.

        A row of the product is the sum of the other matrix's rows that the own row names.
        Some rows are worked out at a time, so that what is not yet summed stays small.
        """
        sizes = np.diff(other.starts)[self.columns]
        work = np.r_[0, np.cumsum(sizes)][self.starts]
        found, row = [], 0
        while row < len(self.starts) - 1:
            until = max(row + 1, int(np.searchsorted(work, work[row] + BLOCK, "right")) - 1)
            own = slice(self.starts[row], self.starts[until])
            n = sizes[own]
            at = np.repeat(other.starts[self.columns[own]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            rows = np.repeat(np.repeat(np.arange(row, until), np.diff(self.starts[row : until + 1])), n)
            places = rows * other.width + other.columns[at]
            order = np.argsort(places, kind="stable")
            places, values = places[order], (np.repeat(self.values[own], n) * other.values[at])[order]
            first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]][: len(places)])
            if len(first):
                found.append((places[first] // other.width, places[first] % other.width, np.add.reduceat(values, first)))
            row = until
        none = np.empty(0, np.int64)
        return tuple(map(np.concatenate, zip(*found))) if found else (none, none, none)


class Aligner:
    """Aligns the tokens of a byte-level vocabulary (A) and of sentence pieces (B)."""

    def __init__(self, a: str, b: bytes):
        self.a, self.b = Tokenizer.from_str(a), sentencepiece.SentencePieceProcessor(model_proto=b)
        self.a.encode_special_tokens = True
        byte_of = {symbol: value for value, symbol in enumerate(byte_symbols())}
        tokens = [self.a.id_to_token(i) for i in range(self.a.get_vocab_size())]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.cuts_words = all(SPACE not in p.lstrip(SPACE) and "\n" not in p for p in pieces)
        pieces = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.bytes_of = [[bytes(byte_of[c] for c in t) for t in tokens], pieces]
        self.lengths = [np.array(list(map(len, side))) for side in self.bytes_of]
        # Every id with what can follow it in the text of the groups.
        self.ids = max(len(tokens), len(pieces))
        self.written = [f"{i}{follows}" for follows in ",|;" for i in range(self.ids)]
        self.known: dict[str, tuple] = {}
        self.older: dict[str, tuple] = {}

    def align(self, pieces: list[str]) -> list[tuple[bytes, str, bytes] | None]:
        """For each piece its links, its groups as text with a last semicolon, and its numbers of tokens, groups and pairs in groups.

        None stands for pieces that a tokenizer does not give back as they were.
        """
        a = [e.ids for e in self.a.encode_batch_fast(pieces, add_special_tokens=False)]
        # Sentence pieces put a space before every text: it is a piece's own, or a token before the line feed.
        b = self.b.encode([p.removeprefix(" ") for p in pieces], num_threads=1)
        b = [ids[1:] if p[0] == "\n" else ids for p, ids in zip(pieces, b)]
        whole = [p.encode() for p in pieces]
        read = [map(table.__getitem__, chain.from_iterable(side)) for side, table in zip((a, b), self.bytes_of)]
        good = [True] * len(pieces)
        if any(b"".join(side) != b"".join(whole) for side in read):
            good = [all(b"".join([table[i] for i in ids]) == w for ids, table in zip(both, self.bytes_of)) for *both, w in zip(a, b, whole)]
        ids = [np.fromiter(chain.from_iterable(compress(side, good)), np.int64) for side in (a, b)]
        lengths = [table[side] for side, table in zip(ids, self.lengths)]
        left, right, _ = Csr.runs(lengths[0]).product(Csr.runs(lengths[1]).transposed())
        links = (ids[0][left] << 32 | ids[1][right]).tobytes()
        ends = [np.cumsum(n) for n in lengths]
        groups = np.intersect1d(*ends, assume_unique=True)
        group_of = [np.searchsorted(groups, e) for e in ends]
        in_group = [Csr.members(g, len(groups)) for g in group_of]
        sharing = np.bincount(in_group[0].product(in_group[1].transposed())[0], minlength=len(ids[0]))

        # All ids in the order in which they are written: group by group, side A before side B.
        part = np.concatenate([2 * group_of[0], 2 * group_of[1] + 1])
        order = np.argsort(part, kind="stable")
        part = part[order]
        follows = np.where(part[1:] == part[:-1], 0, np.where(part[:-1] % 2 == 0, 1, 2))
        written = list(map(self.written.__getitem__, (np.concatenate(ids)[order] + self.ids * np.r_[follows, 2][: len(order)]).tolist()))

        # Back to the single pieces: every one ends where a group ends.
        edges = np.cumsum([0, *map(len, compress(whole, good))])
        a_at, b_at, group_at, link_at = (np.searchsorted(e, edges, "right") for e in (*ends, groups, ends[0][left]))
        numbers = np.diff([a_at, b_at, group_at, link_at, np.r_[0, np.cumsum(sharing)][a_at]]).T.tobytes()
        link_at, text_at = (8 * link_at).tolist(), (a_at + b_at).tolist()
        found = iter(
            (links[link_at[i] : link_at[i + 1]], "".join(written[text_at[i] : text_at[i + 1]]), numbers[40 * i : 40 * i + 40])
            for i in range(len(edges) - 1)
        )
        return [next(found) if g else None for g in good]

    def texts(self, texts: list[str | None]) -> list[tuple]:
        """Numbers, groups, distinct links and their frequency for each text."""
        cut = PIECES.findall if self.cuts_words else lambda t: [t]
        pieces = [cut(" " + t) if t else [] for t in texts]
        entries = {p: self.known.get(p) or self.older.get(p) for p in set().union(*pieces)}
        new = [p for p, entry in entries.items() if not entry]
        # A few at a time, as a piece can be as long as a text.
        sizes = list(accumulate(map(len, new)))
        for block in np.split(np.arange(len(new)), np.searchsorted(sizes, range(BLOCK, sizes[-1], BLOCK)) if new else []):
            some = [new[i] for i in block]
            entries.update(zip(some, self.align(some)))
        self.known.update((p, e) for p, e in entries.items() if e and len(p) <= LONGEST)
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        return [self._text([entries[p] for p in own]) for own in pieces]

    @staticmethod
    def _text(entries: list[tuple | None]) -> tuple:
        if not entries or None in entries:
            return [0] * 5, "", np.empty(0, np.int64), np.empty(0, np.int64)
        links, groups, numbers = zip(*entries)
        pairs, times = np.unique(np.frombuffer(b"".join(links), np.int64), return_counts=True)
        return np.frombuffer(b"".join(numbers), np.int64).reshape(-1, 5).sum(axis=0).tolist(), "".join(groups)[:-1], pairs, times


@lru_cache(maxsize=1)
def aligner_of(a: str, b: bytes) -> Aligner:
    """The worker's aligner, kept between tasks."""
    return Aligner(a, b)


def lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    flat = np.concatenate([np.empty(0, np.int64), *rows])
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, rows)]), pa.int32()), pa.array(flat).cast(kind))


def align(docs: DataFrame, a: str, b: str, text: str = "text") -> DataFrame:
    """Replace each text by how its tokens in the files ``a`` (byte-level) and ``b`` (sentence pieces) lie on each other.

    New columns: n_a, n_b and n_groups; n_links, the pairs of tokens that share bytes; n_shared,
    those that share a group; ``groups``, the ids of both sides as ``a1,a2|b1;a3|b2``; ``pairs``, the
    distinct links as ``a << 32 | b``, and ``times``, how often each occurs. A text is encoded with a
    space before it. Null and empty texts, and those that a tokenizer does not give back as they were,
    have no tokens. Other columns, repeated rows included, pass through.
    """
    context = docs.sparkSession.sparkContext
    with open(a, encoding="utf-8") as first, open(b, "rb") as second:
        files = context.broadcast((first.read(), second.read()))
    new = {n: T.LongType() for n in ("n_a", "n_b", "n_groups", "n_links", "n_shared")}
    new |= {"groups": T.StringType(), "pairs": T.ArrayType(T.LongType(), False), "times": T.ArrayType(T.IntegerType(), False)}

    def prepare():
        aligner = aligner_of(*files.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            numbers, groups, pairs, times = zip(*aligner.texts(texts.to_pylist()))
            return [*map(pa.array, zip(*numbers)), pa.array(groups), lists(pairs, pa.int64()), lists(times, pa.int32())]

        return compute

    return computed(docs, text, new, prepare)


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by what the whole table says about each row's links.

    A link's count is the number of rows that have it. New columns: ``count_sum``, the counts of all
    links of a row, and ``n_best``, those whose count is the highest of all links of their A token.
    """
    spark = aligned.sparkSession
    checkpoint_root(spark)
    path = scratch_path(spark, "alignment")
    aligned.withColumn("__row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    counted = stored.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counted = counted.withColumn("a", F.shiftright("pair", 32)).checkpoint()
    highest = counted.groupBy("a").agg(F.max("n").alias("highest"))
    table = counted.join(highest, "a").select("pair", "n", (F.col("n") == F.col("highest")).alias("best"))
    frequent = table.orderBy(F.desc("n"), "pair").limit(FREQUENT).toPandas().sort_values("pair")
    held = spark.sparkContext.broadcast([frequent[c].to_numpy() for c in ("pair", "n", "best")])
    new = {"count_sum": T.LongType(), "n_best": T.LongType(), "rest": T.ArrayType(T.StructType([T.StructField("pair", T.LongType()), T.StructField("times", T.IntegerType())]))}

    def prepare():
        pair, n, best = held.value

        def compute(links: pa.StructArray) -> list[pa.Array]:
            pairs, times = links.field("pairs"), links.field("times").flatten().to_numpy()
            row = np.repeat(np.arange(len(pairs)), np.diff(pairs.offsets.to_numpy()))
            flat = pairs.flatten().to_numpy()
            at = np.minimum(np.searchsorted(pair, flat), len(pair) - 1)
            known = pair[at] == flat if len(pair) else np.zeros(0, bool)
            sums = [np.zeros(len(pairs), np.int64) for _ in range(2)]
            for total, value in zip(sums, (n, best)):
                np.add.at(total, row[known], times[known] * value[at[known]])
            others = pa.StructArray.from_arrays([pa.array(flat[~known]), pa.array(times[~known])], ["pair", "times"])
            ends = np.r_[0, np.cumsum(np.bincount(row[~known], minlength=len(pairs)))]
            return [*map(pa.array, sums), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others)]

        return compute

    links = stored.withColumn("__links", F.struct("pairs", "times")).drop("pairs", "times")
    partly = computed(links, "__links", new, prepare).checkpoint()
    rest = partly.select("__row", F.explode("rest").alias("r")).select("__row", "r.*").join(table, "pair")
    rest = rest.groupBy("__row").agg(F.sum(F.col("times") * F.col("n")).alias("__more"), F.sum(F.when(F.col("best"), F.col("times"))).alias("__more_best"))
    joined = partly.join(rest, "__row", "left")
    more = {"count_sum": "__more", "n_best": "__more_best"}
    return joined.withColumns({c: F.col(c) + F.coalesce(m, F.lit(0)) for c, m in more.items()}).drop("__row", "rest", *more.values())
