"""How likely texts are, by word counts and by a self-attention model trained on other texts.

Words are cut into subword tokens. Counts over all training words say how likely a token is
after the one before it in its word. A small causal self-attention model learns what the
context adds to that (see :mod:`tablewatch.llm.attention`). All training texts are used once:
in each round every task trains the model on a part of its own texts, and the weights' mean,
by number of tokens, starts the next round. Scoring runs overlapping windows over whole texts, and each
token is scored once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewatch.llm import attention
from tablewatch.llm.bpe import shared_file
from tablewatch.llm.columns import computed, keep_freed_memory, slices
from tablewatch.llm.packing import encoding_of
from tablewatch.scratch import checkpoint_root

#: Tokens with weights of their own and classes of tokens; the last ones stand for all others.
TOKENS, CLASSES = 4096, 48

#: Pairs of tokens and words whose counts every task holds; a join finds those of all others.
PAIRS, WORDS = 1 << 20, 1 << 17

ROUNDS, BATCH = 4, 128

#: Distinct words that a worker counts before it passes them on, or remembers twice, and weights in a row.
HELD, ROW = 200_000, 512


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the place of each text's words among these, and how many each text has."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = pc.list_flatten(parts)
    # White space at either end of a text leaves an empty part there.
    filled = pc.greater(pc.binary_length(words), 0)
    owner = pc.list_parent_indices(parts).filter(filled).to_numpy()
    found = words.filter(filled).dictionary_encode()
    return found.dictionary, found.indices.to_numpy().astype(np.int64), np.bincount(owner, minlength=len(texts))


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs: word and n. The null word is the end of a text."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for part in slices(batch):
                words, places, _ = words_of(part.column(0))
                counts.update(dict(zip(words.to_numpy(zero_copy_only=False), np.bincount(places).tolist())))
                counts[None] += part.num_rows
                if len(counts) > HELD:
                    yield rows(counts)
                    counts = Counter()
        yield rows(counts)

    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(counts: DataFrame, content: Broadcast) -> DataFrame:
    """How often each token follows another one in words: before, token and n. -1 stands before a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, pairs = encoding_of(content.value), Counter()
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = tokens_of(encoding, word)
                for pair in zip([-1, *tokens], tokens):
                    pairs[pair] += n
        if pairs:
            before, token = zip(*pairs)
            yield pa.RecordBatch.from_pydict({"before": pa.array(before, pa.int32()), "token": pa.array(token, pa.int32()), "n": list(pairs.values())})

    return counts.mapInArrow(run, "before int, token int, n long").groupBy("before", "token").agg(F.sum("n").alias("n"))


def tokens_of(encoding, word: str | None) -> list[int]:
    """The subword tokens of a word; the first id after the vocabulary ends a text."""
    return [encoding.n_vocab] if word is None else encoding.encode_ordinary(" " + word)


class TokenCounts:
    """Probabilities of tokens within words, and the tokens and classes that the model knows."""

    def __init__(self, pairs: DataFrame, vocabulary: int):
        self.start = vocabulary + 1
        single = np.zeros(vocabulary + 1)
        for r in pairs.groupBy("token").agg(F.sum("n").alias("n")).collect():
            single[r.token] = r.n
        self.single = (single + 0.5) / (single.sum() + 0.5 * len(single))
        seen, kinds = np.zeros(self.start + 1), np.zeros(self.start + 1)
        for r in pairs.groupBy("before").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
            # A missing token stands last, so -1 finds the start of a word.
            seen[r.before], kinds[r.before] = r.n, r.kinds
        # What the pairs leave over goes to single tokens, more of it after tokens with many successors.
        self.spare, self.whole = np.where(seen > 0, kinds / np.maximum(1, seen + kinds), 1.0), seen + kinds
        most = pairs.orderBy(F.desc("n"), "before", "token").limit(PAIRS).toPandas()
        self.complete = len(most) == kinds.sum()
        before, token, n = (most[c].to_numpy().astype(np.int64) for c in ("before", "token", "n"))
        pair = self.pair_of(before, token)
        order = np.argsort(pair)
        # The last pair is none, so that every search ends at one.
        self.pair = np.r_[pair[order], np.iinfo(np.int64).max]
        self.share = np.r_[(n / self.whole[before])[order], 0.0]

        own = 3 * CLASSES // 4
        rank = np.minimum(np.argsort(np.argsort(-single, kind="stable"), kind="stable"), TOKENS - 1)
        self.rank = np.r_[rank, TOKENS].astype(np.int32)
        self.class_of = np.where(np.arange(TOKENS) < own, np.arange(TOKENS), own + np.arange(TOKENS) % (CLASSES - own))
        classes = self.class_of[rank]
        odds = np.zeros((TOKENS + 1, CLASSES))
        spare, weight = (np.bincount(self.rank, values, TOKENS + 1) for values in (kinds, seen))
        ids = pd.DataFrame({"id": np.r_[np.arange(self.start), -1], "rank": self.rank, "class": np.r_[classes, 0]})
        ids = F.broadcast(pairs.sparkSession.createDataFrame(ids))  # one row per token of the vocabulary
        classed = pairs.join(ids.select(F.col("id").alias("before"), "rank"), "before").join(ids.select(F.col("id").alias("token"), "class"), "token")
        sums = classed.groupBy("rank", "class").agg(F.sum("n").alias("n")).toPandas()
        odds[sums["rank"].to_numpy(np.int64), sums["class"].to_numpy(np.int64)] = sums["n"]
        usual = np.bincount(classes, self.single, CLASSES)
        spare[weight == 0] = 1.0
        self.odds = ((odds + spare[:, None] * usual) / (weight + spare)[:, None]).astype(np.float32)

    def pair_of(self, before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return np.where(before < 0, self.start, before) * self.start + tokens

    def log10(self, before: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The probability of each token after the one before it, and the pairs whose own share is still to be added."""
        pairs = self.pair_of(before, tokens)
        at = np.searchsorted(self.pair, pairs)
        held = self.pair[at] == pairs
        share = np.where(held, self.share[at], 0.0)
        return np.log10(share + self.spare[before] * self.single[tokens]), np.where(held | self.complete, -1, pairs)

    def gain(self, before: np.ndarray, tokens: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What the share of pairs that occur ``n`` times adds to log10 of their probability."""
        return np.log10(1 + n / self.whole[before] / (self.spare[before] * self.single[tokens]))


def pair_gains(pairs: DataFrame, counts: Broadcast) -> DataFrame:
    """Each pair with what its share adds to log10 of its probability: pair and gain."""

    def prepare():
        def compute(rows: pa.StructArray) -> list[pa.Array]:
            before, token, n = (rows.field(c).to_numpy().astype(np.int64) for c in ("before", "token", "n"))
            return [pa.array(counts.value.pair_of(before, token)), pa.array(counts.value.gain(before, token, n))]

        return compute

    return computed(pairs.select(F.struct("before", "token", "n").alias("counted")), "counted", {"pair": T.LongType(), "gain": T.DoubleType()}, prepare)


class Reader:
    """Texts as the model's tokens, with the probability that counts give them."""

    def __init__(self, counts: TokenCounts, content: str):
        self.counts, self.encoding = counts, encoding_of(content)
        self.known: dict[str, tuple[bytes, float, tuple[int, ...]]] = {}
        self.older: dict[str, tuple[bytes, float, tuple[int, ...]]] = {}
        self.end = self._entries([None])[0]

    def _entries(self, words: list[str | None]) -> list[tuple[bytes, float, tuple[int, ...]]]:
        """For each word the model's tokens, the first one marked, the probability of all of them, and pairs without their share."""
        tokens = [tokens_of(self.encoding, w) for w in words]
        flat = np.fromiter(chain.from_iterable(tokens), np.int64)
        ends = np.cumsum(list(map(len, tokens)))
        starts = np.r_[0, ends[:-1]]
        before = np.r_[0, flat[:-1]]
        before[starts] = self.counts.start
        scores, open_pairs = self.counts.log10(before, flat)
        sums = np.add.reduceat(scores, starts).tolist()
        ranks = self.counts.rank[flat]
        ranks[starts] |= 1 << 20
        raw = ranks.tobytes()
        places = np.flatnonzero(open_pairs >= 0)
        first, last = (np.searchsorted(places, edge).tolist() for edge in (starts, ends))
        # Tuples of plain values, unlike lists, are left out of Python's garbage collection.
        left = tuple(open_pairs[places].tolist())
        return [(raw[4 * i : 4 * j], s, left[k:m]) for i, j, s, k, m in zip(starts.tolist(), ends.tolist(), sums, first, last)]

    def read(self, words: list[str], places: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Lengths of the texts, the model's three inputs for all of them, what counts say of each, and pairs without their share.

        Texts are given by their words, as ``words_of`` finds them. The pairs come with the places of their texts.
        """
        found = [self.known.get(w) or self.older.get(w) for w in words]
        new = [i for i, entry in enumerate(found) if entry is None]
        if new:
            for i, entry in zip(new, self._entries([words[i] for i in new])):
                found[i] = entry
        self.known.update(zip(words, found))
        if len(self.known) > HELD:
            self.known, self.older = {}, self.known
        found.append(self.end)
        at = np.insert(places, np.cumsum(sizes), len(words))
        first = np.cumsum(sizes + 1) - sizes - 1
        ends = np.cumsum([len(e[0]) // 4 for e in found])
        starts = np.r_[0, ends[:-1]]
        taken = (ends - starts)[at]
        lengths = np.add.reduceat(taken, first)
        marked = np.frombuffer(b"".join([e[0] for e in found]), np.int32)[np.repeat(starts[at] - np.cumsum(taken) + taken, taken) + np.arange(taken.sum())]
        token = marked & 0xFFFFF
        before = np.r_[token[:1], token[:-1]]
        before[np.cumsum(lengths) - lengths] = self.counts.rank[self.encoding.n_vocab]
        after = np.where(marked >> 20, TOKENS, before)
        open_at = np.flatnonzero(np.array([bool(e[2]) for e in found])[at])
        left = [found[i][2] for i in at[open_at].tolist()]
        owner = np.repeat(np.searchsorted(first, open_at, "right") - 1, list(map(len, left)))
        return lengths, [before, after, token], np.add.reduceat(np.array([e[1] for e in found])[at], first), (owner, np.fromiter(chain.from_iterable(left), np.int64))


@lru_cache(maxsize=1)
def reader_of(counts: Broadcast, content: Broadcast) -> Reader:
    """The worker's reader, kept between tasks."""
    keep_freed_memory()
    return Reader(counts.value, content.value)


def trained(texts: DataFrame, counts: Broadcast, content: Broadcast, weights: attention.Weights) -> attention.Weights:
    """The mean of the weights after every task has trained on its texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = reader_of(counts, content)
        own = {name: w.copy() for name, w in weights.items()}
        trainer = attention.Trainer(attention.Model(own, reader.counts.class_of, reader.counts.odds), rate=0.01)
        rnd, seen = np.random.default_rng(1), 0
        for batch in batches:
            for part in slices(batch):
                words, *placed = words_of(part.column(0))
                lengths, inputs, *_ = reader.read(words.to_numpy(zero_copy_only=False).tolist(), *placed)
                _, places, counting = attention.windows(lengths, attention.WINDOW)
                order = rnd.permutation(len(places))
                for some in np.array_split(order, -(-len(order) // BATCH)):
                    trainer.step(*(i[places[some]] for i in inputs), counting[some])
                seen += int(lengths.sum())
        if seen:
            flat = np.concatenate([w.ravel() for w in own.values()]).astype(float)
            rows = np.split(flat, range(ROW, len(flat), ROW))
            yield pa.RecordBatch.from_pydict({"part": list(range(len(rows))), "n": [seen] * len(rows), "value": rows})

    found = texts.mapInArrow(run, "part long, n long, value array<double>").select("part", "n", F.posexplode("value").alias("place", "value"))
    mean = found.groupBy("part", "place").agg((F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("value"))
    rows = mean.select((F.col("part") * ROW + F.col("place")).alias("at"), "value").toPandas()
    flat = np.concatenate([w.ravel() for w in weights.values()])
    flat[rows["at"].to_numpy()] = rows["value"].to_numpy()
    ends = np.cumsum([w.size for w in weights.values()])[:-1]
    return {name: part.reshape(w.shape) for (name, w), part in zip(weights.items(), np.split(flat, ends))}


def times_of(owner: np.ndarray, places: np.ndarray, values: pa.Array, texts: int, name: str) -> pa.ListArray:
    """How often each text has each value, as a list of structs; ``places`` are those of the owners' values."""
    both, times = np.unique(owner * max(1, len(values)) + places, return_counts=True)
    text, place = np.divmod(both, max(1, len(values)))
    entries = pa.StructArray.from_arrays([values.take(pa.array(place)), pa.array(times, pa.int64())], [name, "times"])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.bincount(text, minlength=texts))], pa.int32()), entries)


def score_texts(docs: DataFrame, held_out: Column, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace each text by its scores; learn from the rows that are not ``held_out``.

    ``tokenizer`` is a file of ranked byte pairs. Words are separated by ASCII white space, and capital ASCII
    letters count as small ones. A text's tokens are its words and one end, also for null and empty texts.
    New columns: held_out (a null condition is false); n_tokens; n_known, those that training texts have;
    train_tokens, all of these; base_score, the sum of log10 of the words' smoothed share; ``score``, log10 of
    the model's probability. Other columns, repeated rows included, pass through.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    content = shared_file(spark, tokenizer)
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    training = docs.where(~F.col("held_out")).select(F.col(text).alias("text"), F.pmod(F.xxhash64(key), F.lit(ROUNDS)).alias("round"))
    counted = count_words(training.select("text")).checkpoint()
    total, distinct = counted.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    pairs = count_pairs(counted, content).checkpoint()
    counts = spark.sparkContext.broadcast(TokenCounts(pairs, encoding_of(content.value).n_vocab))
    weights = attention.new_weights(TOKENS, CLASSES)
    for number in range(ROUNDS):
        weights = trained(training.where(F.col("round") == number).select("text"), counts, content, weights)

    scale = total + 0.5 * (distinct + 1)
    frequent = counted.where("word is not null").orderBy(F.desc("n"), "word").limit(WORDS).toPandas()
    common = spark.sparkContext.broadcast({w: s for w, s in zip(frequent["word"], np.log10((frequent["n"].astype(float) + 0.5) / scale).tolist())})
    ends = counted.where("word is null").first()
    end_score = float(np.log10(((ends["n"] if ends else 0) + 0.5) / scale))
    rest, pairs_left = (T.ArrayType(T.StructType([T.StructField(name, kind), T.StructField("times", T.LongType())])) for name, kind in (("word", T.StringType()), ("pair", T.LongType())))
    new = {"n_tokens": T.LongType(), "n_known": T.LongType(), "base_score": T.DoubleType(), "score": T.DoubleType(), "rest": rest, "pairs_left": pairs_left}

    def prepare():
        reader, base = reader_of(counts, content), common.value
        model = attention.Model(weights, reader.counts.class_of, reader.counts.odds)

        def compute(texts: pa.Array) -> list[pa.Array]:
            values, places, sizes = words_of(texts)
            words = values.to_numpy(zero_copy_only=False).tolist()
            lengths, inputs, score, (open_owner, open_pairs) = reader.read(words, places, sizes)
            score += model.changes(lengths, inputs, BATCH) / np.log(10)
            own = np.array([base.get(w, np.nan) for w in words], float)[places]
            owner, known = np.repeat(np.arange(len(sizes)), sizes), ~np.isnan(own)
            pairs, pair_places = np.unique(open_pairs, return_inverse=True)
            return [
                pa.array(sizes + 1), pa.array(np.bincount(owner[known], minlength=len(sizes)) + bool(ends)),
                pa.array(np.bincount(owner[known], own[known], len(sizes)) + end_score), pa.array(score),
                times_of(owner[~known], places[~known], values, len(sizes), "word"), times_of(open_owner, pair_places, pa.array(pairs), len(sizes), "pair"),
            ]

        return compute

    partly = computed(docs.withColumn("__row", F.monotonically_increasing_id()), text, new, prepare).checkpoint()
    entries = partly.select("__row", F.explode("rest").alias("r")).select("__row", "r.*").join(counted, "word", "left")
    share = F.log10((F.coalesce("n", F.lit(0)) + 0.5) / scale)
    entries = entries.select("__row", (F.col("times") * share).alias("base_score"), F.when(F.col("n").isNotNull(), F.col("times")).alias("n_known"))
    gained = partly.select("__row", F.explode("pairs_left").alias("r")).select("__row", "r.*").join(pair_gains(pairs, counts), "pair")
    gained = gained.select("__row", (F.col("times") * F.col("gain")).alias("score"))
    added = {c: f"__{c}" for c in ("base_score", "n_known", "score")}
    more = entries.unionByName(gained, allowMissingColumns=True).groupBy("__row").agg(*[F.sum(c).alias(m) for c, m in added.items()])
    joined = partly.join(more, "__row", "left").drop("__row", "rest", "pairs_left")
    joined = joined.withColumns({c: F.col(c) + F.coalesce(m, F.lit(0)) for c, m in added.items()}).drop(*added.values())
    return joined.withColumn("train_tokens", F.lit(total).cast("long"))
