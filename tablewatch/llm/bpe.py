"""Byte-pair encoding and decoding of whole texts as bounded-memory streams.

A word is a run of symbols that the merge list combines. How a merge at one
place turns out can depend on the text to its right, but only up to a distance
that follows from the merge list: :func:`sufficient_lookahead` computes it. The
encoder keeps a window of that size and emits a token as soon as no further
text can change it, so a word of any length needs constant memory. The decoder
is the reverse state machine: token by token, bytes to text.

``encode`` and ``decode`` equal the ``tokenizers`` library's ``encode(...,
add_special_tokens=False)`` and ``decode(..., skip_special_tokens=False)`` on
byte-level files with or without word ends. A null text is an empty one.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewatch.llm.columns import computed

#: The usual split of byte-level vocabularies: contractions, letters, digits, signs, white space.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Symbols encoded at a time beyond the lookahead.
WINDOW = 256

#: Token ids decoded at a time.
BLOCK = 1 << 16

#: Distinct words whose tokens a worker remembers, and pairs of tokens that it has compared.
MEMO_ENTRIES = 300_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b if b in own else next(shifted)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """What a tokenizer file says: ids, ranked merges, word end, special tokens and split."""

    ids: dict[str, int]
    merges: tuple[tuple[str, str], ...]
    word_end: str
    specials: dict[str, int]
    pattern: str
    keeps_space: bool
    joins_bytes: bool


def read_vocabulary(content: str) -> Vocabulary:
    """Parse the JSON of a byte-level BPE tokenizer; other kinds are refused."""
    data = json.loads(content)
    model, split = data["model"], data["pre_tokenizer"]
    steps = split.get("pretokenizers", [split])
    if model["type"] != "BPE" or steps[-1]["type"] != "ByteLevel" or steps[-1]["add_prefix_space"]:
        raise ValueError("only byte-level BPE files without a prefix space are supported")
    normalizers = [n["type"] for n in (data["normalizer"] or {"normalizers": []})["normalizers"]]
    if normalizers not in ([], ["NFC", "Replace", "Lowercase"]) or bool(normalizers) != (len(steps) == 2):
        raise ValueError(f"unsupported normalizers: {normalizers}")
    merges = tuple(tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
    return Vocabulary(
        ids=model["vocab"],
        merges=merges,
        word_end=model["end_of_word_suffix"] or "",
        specials={t["content"]: t["id"] for t in data["added_tokens"]},
        pattern=steps[0]["pattern"]["Regex"] if len(steps) == 2 else BYTE_LEVEL_PATTERN,
        keeps_space=not normalizers,
        joins_bytes=bool(data["decoder"]),
    )


def sufficient_lookahead(merges: Iterable[tuple[str, str]], word_end: str = "") -> int:
    """Symbols to the right of a token's end that can still change it, at most.

    A merge (u, v) depends on v being formed, and on v not being taken first by its
    right neighbour through an earlier merge, which in turn depends on that neighbour.
    Ranks fall along such a chain, so one pass in rank order finds the longest.
    """
    def width(token: str) -> int:
        return len(token.removesuffix(word_end)) if word_end else len(token)

    forms: dict[str, int] = {}  # symbols from a token's start that decide whether it forms
    taken: dict[str, int] = {}  # the same for what can take a token from the right
    for u, v in merges:
        reach = width(u) + max(forms.get(v, width(v)), taken.get(v, 0))
        forms[u + v] = max(forms.get(u, width(u)), taken.get(u, 0), reach)
        taken[u] = max(taken.get(u, 0), reach)
    return max([1, *forms.values(), *taken.values()])


class Memo(dict):
    """Results by argument in two generations: when the new one is full, only what was not used since the last time is forgotten."""

    def __init__(self, compute, entries: int = MEMO_ENTRIES):
        super().__init__()
        self.compute, self.entries, self.older = compute, entries, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.entries:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Encoder:
    """Text to token ids, one word at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.ranks = {pair: rank for rank, pair in enumerate(vocabulary.merges)}
        self.lookahead = sufficient_lookahead(vocabulary.merges, vocabulary.word_end)
        self.find_words = regex.compile(vocabulary.pattern).findall
        self.symbols = byte_symbols()
        self.split_specials = regex.compile("(" + "|".join(map(regex.escape, vocabulary.specials)) + ")").split
        self.widest = max(map(len, vocabulary.ids))
        self.made = {left + right: rank for rank, (left, right) in enumerate(vocabulary.merges)}
        if len(self.made) < len(self.ranks):
            raise ValueError("two merges make the same token")
        self.edges = Memo(self._edges)
        self.apart = Memo(self._apart)
        self.words = Memo(self.word_ids)
        self.tokens = {i: token for token, i in vocabulary.ids.items()}

    def last_tokens(self, symbols: str, ended: bool = True) -> list[str]:
        """For each prefix of a run of symbols, the last token of its encoding.

        The encoding of a prefix is that of a shorter prefix and one more token, and only
        one token can follow: the one the merge list would keep apart from its predecessor.
        """
        number, apart = self.vocabulary.ids.get, self.apart
        end = self.vocabulary.word_end if ended else ""
        last, numbers, final = [""], [0], len(symbols) if end else -1
        for i in range(1, len(symbols) + 1):
            for j in range(i - 1, -1, -1):
                token = symbols[j:i] + end if i == final else symbols[j:i]
                own = number(token)
                if own is not None and (not j or apart[numbers[j] << 32 | own]):
                    last.append(token)
                    numbers.append(own)
                    break
            else:
                raise ValueError(f"the vocabulary has no token for {symbols[i - 1]!r}")
        return last

    def _apart(self, pair: int) -> bool:
        """Whether two neighbouring tokens stay two: no merge across their border comes first."""
        rank = self.ranks.get
        right_edges = self.edges[self.tokens[pair & 0xFFFFFFFF], 0]
        for left, left_until in self.edges[self.tokens[pair >> 32], 1]:
            for right, right_until in right_edges:
                across = rank((left, right))
                # Of equal merges the leftmost goes first.
                if across is not None and across < left_until and across <= right_until:
                    return False
        return True

    def _edges(self, token_side: tuple[str, int]) -> list[tuple[str, int]]:
        """The pieces that stand at one side of a token while it is built, and until which merge."""
        token, side = token_side
        edges, until = [], len(self.ranks)
        while True:
            edges.append((token, until))
            if token not in self.made:
                return edges
            until = self.made[token]
            token = self.vocabulary.merges[until][side]

    def _tokens(self, symbols: str, ended: bool) -> list[str]:
        last, at, tokens = self.last_tokens(symbols, ended), len(symbols), []
        while at:
            tokens.append(last[at])
            at -= len(last[at].removesuffix(self.vocabulary.word_end) if at == len(symbols) and ended else last[at])
        return tokens[::-1]

    def stream(self, symbols: str, window: int = WINDOW) -> Iterator[str]:
        """Tokens of one word, each as soon as no further symbol can change it."""
        window, start = max(window, self.widest), 0
        while len(symbols) - start > window + self.lookahead:
            stable = start + window
            for token in self._tokens(symbols[start : stable + self.lookahead], ended=False):
                if start + len(token) > stable:
                    break
                yield token
                start += len(token)
        yield from self._tokens(symbols[start:], ended=True)

    def word_ids(self, word: str) -> bytes:
        ids, symbols = self.vocabulary.ids, self.symbols
        tokens = self.stream("".join([symbols[b] for b in word.encode()]))
        return b"".join([ids[token].to_bytes(4, "little") for token in tokens])

    def _plain(self, text: str) -> bytes:
        if not self.vocabulary.keeps_space:
            # Letter by letter, as a capital sigma's lower case otherwise depends on its place.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return b"".join(map(self.words.__getitem__, self.find_words(text)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if "<" not in text:
            return self._plain(text)
        specials = self.vocabulary.specials
        return b"".join(
            specials[part].to_bytes(4, "little") if part in specials else self._plain(part)
            for part in self.split_specials(text)
            if part
        )


class Decoder:
    """Token ids to text. Feeding a text's ids in pieces gives the same text as all at once."""

    def __init__(self, vocabulary: Vocabulary):
        named = {i: token for token, i in vocabulary.ids.items()} | {i: t for t, i in vocabulary.specials.items()}
        special = set(vocabulary.specials.values())
        byte_of = {symbol: b for b, symbol in enumerate(byte_symbols())}
        self.glue = b"" if vocabulary.joins_bytes else b" "

        def piece(i: int) -> bytes:
            token = named.get(i, "")
            return bytes(byte_of[c] for c in token) if vocabulary.joins_bytes and i not in special else token.encode()

        self.pieces = pa.array([piece(i) for i in range(max(named) + 1)], pa.binary())

    def stream(self, id_blocks: Iterable[pa.Array]) -> Iterator[str]:
        """Text for each block of ids; a character split over blocks comes with the later one."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        started = False
        for ids in id_blocks:
            if len(ids):
                row = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), self.pieces.take(ids))
                data = pc.binary_join(row, self.glue)[0].as_py()
                yield state.decode(self.glue + data if started else data)
                started = True
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def encoder_of(content: str) -> Encoder:
    """The worker's encoder of a tokenizer file, kept between tasks."""
    return Encoder(read_vocabulary(content))


@lru_cache(maxsize=2)
def decoder_of(content: str) -> Decoder:
    return Decoder(read_vocabulary(content))


def shared_file(spark: SparkSession, path: str):
    """A tokenizer file (a few MB at most), read here once and sent to every executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Replace the column ``text`` by the token ids of each whole text.

    Other columns, repeated rows included, pass through. ``into`` must be a new name.
    A null or empty text has no ids.
    """
    content = shared_file(docs.sparkSession, tokenizer)

    def prepare():
        encoder = encoder_of(content.value)

        def compute(texts: pa.Array) -> list[pa.Array]:
            blocks = [encoder.encode(t or "") for t in texts.to_pylist()]
            ends = np.cumsum([0, *map(len, blocks)]) // 4
            return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(blocks), "<i4")))]

        return compute

    return computed(docs, text, {into: T.ArrayType(T.IntegerType(), False)}, prepare)


def decode(tokens: DataFrame, tokenizer: str, ids: str = "ids", into: str = "text") -> DataFrame:
    """Add the text of each row's token ids as the new column ``into``; null ids give an empty text."""
    content = shared_file(tokens.sparkSession, tokenizer)

    def prepare():
        decoder = decoder_of(content.value)

        def compute(column: pa.Array) -> list[pa.Array]:
            rows = [row.values if row.is_valid else [] for row in column]
            return [pa.array(["".join(decoder.stream(row[i : i + BLOCK] for i in range(0, len(row), BLOCK))) for row in rows], pa.string())]

        return compute

    return computed(tokens, ids, {into: T.StringType()}, prepare, keep=True)
