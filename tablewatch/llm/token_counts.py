"""Exact token counts of every prefix of a text, from one pass over it.

The last token of a prefix's encoding follows from the shorter prefixes, so one
recurrence along a word gives the counts of all its prefixes. They are stored
as differences, one signed byte for each character. How many tokens a
truncated text has, or how much of a text fits a budget, is then read off
without encoding anything again.
"""

from __future__ import annotations

from array import array
from functools import lru_cache
from itertools import accumulate
from operator import sub

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewatch.llm.bpe import Encoder, Memo, read_vocabulary, shared_file
from tablewatch.llm.columns import computed


def total(differences: bytes) -> int:
    """The count at the end of a text."""
    return int(np.frombuffer(differences, np.int8).sum(dtype=np.int64))


class PrefixCounter:
    """Counts the tokens of ``encode(text[:i])`` for every i."""

    def __init__(self, encoder: Encoder):
        if encoder.vocabulary.word_end or not encoder.vocabulary.keeps_space:
            raise ValueError("prefix counts need a vocabulary without word ends that keeps white space")
        self.encoder = encoder
        self.words = Memo(self._word)
        self.is_space = regex.compile(r"\s+").fullmatch
        self.has_run = regex.compile(r"\s\s").search

    def _word(self, word: str) -> bytes:
        """By how much each character of one word of the split pattern changes the count."""
        symbols = self.encoder.symbols
        last = self.encoder.last_tokens("".join([symbols[b] for b in word.encode()]))
        counts = [0]
        for i in range(1, len(last)):
            counts.append(counts[i - len(last[i])] + 1)
        found = counts if word.isascii() else [0, *(counts[i] for i in accumulate(len(c.encode()) for c in word))]
        if word[0] == "'" and len(word) == 3 and word[1].isalpha():
            found[2] = 2  # a contraction cut short is a sign and a letter
        return array("b", map(sub, found[1:], found)).tobytes()

    def _plain(self, text: str) -> bytes:
        """The same for a text without special tokens."""
        words = self.encoder.find_words(text)
        found = list(map(self.words.__getitem__, words))
        if self.has_run(text):
            for i in range(1, len(words)):
                if self.is_space(words[i - 1]) and self.is_space(words[i][0]):
                    # Cut here, the white space is one run: its last character had gone to the next word.
                    change = total(self.words[words[i - 1] + words[i][0]]) - total(found[i - 1])
                    own = np.frombuffer(found[i], np.int8).copy()
                    if len(own) > 1:
                        own[1] += own[0] - change
                    else:
                        self._carry(found, i, int(own[0]) - change)
                    own[0] = change
                    found[i] = own.tobytes()
        return b"".join(found)

    @staticmethod
    def _carry(found: list[bytes], i: int, difference: int) -> None:
        """Make up for a one-character word's changed count at the start of the next word."""
        if difference and i + 1 < len(found):
            own = np.frombuffer(found[i + 1], np.int8).copy()
            own[0] += difference
            found[i + 1] = own.tobytes()

    def differences(self, text: str) -> bytes:
        """By how much each character changes the count, as signed bytes."""
        if "<" not in text:
            return self._plain(text)
        parts, before = [], ""
        for part in self.encoder.split_specials(text):
            if part in self.encoder.vocabulary.specials:
                # Cut inside a special token, its characters are ordinary text.
                cut = self._plain(before + part[:-1])
                whole = total(self._plain(before)) + 1
                parts.append(cut[len(before) :] + array("b", [whole - total(cut)]).tobytes())
                before = ""
            elif part:
                parts.append(self._plain(part))
                before = part
        return b"".join(parts)


@lru_cache(maxsize=2)
def counter_of(content: str) -> PrefixCounter:
    """The worker's counter for a tokenizer file, kept between tasks."""
    return PrefixCounter(Encoder(read_vocabulary(content)))


def prefix_counts(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by n_bytes, n_tokens and prefix_counts of each whole text.

    ``prefix_counts`` holds one signed byte for each character: what it adds to the
    count. Other columns, repeated rows included, pass through; columns of the new
    names are replaced. A null text counts as an empty one: no bytes, no tokens.
    """
    content = shared_file(docs.sparkSession, tokenizer)
    new = {"n_bytes": T.LongType(), "n_tokens": T.LongType(), "prefix_counts": T.BinaryType()}

    def prepare():
        counter = counter_of(content.value)

        def compute(column: pa.Array) -> list[pa.Array]:
            texts = [t or "" for t in column.to_pylist()]
            found = [counter.differences(t) for t in texts]
            sizes = [len(t.encode()) for t in texts]
            return [pa.array(sizes, pa.int64()), pa.array(list(map(total, found)), pa.int64()), pa.array(found, pa.binary())]

        return compute

    return computed(docs, text, new, prepare)


def tokens_within(prefix_counts: Column, characters: int) -> Column:
    """Tokens of the text cut after so many characters."""

    @F.pandas_udf(T.LongType())
    def count(stored: pd.Series) -> pd.Series:
        return stored.map(lambda d: total(d[:characters]), na_action="ignore")

    return count(prefix_counts)


def longest_within(prefix_counts: Column, budget: int) -> Column:
    """Characters of the longest prefix that has at most ``budget`` tokens."""

    @F.pandas_udf(T.LongType())
    def cut(stored: pd.Series) -> pd.Series:
        def longest(differences: bytes) -> int:
            counts = np.cumsum(np.frombuffer(differences, np.int8), dtype=np.int64)
            fits = np.flatnonzero(counts <= budget)
            return int(fits[-1]) + 1 if len(fits) else 0

        return stored.map(longest, na_action="ignore")

    return cut(prefix_counts)
