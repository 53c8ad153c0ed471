"""Token ids of whole documents, packed into matrices of training sequences.

Texts are encoded in blocks. A block's documents, cut into pieces where they are longer
than a sequence, go into sequences by best fit, longest first: a segment tree over the
capacities finds the fullest sequence that still takes a piece. The result holds the id
matrix, the cumulative lengths of its segments and the position of each id in its
segment, and says where each segment comes from, so the documents can be put together again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.bpe import BYTE_LEVEL_PATTERN, shared_file

#: Tokens packed together. More leave fewer gaps and take more memory.
BLOCK_TOKENS = 2_000_000

#: Sequences in one matrix.
MATRIX_ROWS = 64


@lru_cache(maxsize=2)
def encoding_of(ranks: str) -> tiktoken.Encoding:
    """The worker's encoding of a file of ranks, kept between tasks."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=table, special_tokens={})


class Capacities:
    """How many open sequences have each free length, in a segment tree."""

    def __init__(self, longest: int):
        self.size = 1 << longest.bit_length()
        self.counts = [0] * (2 * self.size)

    def add(self, free: int, change: int) -> None:
        at = free + self.size
        while at:
            self.counts[at] += change
            at >>= 1

    def smallest(self, least: int) -> int | None:
        """The smallest free length of at least ``least`` that some sequence has."""
        counts, at = self.counts, least + self.size
        if counts[at]:
            return least
        while at > 1 and (at & 1 or not counts[at + 1]):
            at >>= 1
        if at <= 1:
            return None
        at += 1
        while at < self.size:
            at = 2 * at if counts[2 * at] else 2 * at + 1
        return at - self.size


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Sequences as lists of piece numbers: longest piece first, each to the fullest sequence that takes it."""
    open_by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
    tree, sequences = Capacities(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        free = tree.smallest(length)
        if free is None:
            free, sequence = capacity, len(sequences)
            sequences.append([])
        else:
            sequence = open_by_free[free].pop()
            tree.add(free, -1)
        sequences[sequence].append(piece)
        if free > length:
            open_by_free[free - length].append(sequence)
            tree.add(free - length, 1)
    return sequences


def pack(docs: DataFrame, ranks: str, capacity: int = 2048, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Matrices of up to MATRIX_ROWS sequences of ``capacity`` ids.

    Each document ends with a separator, the first id behind the vocabulary, so a null or
    empty text is that id alone. ``input_ids`` and ``position_ids`` are row-major
    little-endian 32-bit matrices of n_sequences rows; free places hold the separator
    and count as segments of their own. ``cumulative_lengths`` are the borders of all
    segments in the flattened matrix. ``segments`` names each document piece: key,
    offset in the document's ids, offset in the matrix, and length. Repeated rows are packed each
    time; other columns are left out.
    """
    content = shared_file(docs.sparkSession, ranks)
    kind = docs.schema[key].dataType.simpleString()
    struct = f"struct<doc:{kind},doc_offset:int,matrix_offset:int,length:int>"
    schema = f"n_sequences int, input_ids binary, position_ids binary, cumulative_lengths array<int>, segments array<{struct}>"

    def matrices(held: list[tuple]) -> Iterator[dict]:
        pieces = [(doc, at, ids[at : at + capacity]) for doc, ids in held for at in range(0, len(ids), capacity)]
        sequences = best_fit(np.array([len(p[2]) for p in pieces]), capacity)
        for start in range(0, len(sequences), MATRIX_ROWS):
            rows = sequences[start : start + MATRIX_ROWS]
            ids = np.full(len(rows) * capacity, encoding_of(content.value).n_vocab, "<i4")
            positions = np.zeros(len(ids), "<i4")
            borders, segments = [0], []
            for r, row in enumerate(rows):
                at = r * capacity
                for doc, offset, piece in (pieces[p] for p in row):
                    ids[at : at + len(piece)] = piece
                    positions[at : at + len(piece)] = np.arange(len(piece))
                    segments.append({"doc": doc, "doc_offset": offset, "matrix_offset": at, "length": len(piece)})
                    at += len(piece)
                    borders.append(at)
                if at < (r + 1) * capacity:
                    positions[at : (r + 1) * capacity] = np.arange((r + 1) * capacity - at)
                    borders.append((r + 1) * capacity)
            yield {"n_sequences": len(rows), "input_ids": ids.tobytes(), "position_ids": positions.tobytes(), "cumulative_lengths": borders, "segments": segments}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = encoding_of(content.value)
        arrow = None
        held, tokens = [], 0

        def out() -> Iterator[pa.RecordBatch]:
            for matrix in matrices(held):
                yield pa.RecordBatch.from_pylist([matrix], schema=arrow)

        for batch in batches:
            if arrow is None:
                doc = pa.struct([("doc", batch.schema.field(0).type), ("doc_offset", pa.int32()), ("matrix_offset", pa.int32()), ("length", pa.int32())])
                arrow = pa.schema([("n_sequences", pa.int32()), ("input_ids", pa.binary()), ("position_ids", pa.binary()), ("cumulative_lengths", pa.list_(pa.int32())), ("segments", pa.list_(doc))])
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode_to_numpy(value.as_py() or "", disallowed_special=())
                held.append((doc, np.append(ids, encoding.n_vocab).astype("<i4")))
                tokens += len(ids) + 1
                if tokens >= BLOCK_TOKENS:
                    yield from out()
                    held, tokens = [], 0
        if held:
            yield from out()

    return docs.select(F.col(key), F.col(text)).mapInArrow(run, schema)
