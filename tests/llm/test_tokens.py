"""Encoding, decoding, prefix counts and packing against the tokenizers' own libraries."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tablewatch.llm import bpe, packing, token_counts

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")

# Made up for the test: odd spacing, scripts, special tokens inside texts and very long words.
ODD = [
    None, "", " ", "  a  b", "\n\nfoo \n bar\xa0x  ", "we'll  they'Re ΑΣ ΣΑΣ İı ǅ ½", "a<|endoftext|> x<|startoftext|> <|end",
    "é ́a", "　x\x1cy \x1d z\x85w", "a" * 3000, "ab" * 2000 + " x", "👍🏽 नमस्ते 12345", "The same row.", "The same row.",
]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def random_texts(n):
    rnd = random.Random(7)
    return ["".join(rnd.choice("ab \n'slte<|>0½éΣ́  \x1c_.-世🙂") for _ in range(rnd.randint(1, 60))) for _ in range(n)]


@pytest.mark.parametrize("name", FILES)
def test_encoding_and_decoding_equal_the_library(spark, name):
    texts = ODD + random_texts(300)
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, note string")
    found = bpe.decode(bpe.encode(rows, path(name)), path(name)).collect()
    library = Tokenizer.from_file(path(name))
    assert len(found) == len(texts)
    for row in found:
        want = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.text == library.decode(want, skip_special_tokens=False)
        assert row.note == "kept"


@pytest.mark.parametrize("name", FILES)
def test_streams_do_not_depend_on_their_pieces(name):
    vocabulary = bpe.read_vocabulary(open(path(name), encoding="utf-8").read())
    encoder, decoder = bpe.Encoder(vocabulary), bpe.Decoder(vocabulary)
    rnd = random.Random(3)
    for letters in ("etaoinshrdlu", "ab", "thein"):
        word = "".join(rnd.choice(letters) for _ in range(2500))
        assert list(encoder.stream(word, window=130)) == list(encoder.stream(word, window=5000))
    ids = np.frombuffer(encoder.encode("naïve 🙂 日本"), "<i4")
    whole = "".join(decoder.stream([pa.array(ids)]))
    assert "".join(decoder.stream(pa.array(ids[i : i + 1]) for i in range(len(ids)))) == whole


def test_every_prefix_has_its_exact_count(spark):
    texts = [t[:120] if t else t for t in ODD + random_texts(150)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_file(path(FILES[0]))
    counted = token_counts.prefix_counts(rows, path(FILES[0]))
    counted = counted.select("*", token_counts.tokens_within(counted.prefix_counts, 7).alias("first_7"), token_counts.longest_within(counted.prefix_counts, 5).alias("fits_5"))
    for row in counted.collect():
        text = texts[row.doc_id] or ""
        want = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), want[-1])
        assert np.cumsum(np.frombuffer(row.prefix_counts, np.int8)).tolist() == want[1:]
        assert row.first_7 == want[min(7, len(text))]
        assert row.fits_5 == max(i for i, n in enumerate(want) if n <= 5)


def test_packing_loses_nothing_and_fits_well(spark):
    texts = ODD + random_texts(100) + ["word " * 900]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    encoding = packing.encoding_of(open(path("byte_bpe_50k.tiktoken"), encoding="utf-8").read())
    pieces, used, size = {}, 0, 0
    for row in packing.pack(rows, path("byte_bpe_50k.tiktoken"), capacity=256).collect():
        ids, positions = np.frombuffer(row.input_ids, "<i4"), np.frombuffer(row.position_ids, "<i4")
        assert len(ids) == row.n_sequences * 256 == row.cumulative_lengths[-1]
        assert np.flatnonzero(positions == 0).tolist() == row.cumulative_lengths[:-1]
        size += len(ids)
        for s in row.segments:
            pieces.setdefault(s.doc, {})[s.doc_offset] = ids[s.matrix_offset : s.matrix_offset + s.length]
            used += s.length
    assert used > 0.9 * size
    for i, text in enumerate(texts):
        ids = np.concatenate([p for _, p in sorted(pieces[i].items())])
        assert ids[-1] == encoding.n_vocab
        assert encoding.decode(ids[:-1].tolist()) == (text or "")


def test_best_fit_takes_the_fullest_sequence():
    assert packing.best_fit(np.array([7, 5, 3, 4, 1]), 10) == [[0, 2], [1, 3, 4]]


def test_empty_tables(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(rows, path(FILES[1])), path(FILES[1])).count() == 0
    assert token_counts.prefix_counts(rows, path(FILES[0])).count() == 0
    assert packing.pack(rows, path("byte_bpe_50k.tiktoken")).count() == 0


def test_best_fit_equals_a_scan_of_all_open_sequences():
    rnd = np.random.default_rng(3)
    for capacity in (1, 2, 7, 64, 100):
        for size in (0, 1, 300):
            lengths = rnd.integers(1, capacity + 1, size)
            free: list[int] = []
            for n in sorted(lengths.tolist(), reverse=True):
                taking = [f for f in free if f >= n]
                if taking:
                    free.remove(min(taking))
                free.append((min(taking) if taking else capacity) - n)
            sequences = packing.best_fit(lengths, capacity)
            assert sorted(capacity - int(lengths[s].sum()) for s in sequences) == sorted(free)
            assert sorted(piece for s in sequences for piece in s) == list(range(size))
