"""Token alignment against both libraries on whole texts and plain loops over all pairs."""

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewatch.llm import alignment
from tablewatch.llm.bpe import byte_symbols

A, B = (os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model"))

# Made up for the test: odd spacing, other scripts, special tokens as text, bytes without a piece, long words.
ODD = [
    None, "", " ", "a", " a", "a ", "  a  b c", "\n\nfoo \n bar\xa0x  ", "we'll see <|endoftext|> <s> <unk> <0x41>", "世界 नमस्ते 👍🏽 12345", "a▁b c",
    "é ﬁne ½ Ａ", "x" * 5000, "ab" * 3000 + " tail", "The same row.", "The same row.", "tab\tand\x1cmore \x85 x", "dots . . .  ,  ;",
]


def random_texts(n):
    rnd = random.Random(11)
    return ["".join(rnd.choice("ab e \n'slte<|>0½éΣ́  _.-世🙂th in on") for _ in range(rnd.randint(1, 80))) for _ in range(n)]


def tokens_of(text):
    """Ids and byte ranges of both sides, from whole texts; None without tokens."""
    a, b = Tokenizer.from_file(A), sentencepiece.SentencePieceProcessor(model_file=B)
    a.encode_special_tokens = True
    byte_of = {s: i for i, s in enumerate(byte_symbols())}
    sides = [[(i, bytes(byte_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]]
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    sides.append([(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces])
    if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in sides):
        return None
    ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in sides]
    return [[(i, e - len(x), e) for (i, x), e in zip(side, end)] for side, end in zip(sides, ends)]


def test_alignment_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(alignment, "FREQUENT", 40)
    texts = ODD + random_texts(120)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, `a.b` string")
    aligned = alignment.align(rows, A, B)
    found = alignment.with_link_counts(aligned).collect()
    links, counts = {}, Counter()
    for i, text in enumerate(texts):
        sides = tokens_of(text or "")
        links[i] = [(x, y) for x, s, e in sides[0] for y, t, u in sides[1] if s < u and t < e] if sides and len(text) < 200 else []
        if sides and len(text) >= 200:
            # Long words: walk along both sides.
            at = 0
            for x, s, e in sides[0]:
                while sides[1][at][2] <= s:
                    at += 1
                j = at
                while j < len(sides[1]) and sides[1][j][1] < e:
                    links[i].append((x, sides[1][j][0]))
                    j += 1
        counts.update(set(links[i]))
    highest = {}
    for (x, _), n in counts.items():
        highest[x] = max(n, highest.get(x, 0))
    assert len(found) == len(texts) and sum(not links[r.doc_id] for r in found) < 20
    for row in found:
        sides, own = tokens_of(texts[row.doc_id] or ""), links[row.doc_id]
        if not sides:
            assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.n_best, row.count_sum, row.groups) == (0, 0, 0, 0, 0, 0, "")
            continue
        cuts = sorted({e for _, _, e in sides[0]} & {e for _, _, e in sides[1]})
        groups = [[[i for i, _, e in side if start < e <= end] for side in sides] for start, end in zip([0, *cuts], cuts)] if len(cuts) < 400 else None
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (len(sides[0]), len(sides[1]), len(cuts), len(own))
        assert row.n_best == sum(counts[link] == highest[link[0]] for link in own)
        assert row.count_sum == sum(counts[link] for link in own)
        if groups:
            assert row.groups == ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
            assert row.n_shared == sum(len(x) * len(y) for x, y in groups)


def test_product_equals_dense_matrices(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK", 7)
    rnd = np.random.default_rng(1)
    dense = [rnd.integers(0, 3, (9, 6)), rnd.integers(0, 3, (8, 6))]
    sparse = [alignment.Csr(np.r_[0, np.cumsum((m > 0).sum(axis=1))], np.nonzero(m)[1], m[m > 0], 6) for m in dense]
    rows, columns, values = sparse[0].product(sparse[1].transposed())
    want = dense[0] @ dense[1].T
    assert np.array_equal(np.nonzero(want), (rows, columns)) and np.array_equal(want[want > 0], values)


def test_empty_table(spark):
    rows = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.with_link_counts(alignment.align(rows, A, B)).agg(F.count("*")).first()[0] == 0
