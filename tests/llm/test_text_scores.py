"""Text scores against plain counting, and the model against held-out texts and numeric gradients."""

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewatch.llm import attention, text_scores
from tablewatch.llm.queries import document_scores

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_scores_of_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_scores, "WORDS", 20)
    rnd = random.Random(3)
    # Invented texts in which each word has its usual successor.
    names = ["".join(rnd.choice("bdklmnrst") + rnd.choice("aeiou") for _ in range(rnd.randint(1, 4))) for _ in range(60)]
    texts = [None, "", " \t", "Ünïcode\xa0word 世界 𝔘", "x" * 3000, "new words only here"]
    for _ in range(1500):
        at, words = rnd.randrange(60), []
        for _ in range(rnd.randint(5, 80)):
            at = (at + 1) % 60 if rnd.random() < 0.9 else rnd.randrange(60)
            words.append(names[at].capitalize() if rnd.random() < 0.1 else names[at])
        texts.append(" ".join(words))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in document_scores(spark, str(tmp_path)).collect()}
    words = [(t or "").encode().lower().split() + [None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = Counter(w for own, h in zip(words, held) if not h for w in own)
    total, distinct = sum(counts.values()), len(counts)
    assert len(found) == len(texts)
    for i, own in enumerate(words):
        row = found[i]
        assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens) == (held[i], len(own), sum(counts[w] > 0 for w in own), total)
        assert row.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own))
        assert math.isfinite(row.score) and row.score < 0
    unseen = [r for r in found.values() if r.held_out and r.doc_id > 5]
    assert sum(r.score for r in unseen) > 0.95 * sum(r.base_score for r in unseen)


def test_rare_pairs_of_tokens_count_in_full(spark, monkeypatch):
    # Invented words of several tokens each.
    texts = [" ".join(f"{a}{b}zq{a}" for b in "bdkm") for a in ("xo", "vu", "qi", "wy")] * 3
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(1)
    found = []
    for held in (1 << 20, 5):
        monkeypatch.setattr(text_scores, "PAIRS", held)
        found.append({r.doc_id: r.score for r in text_scores.score_texts(rows, F.col("doc_id") % 4 == 1, FILE).collect()})
    assert found[1] == pytest.approx(found[0])


def model(classes=5, tokens=7):
    rnd = np.random.default_rng(2)
    weights = attention.new_weights(tokens, classes)
    weights["output"] = rnd.standard_normal(weights["output"].shape)
    weights = {n: w.astype(float) for n, w in weights.items()}
    return attention.Model(weights, np.arange(tokens) % classes, rnd.dirichlet(np.ones(classes), tokens + 1))


def test_gradients_equal_differences():
    own, rnd = model(), np.random.default_rng(4)
    batch = [rnd.integers(0, 7, (3, attention.WINDOW)) for _ in range(3)]
    counts = rnd.random((3, attention.WINDOW)) < 0.7
    loss = lambda: -(own.forward(*batch)[0] * counts).sum() / counts.sum()
    for name, gradient in own.gradients(*batch, counts).items():
        weight = own.weights[name]
        for place in [tuple(rnd.integers(0, n) for n in weight.shape) for _ in range(4)]:
            before, sides = weight[place], []
            for step in (1e-5, -1e-5):
                weight[place] = before + step
                sides.append(loss())
            weight[place] = before
            assert gradient[place] == pytest.approx((sides[0] - sides[1]) / 2e-5, abs=1e-6, rel=1e-3), name


def test_later_tokens_change_nothing_and_probabilities_add_up():
    own, rnd = model(), np.random.default_rng(5)
    before, after, token = (rnd.integers(0, 7, (1, attention.WINDOW)) for _ in range(3))
    change, _ = own.forward(before, after, token)
    later = before.copy()
    later[0, 20:] = 0
    assert np.allclose(own.forward(later, after, token)[0][0, :20], change[0, :20])
    # One token of each class stands for its class.
    total = sum(own.odds[after[0], c] * np.exp(own.forward(before, after, np.full_like(token, c))[0][0]) for c in range(5))
    assert np.allclose(total, 1)


def test_places_that_only_give_context_are_not_worked_out():
    own, rnd = model(), np.random.default_rng(6)
    lengths = np.array([3, 0, 500, attention.WINDOW])
    inputs = [rnd.integers(0, 7, lengths.sum()) for _ in range(3)]
    text, places, counting = attention.windows(lengths, attention.WINDOW - attention.CONTEXT)
    whole = own.forward(*(i[places] for i in inputs))[0]
    before, after, token = (i[places] for i in inputs)
    late = own.forward(before, after[:, attention.CONTEXT :], token[:, attention.CONTEXT :])[0]
    assert late.shape[1] == attention.WINDOW - attention.CONTEXT and np.allclose(late, whole[:, attention.CONTEXT :])
    assert np.allclose(own.changes(lengths, inputs, 5), np.bincount(text, (whole * counting).sum(axis=1), len(lengths)))


@pytest.mark.parametrize("stride", [attention.WINDOW, attention.WINDOW - attention.CONTEXT])
def test_windows_count_each_place_once(stride):
    lengths = np.array([0, 1, attention.WINDOW, attention.WINDOW + 1, 500, 0, 3])
    text, places, counting = attention.windows(lengths, stride)
    assert sorted(places[counting].tolist()) == list(range(lengths.sum()))
    assert (np.repeat(np.arange(len(lengths)), lengths)[places[counting]] == np.broadcast_to(text[:, None], places.shape)[counting]).all()


def test_empty_table_and_no_training_texts(spark):
    rows = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert text_scores.score_texts(rows.limit(0), F.lit(False), FILE).count() == 0
    found = text_scores.score_texts(rows, F.lit(True), FILE).first()
    assert (found.n_tokens, found.n_known, found.train_tokens) == (3, 0, 0) and found.base_score == pytest.approx(0)
