"""Patterns for personal data and secrets against Python's, on random and on very long texts."""

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tablewatch.llm import credentials, personal_data

SCHEMA = "doc_id long, text string"


def luhn(digits):
    twice = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in twice) % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m[0])) <= 19 and luhn(digits(m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m[0])) <= 15),
}
SECRET = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def found_by_python(text, patterns):
    return [(kind, m.start(), m.end()) for kind, (pattern, test) in patterns.items() for m in re.finditer(pattern, text) if test(m)]


def random_texts(n, pieces, seed):
    rnd = random.Random(seed)
    return ["".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 40))) for _ in range(n)]


def test_known_personal_data_equals_python(spark):
    texts = random_texts(3000, ["1", "23", "4111", "4", "255", "9.", ".", "-", " ", "+", "(", ")", "a", "b_", "@", "@c", ".d", "é", "🙂", "%", "0" * 6], 1)
    texts += ["a@b.c_d@e.ff@g.hh", "4111 1111 1111 1111-" * 3, "1.2.3.4.5.6.7.8.9", "+49 (30) 1234-567" * 400]
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA).select("doc_id", personal_data.known_data(F.col("text")).alias("found"))
    for row in rows.collect():
        assert [(f.kind, f.start, f.end) for f in row.found] == found_by_python(texts[row.doc_id], PERSONAL), texts[row.doc_id]


def test_certain_secrets_equal_python(spark):
    # Made-up secrets.
    texts = random_texts(3000, ["password", "Token", "api_key", "apikey", "secret", '"', "'", " ", ":", "=", "abc", "X9/", "AKIA", "Q7" * 8, "0f" * 6, "é", "_"], 2)
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA).select("doc_id", credentials.parts(F.col("text")).alias("found"))
    for row in rows.collect():
        own = [(f.kind, f.start, f.end) for f in row.found if f.kind in SECRET]
        assert own == found_by_python(texts[row.doc_id], SECRET), texts[row.doc_id]


# Made up for the test: runs that a pattern could try from every sign, and many matches.
LONG = {
    "digits": "7" * 1_000_000, "letters": "a" * 1_000_000 + " @", "labels": "a@b" + ".b" * 200_000,
    "dots": "1." * 200_000, "spaced": "1 " * 200_000, "matches": "1.2.3.4 " * 50_000, "plus": "+" * 300_000,
}


@pytest.mark.parametrize("name", LONG)
def test_very_long_texts_take_seconds(spark, name):
    text = LONG[name]
    rows = spark.createDataFrame([(1, text)], SCHEMA)
    start = time.time()
    row = rows.select(personal_data.known_data(F.col("text")).alias("found"), F.size(credentials.parts(F.col("text"))).alias("n")).first()
    assert time.time() - start < 60
    assert len(row.found) == {"labels": 1, "dots": 50_000, "matches": 50_000}.get(name, 0)


def test_redacting_many_pieces(spark):
    text = "é 1.2.3.4 " * 20_000 + "x@1.2.3.4 end"
    clean = personal_data.redacted(spark.createDataFrame([(1, text, "x")], "doc_id long, text string, `a.b` string")).first()
    assert clean.text == "é [ip] " * 20_000 + "[email] end" and clean["a.b"] == "x"
