"""Rules, searches and groups over texts against brute force on small invented tables."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewatch.llm import credentials, groups, licenses, mixing, near_duplicates, personal_data, quality_rules, queries, search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def invented(n, seed=1, words=400, length=60):
    rnd = random.Random(seed)
    vocabulary = ["".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 7))) for _ in range(words)]
    return [" ".join(rnd.choice(vocabulary) for _ in range(rnd.randint(length // 2, length))) for _ in range(n)]


def test_text_statistics_with_odd_texts(spark):
    texts = [None, "", " \n ", "a b c d e f x a b c d e f", "L\nL\n\n \nl *|", "one two", "x " * 50, *invented(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = {r.doc_id: r.statistics for r in quality_rules.text_statistics(docs).collect()}
    judged = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judged(docs, []).collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        repeated = {j + k for j in range(len(words) - 4) if windows[tuple(words[j : j + 5])] > 1 for k in range(5)}
        got = found[i]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert judged[i] == (failed, not failed)
        assert (got.n_dup_lines, got.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text or "")))


def test_learned_rules_reject_unseen_bad_texts(spark):
    good, bad = invented(400, 2), [t.upper() for t in invented(100, 3)]
    rows = [(i, t) for i, t in enumerate(good + bad)]
    labels = spark.createDataFrame([(i, int(i < 400)) for i, _ in rows if i % 2], "doc_id long, quality int")
    docs = spark.createDataFrame(rows, SCHEMA)
    rules = quality_rules.learn_rules(docs, labels)
    kept = {r.doc_id for r in quality_rules.judged(docs, rules).where("kept").collect()}
    assert kept == set(range(400))
    assert quality_rules.learn_rules(docs, labels.where("quality = 1")) == []
    assert quality_rules.learn_rules(docs, labels.limit(0)) == []


def test_suspicious_parts_need_their_complement(spark):
    # Invented credentials.
    token = "Ab3dEf6hIj9lMn2pQr5t"
    texts = [
        f"user: alice and then {token}", f"only {token}", "only user: alice", f"user: alice {'x ' * 150}{token}",
        'token = "abc123" 🙂 AKIA' + "A" * 16 + " " + "0f" * 12, "secret: abc", None, "",
    ]
    rows = spark.createDataFrame([*enumerate(texts), (0, texts[0])], SCHEMA)
    found = {r.doc_id: [(p.kind, texts[r.doc_id][p.start : p.end]) for p in r.parts] for r in credentials.find_credentials(rows).collect()}
    assert len(found) == len(texts)
    assert found[0] == [("account", "user: alice"), ("mixed", token)]
    assert [found[i] for i in (1, 2, 3, 5, 6, 7)] == [[]] * 6
    assert [kind for kind, _ in found[4]] == ["assign", "access", "hex"]


def test_an_endpoint_and_a_secret_complete_each_other(spark):
    # Invented addresses and credentials.
    token, place = "Ab3dEf6hIj9lMn2pQr5t", "https://api.example/v1"
    texts = [f"{place} with {token}", f"{place} {'x ' * 50}{token}", f"see {place}?{token}", place, f"{place} user: alice"]
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = {r.doc_id: [p.kind for p in r.parts] for r in credentials.find_credentials(rows).collect()}
    assert found == {0: ["endpoint", "mixed"], 1: [], 2: [], 3: [], 4: []}


KNOWN_SECRETS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 6),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def test_certain_secrets_equal_plain_matching(spark):
    # Random mixtures of invented credentials and their pieces.
    rnd = random.Random(6)
    pieces = ["password", "PassWd", "api_key", "apikey", "token", "secret", '"', "'", " ", ":", "=", "AKIA", "ABCD1234", "0123456789abcdef", "deadbeef", "x", "é", "🙂", "\n", "_", "-"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(1, 60))) for _ in range(400)]
    found = credentials.find_credentials(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()
    for r in found:
        expected = [(m.start(), k, m.end()) for k, (p, test) in KNOWN_SECRETS.items() for m in re.finditer(p, texts[r.doc_id]) if test(m)]
        got = [(p.start, p.kind, p.end) for p in r.parts if p.kind in credentials.CERTAIN]
        assert sorted(got) == sorted(expected), texts[r.doc_id]


def test_labels_of_known_data_find_unknown_formats(spark):
    # Invented persons' data; the last number has no known format.
    texts = [f"Reach: +1 (555) 010-{i:04d} today" for i in range(8)] + ["Reach: 5550109999 today", "Page: 5550109999x", "card 4111 1111 1111 1111, 4111111111111112", "1.2.3.4 999.1.1.1 a@b.co", None, ""]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    found = {r.doc_id: [(p.kind, texts[r.doc_id][p.start : p.end]) for p in r.found] for r in personal_data.find_personal_data(docs).collect()}
    assert found[8] == [("labelled", "5550109999")]
    assert found[9] == [] and found[12] == [] and found[13] == []
    assert found[10] == [("card", "4111 1111 1111 1111")]
    assert found[11] == [("email", "a@b.co"), ("ip", "1.2.3.4")]
    clean = {r.doc_id: r.text for r in personal_data.redacted(docs).collect()}
    assert clean[8] == "Reach: [labelled] today" and clean[11] == "[ip] 999.1.1.1 [email]" and clean[12] is None


def test_words_around_known_data_find_unknown_formats(spark):
    # Invented persons' data; the last three numbers have no known format.
    texts = [f"{w} please call me on +1 (555) 010-{i:04d} {w}" for i, w in enumerate(invented(8, 5, length=4))]
    texts += [f"my passport no. a{i}@b.example" for i in range(4)] + ["so call me on 030 1234567.", "old passport no. X1234567, lost", "the part 030 7654321 is on the shelf"]
    texts += ["it is on me"] * 100
    found = {r.doc_id: [(p.kind, p.value) for p in r.found] for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    assert [found[i] for i in (12, 13, 14)] == [[("labelled", "030 1234567")], [("labelled", "X1234567")], []]


def linked_by_brute_force(texts):
    sets = {}
    for i, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    smallest = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= 75 * len(sets[a] | sets[b]) and smallest[a] < smallest[b]:
                    smallest[b], changed = smallest[a], True
    return {i: (len(sets[i]), smallest[i], smallest[i] == i) for i in texts}


@pytest.mark.parametrize("block", [4_000, 5])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "LIST_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "SHINGLE_BLOCK", block * 50)
    rnd = random.Random(5)
    texts = [None, "", " ", "One two", "one TWO", "one two three"]
    for base in invented(12, 4, length=90):
        for _ in range(8):
            words = base.split()
            for _ in range(rnd.randint(0, 3)):
                words[rnd.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == linked_by_brute_force(dict(enumerate(texts)))


def test_connected_follows_long_paths(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    found = {r.node: r.component for r in groups.connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_search_equals_scoring_all_documents(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_POSTINGS", 1500)
    texts = dict(enumerate([None, "", *invented(120, 6), *invented(3, 6)]))
    docs = spark.createDataFrame(list(texts.items()), SCHEMA)
    found = search.search(docs, docs.where("doc_id % 10 = 2 or doc_id < 2"), k=5)
    ranked = {}
    for r in found.orderBy("query_id", "rank").collect():
        ranked.setdefault(r.query_id, []).append((r.doc_id, round(r.score, 8)))
    terms = {i: Counter(re.findall(r"\w+", (t or "").lower())) for i, t in texts.items()}
    frequency = Counter(w for c in terms.values() for w in c)
    mean = sum(sum(c.values()) for c in terms.values()) / len(terms)
    assert set(ranked) == {i for i in texts if i % 10 == 2}
    for query, got in ranked.items():
        scores = []
        for i, c in terms.items():
            length = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            score = sum(math.log(1 + (len(texts) - frequency[w] + 0.5) / (frequency[w] + 0.5)) * c[w] * 2.2 / (c[w] + length) for w in terms[query] if w in c)
            scores += [(-round(score, 8), i)] if score else []
        assert got == [(i, -s) for s, i in sorted(scores)[:5]]


def test_search_writes_no_copy_of_the_queries_for_each_shard(spark, monkeypatch):
    docs = spark.createDataFrame(list(enumerate(invented(90, 6))), SCHEMA)
    whole = search.search(docs, docs.where("doc_id % 4 = 0"), k=5).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(search, "SHARD_POSTINGS", 300)
    monkeypatch.setattr(search, "BUNDLE_TERMS", 200)
    monkeypatch.setattr(search, "GROUPS", 2)
    found = search.search(docs, docs.where("doc_id % 4 = 0"), k=5)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "explode" not in plan
    assert found.orderBy("query_id", "rank").collect() == whole


def test_licenses_are_found_where_they_stand(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and its associated documentation files, to deal in the Software without any restriction"
    texts = ["é Released under the MIT License. More.", f"x {mit} y", "the license of the version", None, "", "Licensed under CC BY-NC 4.0.\n" * 2]
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = sorted((r.doc_id, r.license, texts[r.doc_id][r.start : r.end]) for r in licenses.find_licenses(rows).collect())
    assert found == [(0, "MIT", "Released under the MIT License"), (1, "MIT", mit)] + [(5, "CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0")] * 2


def test_related_licenses_are_told_apart():
    header = "you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    cases = {
        header.format("General", 2): ["GPL-2.0"],
        header.format("General", 3): ["GPL-3.0"],
        header.format("Lesser General", "2.1"): ["LGPL-2.1"],
        "This work is licensed under the GNU Affero General Public License, version 3.": ["AGPL-3.0"],
        "This work is licensed under the GNU General Public License.": ["GPL"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "Distributed under GPLv2": ["GPL-2.0"],
        "This work by A. Writer is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": ["CC-BY-NC-4.0"],
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": ["CC-BY-4.0"],
        "This work is licensed under a Creative Commons Attribution-Share Alike 3.0 Unported License.": ["CC-BY-SA-3.0"],
        "Licensed under CC BY-NC-ND 4.0.": ["CC-BY-NC-ND-4.0"],
        "Licensed under CC0 1.0": ["CC0-1.0"],
        "Licensed under the Apache License, Version 7.0.": [],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "# SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0) OR mit\nand": ["GPL-2.0", "MIT"],
        "// SPDX-License-Identifier: Zlib.": ["Zlib"],
    }
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    assert {text: [name for name, *_ in index.scan(text)] for text in cases} == cases


def test_short_notices_may_miss_any_word_but_the_name():
    index = licenses.TemplateIndex((("MIT", "Released under the MIT License."),))
    words = ["Released", "under", "the", "MIT", "License"]
    for i in range(5):
        text = " ".join(words[:i] + ["or"] + words[i + 1 :])
        assert [name for name, *_ in index.scan(f"It is {text} now")] == (["MIT"] if i != 3 else []), text
    every = licenses.TemplateIndex(licenses.TEMPLATES)
    assert [name for name, *_ in every.scan("Released under MIT License. Released under MIT.")] == ["MIT", "MIT"]


def test_all_licenses_of_a_notice_are_found():
    cases = {
        "Licensed under the MIT License and the Apache License, Version 2.0.": ["MIT", "Apache-2.0"],
        "Dual licensed under the MIT and GPL licenses.": ["MIT", "GPL"],
        "Licensed under MIT/Apache-2.0": ["MIT", "Apache-2.0"],
        "Licensed under the MIT, BSD and GPL version 3 licenses": ["MIT", "BSD", "GPL-3.0"],
        "Licensed under the MIT License. BSD systems and others": ["MIT"],
    }
    index = licenses.TemplateIndex(licenses.TEMPLATES)
    assert {text: [name for name, *_ in index.scan(text)] for text in cases} == cases


def test_whole_licenses_are_found_cut_and_changed():
    # Invented licenses; the second one is a version of the first.
    one, other = " ".join(invented(20, 21)), " ".join(invented(20, 22))
    words = one.split()
    next_version = " ".join(words[:300] + ["newly", "written"] * 20 + words[340:])
    index = licenses.TemplateIndex(licenses.TEMPLATES, (("One-1.0", one), ("One-2.0", next_version), ("Other", other + " Licensed under the MIT License. " + other)))
    assert [index.scan(t)[0][0] for t in (one, next_version)] == ["One-1.0", "One-2.0"]
    changed = " ".join("x" if i % 25 == 0 else w for i, w in enumerate(words[60:], 1))
    ((name, coverage, start, end),) = index.scan(f"Our license: {changed} (end)")
    assert (name, start, end) == ("One-1.0", 13, 13 + len(changed)) and 0.8 < coverage < 1
    assert [name for name, *_ in index.scan(other + " Licensed under the MIT License. " + other)] == ["Other"]
    assert index.scan(" ".join(words[: len(words) // 2])) == []


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b, 1):
            row[j] = before[j - 1] + 1 if x == y else max(before[j], row[j - 1])
    return row[-1]


def test_banded_alignment_equals_the_full_one():
    rnd = random.Random(4)
    for _ in range(200):
        a, b = ([rnd.randint(1, 5) for _ in range(rnd.randint(0, 12))] for _ in range(2))
        n, in_text, in_words = licenses.TemplateIndex.follow(a, np.array(b, np.int64), 12)
        assert n == longest_common(a, b) == longest_common(a[:in_words], b[:in_text])


def test_mixing_reaches_its_targets(spark):
    one, two = invented(90, 8), invented(30, 9)
    docs = spark.createDataFrame([(i, t, "one" if i < 90 else "two") for i, t in enumerate(one + two)] + [(200, None, None), (201, "", "two")], "doc_id long, text string, lang string")
    memberships = mixing.domain_memberships(docs, docs.where("doc_id % 2 = 0"))
    best = memberships.where("doc_id < 120").select("doc_id", (F.col("domains")["one"] > 0.5).alias("one")).collect()
    assert all(r.one == (r.doc_id < 90) for r in best)
    for targets, lowest in (({"one": 3000.0, "two": 3000.0}, 0.0), (mixing.flattened(memberships), 1.0)):
        rates = mixing.fit_rates(memberships, targets, lowest)
        totals = mixing.domain_totals(rates, F.col("rate"))
        assert all(abs(totals[d] - n) < 0.01 * n for d, n in targets.items())
        assert rates.agg(F.min("rate")).first()[0] >= lowest
    assert {r.doc_id for r in mixing.mixed(docs, rates).collect()} == {r.doc_id for r in docs.collect()}


def test_repeated_and_missing_ids_have_one_outcome(spark):
    a, b, c = invented(3, 11)
    docs = spark.createDataFrame([(1, a), (1, a), (2, a), (3, c), (3, b), (None, b), (None, None)], SCHEMA)
    left = corpus_pipeline.without_near_duplicates(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(1, a), (3, min(b, c)), (None, b), (None, None)])
    rates = docs.select("doc_id", F.lit(2.0).alias("rate"))
    used = Counter(r.doc_id for r in mixing.mixed(docs.where("doc_id = 1 or doc_id is null"), rates).collect())
    assert used[1] in (4, 6) and used[None] == 2


def test_empty_tables_stay_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality_rules.judged(docs, []).count() == 0
    assert credentials.find_credentials(docs).count() == 0
    assert personal_data.redacted(docs).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert search.search(docs, docs).count() == 0
    assert licenses.find_licenses(docs).count() == 0
    memberships = mixing.domain_memberships(docs, docs)
    assert mixing.fit_rates(memberships, mixing.flattened(memberships)).count() == 0

def test_mixing_comes_closest_to_targets_out_of_reach(spark):
    rnd = np.random.default_rng(5)
    shares = rnd.dirichlet([0.5, 0.5, 0.5], 12)
    tokens = rnd.integers(10, 100, 12)
    memberships = spark.createDataFrame(
        [(i, int(n), dict(zip("abc", map(float, s)))) for i, (n, s) in enumerate(zip(tokens, shares))], "doc_id long, n_tokens long, domains map<string,double>")
    for wanted, lowest in (([900.0, 0.0, 0.0], 0.0), ([0.0, 500.0, 20.0], 0.5), ([10.0, 10.0, 10.0], 1.0)):
        amounts = shares * tokens[:, None]
        rates = np.ones(12)
        for _ in range(200_000):
            rates = np.maximum(lowest, rates - (amounts @ (rates @ amounts - wanted)) / np.linalg.norm(amounts, 2) ** 2)
        found = mixing.fit_rates(memberships, dict(zip("abc", wanted)), lowest).orderBy("doc_id").collect()
        distances = [np.linalg.norm(np.array(r) @ amounts - wanted) for r in ([f.rate for f in found], rates)]
        assert min(f.rate for f in found) >= lowest and distances[0] <= 1.02 * distances[1] + 1, (wanted, distances)


def test_missing_license_texts_are_an_error(spark, monkeypatch, tmp_path):
    for folder in (tmp_path, tmp_path / "none"):
        monkeypatch.setenv("LICENSE_DIR", str(folder))
        with pytest.raises(FileNotFoundError, match="LICENSE_DIR"):
            queries.document_licenses(spark, str(tmp_path))
