"""Quality rules learned from labelled documents as a short, readable decision list.

Sequential covering: each rule is a conjunction of thresholds on text statistics,
grown on two thirds of the labelled rows while it gets purer, pruned on the rest,
and kept only if it stays precise there. The rows that it covers then leave the
training set and the next rule is grown. The list becomes one ordered conditional
expression, so applying it costs no more than the statistics themselves.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.spans import bound
from tablewatch.scratch import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5

#: Labelled documents that rules are learned from, those with the smallest hash of their id.
FIT_ROWS = 20_000
CUTS = 24
MAX_RULES = 8
MAX_CONDITIONS = 3
MIN_PRECISION = 0.98
MIN_COVERED = 10

#: Shares that rules may test, from the counts of :func:`text_statistics`.
FEATURES = {
    "symbols_per_word": "n_symbols / n_words",
    "capital_share": "n_capitals / word_chars",
    "repeated_share": "n_repeat_words / n_words",
    "duplicate_line_share": "n_dup_lines / n_lines",
    "mean_word_length": "word_chars / n_words",
}


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words which the text holds twice or more."""
    rest = [F.slice(words, i, F.size(words)) for i in range(2, WINDOW + 1)]
    windows = F.transform(
        F.slice(F.arrays_zip(words, *rest), 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))), lambda w: F.xxhash64(w)
    )

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        neighbours = bound(placed, lambda p: F.arrays_zip(p.alias("a"), F.slice(p, 2, F.size(p)).alias("b")))
        twice = F.filter(neighbours, lambda n: n["a"]["h"] == n["b"]["h"])
        starts = F.array_distinct(F.flatten(F.transform(twice, lambda n: F.array(n["a"]["i"], n["b"]["i"]))))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.sequence(i, i + WINDOW - 1)))))

    return bound(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``statistics`` of counts over each whole text, in place of a column of that name.

    A null or empty text has zero counts. Lines count if they hold a word.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(WORD))
    marks = F.regexp_replace(whole, r"[^A-Z#*$%&|<>]+", "")

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
        )

    def mark_counts(m: Column) -> Column:
        capitals = F.char_length(F.regexp_replace(m, r"[^A-Z]+", ""))
        return F.struct((F.char_length(m) - capitals).cast("long").alias("n_symbols"), capitals.cast("long").alias("n_capitals"))

    def line_counts(ls: Column) -> Column:
        duplicates = F.size(ls) - F.size(F.array_distinct(ls))
        return F.struct(F.size(ls).cast("long").alias("n_lines"), duplicates.cast("long").alias("n_dup_lines"))

    counted = docs.withColumns({"__w": bound(words, counts), "__m": bound(marks, mark_counts), "__l": bound(lines, line_counts)})
    fields = ["__w.n_words", "__w.word_chars", "__m.n_symbols", "__m.n_capitals", "__l.n_lines", "__l.n_dup_lines", "__w.n_repeat_words"]
    return counted.withColumn("statistics", F.struct(*fields)).drop("__w", "__m", "__l")


def features(statistics: str = "statistics") -> Column:
    """The shares in FEATURES as a struct; 0 where a text has no words."""
    shares = []
    for name, share in FEATURES.items():
        over, under = (F.col(f"{statistics}.{part}") for part in share.split(" / "))
        shares.append(F.when(under > 0, over / under).otherwise(0.0).alias(name))
    return F.struct(*shares)


@dataclass(frozen=True)
class Condition:
    """A threshold on one feature."""

    feature: str
    above: bool
    cut: float

    def holds(self, values: str) -> Column:
        value = F.col(f"{values}.{self.feature}")
        return value > self.cut if self.above else value <= self.cut

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def matches_rule(rule: Rule, values: str) -> Column:
    found = F.lit(True)
    for condition in rule:
        found = found & condition.holds(values)
    return found


def verdict(rules: list[Rule], values: str = "features") -> Column:
    """The decision list as an expression: false for the first rule that holds, else true."""
    if not rules:
        return F.lit(True)
    first, *rest = rules
    chain = F.when(matches_rule(first, values), False)
    for rule in rest:
        chain = chain.when(matches_rule(rule, values), False)
    return chain.otherwise(True)


def _bin(feature: str, cuts: list[float]) -> Column:
    """How many cuts lie below a feature's value."""
    value = F.col(f"features.{feature}")
    return sum((F.when(value > cut, 1).otherwise(0) for cut in cuts), F.lit(0))


def _grow(rows: DataFrame, cuts: dict[str, list[float]]) -> Rule:
    """Add the condition that leaves the purest bad rows, as long as that helps."""
    rule: Rule = ()
    best = 0.0
    while len(rule) < MAX_CONDITIONS:
        tested = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), _bin(f, cuts[f]).alias("bin")) for f in cuts]))
        counts = rows.where(matches_rule(rule, "features")).select("bad", tested.alias("t")).groupBy("t.feature", "t.bin")
        found = counts.agg(F.sum(F.col("bad").cast("long")).alias("bad"), F.count("*").alias("n")).collect()
        scored = []
        for name in cuts:
            size = len(cuts[name]) + 1
            bad, n = [0] * size, [0] * size
            for row in found:
                if row["feature"] == name:
                    bad[row["bin"]], n[row["bin"]] = row["bad"], row["n"]
            below_bad, below_n = list(accumulate(bad)), list(accumulate(n))
            for i, cut in enumerate(cuts[name]):
                for above, b, m in ((False, below_bad[i], below_n[i]), (True, below_bad[-1] - below_bad[i], below_n[-1] - below_n[i])):
                    # m-estimate: a few pure rows do not beat many nearly pure ones.
                    scored.append(((b + 0.2) / (m + 2) if b >= MIN_COVERED else 0.0, b, name, above, cut))
        score, _, name, above, cut = max(scored, default=(0.0, 0, "", False, 0.0))
        if score <= best + 0.001:
            break
        best, rule = score, (*rule, Condition(name, above, cut))
    return rule


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, float]:
    """The shortest start of a rule that does best on held-out rows, and its precision there."""
    sums = []
    for k in range(1, len(rule) + 1):
        hit = matches_rule(rule[:k], "features")
        sums += [F.sum((hit & F.col("bad")).cast("long")), F.sum(hit.cast("long"))]
    row = [n or 0 for n in rows.agg(*sums).first()]
    precisions = [(row[2 * k] / row[2 * k + 1] if row[2 * k + 1] else 0.0) for k in range(len(rule))]
    k = max(range(len(rule)), key=lambda k: (round(precisions[k], 3), -k))
    return rule[: k + 1], precisions[k]


def learn_rules(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality") -> list[Rule]:
    """Rules that reject what the labels call bad (0); 1 is good, null labels are ignored.

    Learns from FIT_ROWS labelled documents at most. Without bad examples there are no rules.
    """
    checkpoint_root(docs.sparkSession)
    order = F.xxhash64(key)
    chosen = labels.where(F.col(label).isNotNull()).select(key, (F.col(label) == 0).alias("bad")).orderBy(order, "bad").limit(FIT_ROWS)
    known = docs.select(key, text).join(F.broadcast(chosen), key)  # FIT_ROWS small rows
    measured = text_statistics(known, text).select("bad", (F.pmod(order, F.lit(3)) == 0).alias("held_out"), features().alias("features"))
    rows = measured.checkpoint()
    steps = [i / CUTS for i in range(1, CUTS)] + [0.99]
    found = rows.agg(*[F.percentile_approx(f"features.{f}", steps, 10_000).alias(f) for f in FEATURES]).first()
    cuts = {f: sorted(set(found[f] or [])) for f in FEATURES}
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and any(cuts.values()):
        left = rows.where(verdict(rules))
        rule = _grow(left.where(~F.col("held_out")), cuts)
        if not rule:
            break
        rule, precision = _prune(left.where("held_out"), rule)
        if precision < MIN_PRECISION:
            break
        rules.append(rule)
    return rules


def judged(docs: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """Add ``statistics``, ``base_failed`` and ``kept`` to each row.

    The base check fails texts of under ten words and those with over a fifth of their
    words in repeated windows. The other texts are kept unless a learned rule holds.
    """
    measured = text_statistics(docs, text).withColumn("features", features())
    words, repeated = F.col("statistics.n_words"), F.col("statistics.n_repeat_words")
    failed = (words < 10) | (100 * repeated > 20 * words)
    return measured.withColumns({"base_failed": failed, "kept": ~failed & verdict(rules)}).drop("features")
