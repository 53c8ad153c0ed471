"""Personal data in texts: known formats, and identifiers found by how texts introduce them.

E-mail and IP addresses, payment cards and phone numbers have formats that can be
checked. They are the seeds. What stands around an identifier is a lexical pattern: a
label in front of it ("Mobile: ", "card ="), or the one to three words before or after it
("call me on"). Words count only if an identifier stands there often enough among all
their occurrences. Patterns and values form a graph, and both are scored in turn: a
pattern by the share of its values that are known or trusted, a value by its patterns.
What stands in a pattern with a high score is personal data too, even if its format says
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewatch.llm.spans import blocks, bound, matches, walked
from tablewatch.scratch import checkpoint_root

KINDS = ("email", "ip", "card", "phone", "labelled")

# Possessive, and tried once for each run of signs (or where the last match ended), so that long runs take linear time.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9]){12,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
LABEL = r"""(?<![A-Za-z])[A-Za-z][A-Za-z_]{1,30}+["']?\x20?[:=#]\x20?["']?"""
IDENTIFIER = r"(?<![A-Za-z0-9@._%+(-])(?:\+?[0-9(][0-9\x20().-]{4,30}[0-9](?![0-9A-Za-z@])|[A-Za-z]{0,4}[0-9][0-9A-Za-z.@+-]{3,}[0-9A-Za-z]|[A-Za-z0-9._%+-]++@[A-Za-z0-9.-]+)"
LETTERS = r"\p{L}+"

#: Words before or after an identifier that can be a pattern, and the code points in which they are looked for.
CONTEXT_WORDS = 3
CONTEXT = 64

#: Phrases of eight bytes that every task may hold; more of them are met by a shuffled join.
SMALL_TABLE = 1_000_000

ROUNDS = 3
MIN_SEEDS = 3
MIN_SCORE = 0.6
MIN_SHARE = 0.1  # of all places of the words of a pattern, those with an identifier


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def passes_luhn(digits: Column) -> Column:
    """The check digit rule of payment cards."""
    def value(c: Column, i: Column) -> Column:
        twice = c.cast("int") * 2
        return F.when(i % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(c.cast("int"))

    places = F.transform(F.split(F.reverse(digits), "(?!$)(?<=.)"), value)
    return F.aggregate(places, F.lit(0), lambda total, v: total + v) % 10 == 0


def known_data(text: Column) -> Column:
    """Data of a known format, as structs of rank of the kind, start, end, kind and value."""

    def digits(m: Column) -> Column:
        return F.regexp_replace(m["value"], "[^0-9]+", "")

    def ip(m: Column) -> Column:
        # Leading zeros do not count; four or more other digits are over 255.
        return F.forall(F.split(m["value"], r"\."), lambda p: F.coalesce(p.try_cast("decimal(38,0)") <= 255, F.regexp_replace(p, "^0+", "") == ""))

    def card(m: Column) -> Column:
        return bound(digits(m), lambda d: F.char_length(d).between(13, 19) & passes_luhn(d))

    def of(kind: str, found: Column) -> Column:
        rank = F.lit(KINDS.index(kind))
        return F.transform(found, lambda m: F.struct(rank.alias("rank"), m["start"].alias("start"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value")))

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.concat(
        of("email", F.when(F.contains(text, F.lit("@")), matches(text, EMAIL)).otherwise(none)),
        of("ip", F.filter(matches(text, IP), ip)),
        of("card", F.filter(matches(text, CARD), card)),
        of("phone", F.filter(matches(text, PHONE), lambda m: F.char_length(digits(m)).between(9, 15))),
    )


def phrase(words: list[Column]) -> Column:
    return F.xxhash64(*words)


def introduced_identifiers(text: Column) -> Column:
    """Identifiers as structs of start, end, value and patterns; a pattern has a side and the hash of its words."""

    def pattern(side: str, words: list[Column]) -> Column:
        return F.struct(F.lit(side).alias("side"), phrase(words).alias("phrase"))

    def around(before: Column, after: Column) -> Column:
        label = F.lower(F.regexp_extract(F.regexp_extract(before, LABEL + "$", 0), "[A-Za-z_]+", 0))
        labels = F.array(F.when(label != "", pattern("label", [label])))

        def runs(side: str, part: Column) -> Column:
            def of(words: Column) -> Column:
                sizes = range(1, CONTEXT_WORDS + 1)
                places = {n: range(-n, 0) if side == "before" else range(1, n + 1) for n in sizes}
                return F.array(*[F.when(F.size(words) >= n, pattern(side, [F.try_element_at(words, F.lit(i)) for i in places[n]])) for n in sizes])

            return bound(F.regexp_extract_all(F.lower(part), F.lit(LETTERS), F.lit(0)), of)

        return F.filter(F.concat(labels, runs("before", before), runs("after", after)), lambda p: p.isNotNull())

    gaps = F.split(text, IDENTIFIER, -1)
    before = F.transform(gaps, lambda g: F.right(g, F.lit(CONTEXT)))
    after = F.transform(F.slice(gaps, 2, 2**31 - 1), lambda g: F.left(g, F.lit(CONTEXT)))
    places = F.arrays_zip(matches(text, IDENTIFIER).alias("m"), before.alias("before"), after.alias("after"))
    found = F.filter(places, lambda p: p["m"].isNotNull())
    return F.transform(found, lambda p: F.struct(p["m"]["start"].alias("start"), p["m"]["end"].alias("end"), p["m"]["value"].alias("value"), around(p["before"], p["after"]).alias("patterns")))


def with_seeds(introduced: Column, known: Column) -> Column:
    """The identifiers with ``seed``: whether one overlaps data of a known format. Takes one walk each way."""
    kind = "struct<start:int,rank:int,end:int,seed:boolean,value:string,patterns:array<struct<side:string,phrase:bigint>>>"

    def mark(m: Column, rank: int, seed: Column, at: Column | None = None) -> Column:
        value, patterns = (m["value"], m["patterns"]) if rank or at is not None else (F.lit(None), F.lit(None))
        return F.struct(m["start"].alias("start"), (F.lit(rank) if at is None else m["rank"]).alias("rank"), m["end"].alias("end"), seed.alias("seed"), value.alias("value"), patterns.alias("patterns")).cast(kind)

    def forward(at: Column, m: Column) -> tuple[Column, Column]:
        """``at`` is the furthest end of known data so far."""
        return F.when(m["rank"] == 0, F.greatest(at, m["end"])).otherwise(at), mark(m, 0, at > m["start"], at)

    def back(at: Column, m: Column) -> tuple[Column, Column]:
        """``at`` is one more than the start of the next known data, or 0."""
        return F.when(m["rank"] == 0, m["start"] + 1).otherwise(at), mark(m, 0, m["seed"] | ((at > 0) & (at <= m["end"])), at)

    marks = F.concat(F.transform(known, lambda m: mark(m, 0, F.lit(True))), F.transform(introduced, lambda m: mark(m, 1, F.lit(False))))
    both = walked(F.reverse(walked(F.sort_array(marks), forward, kind)), back, kind)
    return F.filter(both, lambda m: m["rank"] == 1)


def telling_patterns(found: DataFrame, texts: DataFrame) -> DataFrame:
    """Patterns with enough seeds whose words seldom stand without an identifier. Labels always count.

    ``found`` has columns pattern, value and seed; ``texts`` has one column, all texts.
    """
    counted = found.groupBy("pattern").agg(F.count("*").alias("n"), F.count_distinct(F.when(F.col("seed"), F.col("value"))).alias("seeds"))
    counted = counted.where(F.col("seeds") >= MIN_SEEDS).select("pattern", "n").checkpoint()
    phrases = counted.where(F.col("pattern.side") != "label").select("pattern.phrase").distinct().checkpoint()
    if phrases.count() <= SMALL_TABLE:
        phrases = F.broadcast(phrases)
    words = texts.select(F.regexp_extract_all(F.lower(texts[0]), F.lit(LETTERS), F.lit(0)).alias("words"))
    later = [F.slice("words", i + 1, 2**31 - 1).alias(f"w{i}") for i in range(CONTEXT_WORDS)]
    runs = words.select(F.inline(F.arrays_zip(*later)))
    ends = [F.when(F.col(f"w{n - 1}").isNotNull(), phrase([F.col(f"w{i}") for i in range(n)])) for n in range(1, CONTEXT_WORDS + 1)]
    places = runs.select(F.explode(F.array(*ends)).alias("phrase")).join(phrases, "phrase").groupBy("phrase").agg(F.count("*").alias("places"))
    specific = counted.withColumn("phrase", F.col("pattern.phrase")).join(places, "phrase", "left")
    return specific.where((F.col("pattern.side") == "label") | (F.col("n") >= MIN_SHARE * F.col("places"))).select("pattern")


def trusted_patterns(found: DataFrame) -> DataFrame:
    """Patterns whose values are personal data, by repeated scoring of patterns and values.

    ``found`` has columns pattern, value and seed. Each value counts once for a pattern.
    """
    pairs = found.groupBy("pattern", "value").agg(F.max("seed").alias("seed")).checkpoint()
    values = pairs.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("score"))
    for step in range(ROUNDS):
        scored = pairs.join(values, "value")
        patterns = scored.groupBy("pattern").agg(F.avg("score").alias("pattern_score"), F.sum(F.col("seed").cast("long")).alias("seeds"))
        patterns = patterns.where((F.col("seeds") >= MIN_SEEDS) & (F.col("pattern_score") >= MIN_SCORE)).checkpoint()
        if step + 1 < ROUNDS:
            by_pattern = pairs.join(patterns, "pattern", "left")
            best = F.max(F.greatest(F.col("seed").cast("double"), F.coalesce("pattern_score", F.lit(0.0))))
            values = by_pattern.groupBy("value").agg(best.alias("score"))
    return patterns.select("pattern")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: the key, ``text_hash`` and ``found``, sorted by kind and start.

    A null text has none. Rows that are equal in key and text are one document.
    Other columns are left out.
    """
    checkpoint_root(docs.sparkSession)
    whole = F.col(text)
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("hash"), known_data(whole).alias("known"), introduced_identifiers(whole).alias("introduced"))
    rows = rows.withColumn("introduced", F.when(F.size("introduced") > 0, with_seeds(F.col("introduced"), F.col("known"))))
    rows = rows.checkpoint()  # from here on without texts
    inside = rows.select("key", "hash", F.explode("introduced").alias("l"))
    inside = inside.select("key", "hash", "l", "l.seed", F.explode("l.patterns").alias("pattern"))
    pairs = inside.select("pattern", "l.value", "seed")
    trusted = trusted_patterns(pairs.join(telling_patterns(pairs, docs.select(text)), "pattern", "left_semi"))
    new = inside.where(~F.col("seed")).join(trusted, "pattern", "left_semi")
    entry = F.struct(F.lit(len(KINDS) - 1).alias("rank"), "l.start", "l.end", F.lit("labelled").alias("kind"), "l.value")
    every = rows.select("key", "hash", F.explode_outer("known").alias("entry")).unionByName(new.select("key", "hash", entry.alias("entry")))
    joined = every.groupBy("key", "hash").agg(F.sort_array(F.collect_set("entry")).alias("found"))
    return joined.select(F.col("key").alias(key), F.col("hash").alias("text_hash"), "found")


def redacted(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows with every piece of personal data in ``text`` replaced by its kind in brackets.

    Overlapping pieces become one. All rows and columns stay, null texts too.
    """
    found = find_personal_data(docs, key, text).where(F.size("found") > 0)
    found = found.select(F.col(key).alias("__key"), F.col("text_hash").alias("__hash"), F.sort_array(F.transform("found", lambda f: F.struct(f["start"], f["end"], f["kind"]))).alias("__spans"))
    names, docs = docs.columns, docs.withColumn("__text", F.col(text))
    joined = docs.join(found, F.col(key).eqNullSafe(F.col("__key")) & (F.xxhash64(text) == F.col("__hash")), "left")
    whole, spans = F.col("__text"), F.col("__spans")

    def step(at: Column, span: Column) -> tuple[Column, Column]:
        """Each span with where the last one ended, or nothing if it begins before that."""
        kept = F.struct(at.alias("after"), span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"))
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, kept)

    def cut(part: Column) -> Column:
        """The text up to the last span of a block; a substring's cost grows with its place, so the block's is cut out first."""
        first = part[0]["after"]
        own = F.substring(whole, first + 1, F.element_at(part, -1)["start"] - first)
        return bound(own, lambda o: F.array_join(F.transform(part, lambda s: F.concat(F.substring(o, s["after"] - first + 1, s["start"] - s["after"]), F.lit("["), s["kind"], F.lit("]"))), ""))

    apart = F.filter(walked(spans, step, "struct<after:int,start:int,end:int,kind:string>"), lambda s: s.isNotNull())
    end = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
    clean = F.concat(F.array_join(F.transform(blocks(apart), cut), ""), F.substring(whole, end + 1, F.char_length(whole)))
    clean = F.when(spans.isNull(), whole).otherwise(clean)
    return joined.select(*[clean.alias(c) if c == text else F.col(quoted(c)) for c in names])
