"""Secrets in texts, alone and as credentials made of several parts.

Some secrets give themselves away: an assignment to a password or token, an access
key, a long run of hexadecimal digits. Other strings are only suspicious, such as an
account name, an endpoint or a long mixed token. A suspicious part is reported
only if the complementary parts stand near it, within the same scope: a name and a
secret, or, within a narrower scope, an endpoint and a secret. The search for them is an interval join of the parts with themselves,
written as a range frame, so a text with very many parts never forms pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewatch.llm.spans import matches

#: Code points between the starts of parts that belong to one credential.
SCOPE = 200

#: The same for an endpoint and its secret, as texts are full of addresses.
ENDPOINT_SCOPE = 80

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCOUNT = r"""(?i:client_?id|key_?id|account|user_?name|login|user)["']?\x20?[:=]\x20?["']?[A-Za-z0-9@._-]{3,}"""
ENDPOINT = r"""(?:https?|postgresql|mysql|mongodb|redis|amqp)://[A-Za-z0-9][^\x20\x09-\x0D"'<>]*"""
MIXED = r"(?<![A-Za-z0-9+/_=.?&#-])[A-Za-z0-9+/_=-]{20,}+"

#: Every kind in the order in which parts at one place are listed, with its role.
KINDS = {"assign": "secret", "access": "name", "hex": "secret", "account": "name", "endpoint": "place", "mixed": "secret"}
CERTAIN = ("assign", "access", "hex")


def parts(text: Column) -> Column:
    """Certain and suspicious parts of a text as structs of start, rank of the kind, end and kind."""

    def of(kind: str, pattern: str, test=None) -> Column:
        found = matches(text, pattern)
        found = F.filter(found, test) if test else found
        rank = F.lit(list(KINDS).index(kind))
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), rank.alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind")))

    def mixed(m: Column) -> Column:
        return m["value"].rlike("[0-9]") & m["value"].rlike("[a-z]") & m["value"].rlike("[A-Z]")

    return F.concat(
        of("assign", ASSIGNED + "[A-Za-z0-9+/_.=-]+", lambda m: F.char_length(F.regexp_replace(m["value"], "^" + ASSIGNED, "")) >= 6),
        of("access", "AKIA[A-Z0-9]{16,}+"),
        of("hex", "[0-9a-f]{24,}+"),
        of("account", ACCOUNT),
        of("endpoint", ENDPOINT),
        of("mixed", MIXED, mixed),
    )


def find_credentials(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document: the key and ``parts``, sorted by start and kind.

    A null text has no parts. Rows that are equal in key and text are one document.
    Other columns are left out.
    """
    found = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text"), F.explode_outer(F.array_distinct(parts(F.col(text)))).alias("part"))
    ordered = Window.partitionBy("key", "text").orderBy(F.col("part.start").cast("long"))

    def has(role: str) -> Column:
        return F.col("part.kind").isin([k for k, r in KINDS.items() if r == role])

    def stands_near(role: str, scope: int = SCOPE) -> Column:
        return F.max(has(role)).over(ordered.rangeBetween(-scope, scope))

    reached = (has("place") & stands_near("secret", ENDPOINT_SCOPE)) | (has("secret") & stands_near("place", ENDPOINT_SCOPE))
    linked = (stands_near("name") & stands_near("secret")) | reached
    reported = F.when(F.col("part.kind").isin(*CERTAIN) | linked, F.col("part"))
    kept = found.withColumn("part", reported).groupBy("key", "text").agg(F.sort_array(F.collect_set("part")).alias("parts"))
    return kept.select(F.col("key").alias(key), "parts")
