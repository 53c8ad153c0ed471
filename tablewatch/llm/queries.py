"""The operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm import alignment, bpe, credentials, licenses, mixing, near_duplicates, packing, personal_data, quality_rules, search, text_scores, token_counts, vector_codes
from tablewatch.scratch import checkpoint_root
from tablewatch.sources.tables import read_table

#: Tokens that one training sequence holds.
TOKEN_LIMIT = 1024


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of each document, whether it exceeds a sequence, and how much of it fits one."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    counted = token_counts.prefix_counts(docs, tokenizer_file("byte_bpe_50k.json"))
    over = F.col("n_tokens") > TOKEN_LIMIT
    # Only texts over the limit need their counts looked up.
    fitting = token_counts.longest_within(F.when(over, F.col("prefix_counts")), TOKEN_LIMIT)
    return counted.select("doc_id", "n_bytes", "n_tokens", over.alias("over_limit"), fitting.alias("fitting_chars"))


def document_encoding(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    file = tokenizer_file("word_bpe_49k.json")
    decoded = bpe.decode(bpe.encode(docs, file), file)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of each document and whether the learned quality rules keep it."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    rules = quality_rules.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    counts = [f"statistics.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return quality_rules.judged(docs, rules).select("doc_id", *counts, "base_failed", "kept")


def document_credentials(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts, and the places of certain and of linked parts."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    spans = F.col("parts")
    certain = F.filter(spans, lambda s: s["kind"].isin(*credentials.CERTAIN))
    return credentials.find_credentials(docs).select(
        "doc_id",
        *[count_of(spans, kind) for kind in credentials.CERTAIN],
        F.sha2(listed(certain), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in each document: counts, and the places of known formats and labelled identifiers."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    spans, known = F.col("found"), personal_data.KINDS[:-1]
    return personal_data.find_personal_data(docs).select(
        "doc_id",
        *[count_of(spans, kind) for kind in known],
        F.sha2(listed(F.filter(spans, lambda s: s["kind"].isin(*known))), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    )


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of each document and whether it is the one that stays."""
    return near_duplicates.near_duplicates(read_table(spark, sf_dir, "documents").select("doc_id", "text"))


def document_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document should be used so that languages get flatter shares of all tokens."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    labelled = docs.select("doc_id", "lang").join(read_table(spark, sf_dir, "labels").select("doc_id"), "doc_id", "left_semi")
    memberships = mixing.domain_memberships(docs, labelled, domain="lang")
    rates = mixing.fit_rates(memberships, mixing.flattened(memberships), lowest=1.0)
    return rates.select("doc_id", "n_tokens", "domains", "rate")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as matrices of 2,048-token training sequences."""
    return packing.pack(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices and whole licenses in all documents, with coverage and place.

    Whole licenses are those in the folder that LICENSE_DIR names, or in that of a Debian system. A folder
    without texts is an error, as no document would seem to hold a whole license.
    """
    folder = os.environ.get("LICENSE_DIR", "/usr/share/common-licenses")
    texts = licenses.license_texts(folder) if os.path.isdir(folder) else ()
    if not texts:
        raise FileNotFoundError(f"no license texts in {folder}: name a folder that holds some in LICENSE_DIR")
    return licenses.find_licenses(read_table(spark, sf_dir, "documents"), texts=texts)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten best BM25 matches among all documents for every fiftieth one, whole texts on both sides."""
    checkpoint_root(spark)
    docs = read_table(spark, sf_dir, "documents")
    return search.search(docs, docs.where(F.col("doc_id") % 50 == 0))


def embedding_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Code and error of each embedding, with the error of all embeddings that share its label."""
    checkpoint_root(spark)
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label")
    books = vector_codes.fit_codebooks(vectors, "vec_id", "embedding")
    codes = vector_codes.encode_vectors(vectors, books, "embedding").checkpoint()
    listed_books = ",".join(str(x) for book in books for entry in book.tolist() for x in entry)
    by_label = codes.groupBy(F.col("label").alias("shared")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("shared"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(listed_books), 256).alias("codebooks_sha256")
    )


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of sentence pieces lie on each other in each document."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    aligned = alignment.align(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is by word counts and by a self-attention model; a fifth of them is not trained on."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = text_scores.score_texts(docs, held_out, tokenizer_file("byte_bpe_50k.tiktoken"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
