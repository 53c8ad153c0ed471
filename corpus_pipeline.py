"""From raw documents to encoded ones: five stages, each written as Parquet and read by the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewatch.llm import bpe, mixing, near_duplicates, personal_data, quality_rules
from tablewatch.llm.queries import tokenizer_file
from tablewatch.scratch import scratch_path
from tablewatch.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the base check and the learned quality rules keep."""
    rules = quality_rules.learn_rules(docs, read_table(spark, sf_dir, "labels"))
    return quality_rules.judged(docs, rules).where("kept").select(*docs.columns)


def one_row_each(docs: DataFrame) -> DataFrame:
    """The smallest row of each doc_id, and all rows without one."""
    repeated = docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    row = F.struct(*[c for c in docs.columns if c != "doc_id"])
    smallest = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(row).alias("row")).select("doc_id", "row.*")
    return docs.join(repeated, "doc_id", "left_anti").unionByName(smallest).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, and all rows without a doc_id."""
    docs = one_row_each(docs)
    rejected = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced by its kind."""
    return personal_data.redacted(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, those of smaller languages repeated for a flatter mix of tokens."""
    memberships = mixing.domain_memberships(docs, docs.select("doc_id", "lang"))
    rates = mixing.fit_rates(memberships, mixing.flattened(memberships), lowest=1.0)
    return mixing.mixed(docs, rates)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    file = tokenizer_file("word_bpe_49k.json")
    return bpe.decode(bpe.encode(docs, file), file)


STAGES = [
    ("quality_rules", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", without_personal_data),
    ("mixing", mixed_languages),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
