"""From raw documents to training tokens.

Each stage takes a Spark session, the documents that the stage before it kept and
the folder of the standard tables. :func:`run` writes the result of every stage to
the shared folder as Parquet and reads it again for the next one, so that a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import bpe, exact_dedup, jobs, mixing, simhash, toxicity
from candlewick.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier chain does not find toxic: all of them if no label teaches it."""
    chain = toxicity.fit_toxicity(docs, jobs.harm_labels(spark, sf_dir), jobs.HARM_CATEGORIES)
    scored = toxicity.score_toxicity(docs, chain, docs.columns)
    return scored.where("toxic_score <= 0.5").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.exact_duplicates(docs).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Documents are told apart by id and content, so missing and repeated ids lose
    none and spare none. A document without an id gives way to one that has it.
    """
    key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64(*docs.columns).alias("content"))
    keyed = docs.withColumn("row_key", key)
    groups = simhash.near_duplicates(keyed, shingle_words=3, max_distance=2, id_column="row_key")
    kept = keyed.join(groups.where("row_key = component_id").select("row_key"), "row_key", "left_semi")
    return kept.dropDuplicates(["row_key"]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One epoch with small sources lifted, in random order; documents may repeat."""
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, 0.7)).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives its text back."""
    vocabulary = jobs.multilingual_vocabulary()
    text = F.coalesce("text", F.lit("")).cast("binary")
    # A digest stands in for the text, which then crosses to Python once and never back.
    given = docs.select("doc_id", "source", "text", F.sha2(text, 256).alias("digest"))
    decoded = bpe.decode(bpe.encode(given, vocabulary, ["doc_id", "source", "digest"]), vocabulary)
    return decoded.select("doc_id", "source", "token_ids", (F.sha2("decoded", 256) == F.col("digest")).alias("intact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
