"""The corpus operators applied to the standard tables of one folder.

Every function takes a Spark session and the folder that holds the tables and
returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm import bpe, exact_dedup, language, line_dedup, mixing, phrases, quality, ranking, search, sharding, simhash, toxicity
from candlewick.llm.samples import id_fold


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document.

    A quarter of the documents (``held_out``) never lends its labels to the
    model, so that its scores can be judged. ``predicted`` is 1 from a score of
    0.7 upward.
    """
    docs = _table(spark, folder, "documents")
    held_out = id_fold("doc_id", 4) == 2
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies that each document belongs to, by SimHash of three-word shingles."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one kept of all that have its text, A-Z and a-z being equal."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return exact_dedup.exact_duplicates(docs).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 16 shards of the same size and mixture of sources."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = _table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.stratified_shards(rows, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """One training epoch in which small sources weigh more than their volume, in random order."""
    docs = _table(spark, folder, "documents")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs, 0.7))


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """The rank file for many languages in ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both."""
    vocabulary = multilingual_vocabulary(tokenizer_dir)
    decoded = bpe.decode(bpe.encode(_table(spark, folder, "documents"), vocabulary, ["doc_id"]), vocabulary)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of them (``held_out``) never teaches the models."""
    docs = _table(spark, folder, "documents")
    held_out = id_fold("doc_id", 5) == 0
    models = language.fit_languages(docs.where(~held_out))
    return language.identify(docs, models).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "fits")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth of them.

    Components are scored as whole 256ths. Vectors that are null or hold a null
    or non-finite component take no part.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = _table(spark, folder, "embeddings").where(usable).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = search.top_k(vectors.where("id % 50 = 0"), vectors, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


#: Label columns in the order in which the chain predicts them.
HARM_CATEGORIES = ["junk", "toxic"]


def harm_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled documents' categories: worthless text, and abuse."""
    return _table(spark, folder, "labels").select("doc_id", (F.col("quality") == 0).alias("junk"), (F.col("toxic") == 1).alias("toxic"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is toxic, with the probability of every category in the chain.

    A document is toxic if that is more likely than not. Without labels for any
    document every probability is one half, and none is found toxic.
    """
    docs = _table(spark, folder, "documents")
    chain = toxicity.fit_toxicity(docs, harm_labels(spark, folder), HARM_CATEGORIES)
    scored = toxicity.score_toxicity(docs, chain, ["doc_id"])
    return scored.select("doc_id", (F.col("toxic_score") > 0.5).alias("toxic"), "toxic_score", "junk_score")


def language_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words that stick together most in each language."""
    return phrases.collocations(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each benchmark item by the terms that they share."""
    return ranking.rank_documents(_table(spark, folder, "benchmark"), _table(spark, folder, "documents"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to documents before it, and a digest of what stays."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
