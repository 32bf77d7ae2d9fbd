"""Exact deduplication as a stateful stream.

Documents are landed once in the shared folder together with a digest of their
normalised text, then read as a stream. The stream keeps one state entry per
digest, without expiry and on disk (RocksDB): how many rows carry the digest and
the largest identifier with its content locator, the landed file and row that
hold the text. Copies are combined before they are sent to the state, so a text
with very many copies costs each task one row. A stream that stops goes on from
its checkpoint.

A digest that was hit more than once proves nothing by itself. The full bytes of
those rows are compared, and texts that only share a digest are told apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.session import run_dir

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_SPREAD = 16


def lower_ascii(text: Column) -> Column:
    """The text with A-Z, and no other letter, in lower case; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256_hex(text: Column) -> Column:
    return F.sha2(text, 256)


def stream_digests(spark: SparkSession, landed: str, state: str, batch_bytes: int = 64 << 30) -> DataFrame:
    """Run the stream over the landed files that it has not read yet.

    Returns the state: one row per digest with ``copies`` and ``last``, the
    largest identifier with the locator of its text. Each micro-batch writes the
    entries it changed to a folder of its own, which a repeated batch replaces.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.stateStore.providerClass", _ROCKSDB)
    # Space reserved ahead for each of many small stores is larger than the stores.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    # One executor holds many stores; together they stay within this memory.
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB", "256")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB", "2")
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    schema = spark.read.parquet(landed).schema
    source = session.readStream.schema(schema).option("maxBytesPerTrigger", str(batch_bytes)).parquet(landed)
    place = F.struct("id_", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    entries = source.select("digest_", place.alias("place")).groupBy("digest_")
    changed = entries.agg(F.count("*").alias("copies"), F.max("place").alias("last"))

    def keep(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/entries/batch={number}")

    query = (
        changed.writeStream.outputMode("update")
        .foreachBatch(keep)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    entries = spark.read.schema(changed.schema).parquet(f"{state}/entries")
    return entries.groupBy("digest_").agg(F.max(F.struct("copies", "last")).alias("entry")).select("digest_", "entry.*")


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """Group documents whose normalised texts are the same bytes.

    Returns the columns of ``docs`` for every row, and ``digest``, ``keep_id``
    (the largest id in the group), ``group_size`` and ``kept``, which is true for
    exactly one row of a group, also where rows or ids repeat. These four replace
    columns of the same names. Null texts count as empty ones.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "exact-dedup")
    text = normalise(F.col(text_column))
    landing = docs.select("*", F.col(id_column).alias("id_"), digest(text).alias("digest_"))
    landing.write.parquet(f"{folder}/landed")
    entries = stream_digests(spark, f"{folder}/landed", f"{folder}/state").checkpoint()

    landed = spark.read.parquet(f"{folder}/landed").select(
        "*", F.struct("id_", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")).alias("place_")
    )
    spread = F.pmod(F.xxhash64("place_"), F.lit(_SPREAD)).cast("int")
    hits = entries.where("copies > 1").select("digest_", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))).alias("spread_"))
    texts = (
        landed.select("digest_", "place_", text.alias("text_"), spread.alias("spread_"))
        .join(hits, ["digest_", "spread_"], "left_semi")
        .groupBy("digest_", "text_")
        .agg(F.count("*").alias("copies"), F.max("place_").alias("last"))
    )
    clashing = texts.groupBy("digest_").agg(F.count("*").alias("texts")).where("texts > 1").select("digest_").checkpoint()

    given = [F.col(c) for c in docs.columns if c not in ("digest", "keep_id", "group_size", "kept")]
    found = [
        F.col("digest_").alias("digest"),
        F.col("last.id_").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("place_") == F.col("last")).alias("kept"),
    ]
    if clashing.isEmpty():
        return landed.join(entries, "digest_").select(*given, *found)
    sound = landed.join(clashing, "digest_", "left_anti").join(entries, "digest_").select(*given, *found)
    told_apart = texts.join(clashing, "digest_", "left_semi")
    clashed = landed.withColumn("text_", text).join(told_apart, ["digest_", "text_"]).select(*given, *found)
    return sound.union(clashed)
