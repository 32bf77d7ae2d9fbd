"""Turn landed vendor rows into typed bars and explain the ones that fail.

Landed rows are keyed by (response_id, seq); rows equal in that key are
copies of one delivery. Rows are repartitioned by ``response_id`` once: the
copy removal, every per-response aggregate and the later joins on
``response_id`` then reuse that partitioning instead of shuffling again.
A response holds at most a few hundred rows, so this key never skews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.parsing import parse_bar_time, parse_price, parse_volume

PRICE_FIELDS = ["open", "high", "low", "close"]


def distinct_rows(vendor: DataFrame) -> DataFrame:
    """One row per (response_id, seq), partitioned by response_id."""
    return vendor.repartition("response_id").dropDuplicates(["response_id", "seq"])


def parse_rows(rows: DataFrame) -> DataFrame:
    """Add typed columns and ``reason`` (null for a valid bar).

    ``reason`` is 'bad_time' if the time does not parse, else 'bad_price' if
    any of open, high, low or close is not a finite decimal that fits.
    Volume never makes a row malformed.
    """
    typed = rows.select(
        "*",
        parse_bar_time(F.col("datetime")).alias("fetched_at"),
        *[parse_price(F.col(c)).alias(f"_{c}") for c in PRICE_FIELDS],
        parse_volume(F.col("volume")).alias("_volume"),
    )
    bad_price = F.lit(False)
    for c in PRICE_FIELDS:
        bad_price = bad_price | F.col(f"_{c}").isNull()
    with_reason = typed.withColumn(
        "reason",
        F.when(F.col("fetched_at").isNull(), F.lit("bad_time"))
        .when(bad_price, F.lit("bad_price")),
    )
    # A bar time repeated inside one response: the row with the highest seq
    # is the one a load writes. The window runs on rows already partitioned
    # by response_id, so it needs no shuffle of its own.
    same_bar = Window.partitionBy("response_id", "fetched_at")
    valid = F.col("reason").isNull()
    newest_seq = F.max(F.when(valid, F.col("seq"))).over(same_bar)
    return with_reason.withColumn("last_in_response", valid & (F.col("seq") == newest_seq))


def typed_bars(parsed: DataFrame, *more: str) -> DataFrame:
    """Valid parsed rows as typed bars, with the columns ``more``; ``adj_close`` is the close."""
    return parsed.where(F.col("reason").isNull()).select(
        "response_id", "seq", "symbol", "landed_at", "fetched_at",
        F.col("_open").alias("open"), F.col("_high").alias("high"),
        F.col("_low").alias("low"), F.col("_close").alias("close"),
        F.col("_close").alias("adj_close"), F.col("_volume").alias("volume"),
        "last_in_response", *more,
    )


def malformed_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine listing: rows that cannot become bars, with the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "response_id", "seq", "symbol", "datetime", "close", "reason"
    )


def malformed_counts(parsed: DataFrame) -> DataFrame:
    """Per landed symbol (case counts): rows and malformed rows."""
    return parsed.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.count_if(F.col("reason").isNotNull()).alias("malformed"),
    )


def normalized_times(parsed: DataFrame) -> DataFrame:
    return parsed.select("response_id", "seq", "datetime", "fetched_at")


def coerced_volumes(parsed: DataFrame) -> DataFrame:
    return parsed.select(
        "response_id", "seq", F.col("volume").alias("volume_text"), F.col("_volume").alias("volume")
    )


def duplicate_deliveries(vendor: DataFrame) -> DataFrame:
    """Responses whose rows arrived more than once, with the largest repeat count."""
    # Copies share the response's symbol, so it is a grouping key here,
    # which keeps both aggregations hash-based.
    per_row = vendor.groupBy("response_id", "symbol", "seq").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("landed_at").alias("landed_at"),
    )
    return (
        per_row.groupBy("response_id", "symbol")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("bars"),
            F.max("copies").alias("copies"),
        )
        .where(F.col("copies") > 1)
    )
