"""Volume that stays raised over several bars."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.sequence import month_bucket, running

_SCORE = "decimal(20,4)"


def volume_build_ups(metrics: DataFrame, slack: str = "0.5", limit: str = "5") -> DataFrame:
    """Runs of bars whose summed volume z-scores, less ``slack`` a bar, stay above 0 and pass ``limit``.

    The sum ``s`` never falls below 0: ``s = max(0, s before + z - slack)``. That is the
    plain running sum less its lowest value so far, or less 0 while that is higher, so
    that it needs no loop over a ticker's bars and no task that holds all of them.
    """
    key, order, month = ["ticker_id"], ["fetched_at"], month_bucket("fetched_at")
    step = (F.coalesce(F.col("volume_zscore"), F.lit(0)) - F.lit(Decimal(slack))).cast(_SCORE)
    bars = running(metrics.select("ticker_id", "fetched_at", step.alias("_step")), key, order, "_step", month, "_sum", "sum")
    bars = running(bars, key, order, "_sum", month, "_low", "min")
    bars = bars.withColumn("s", (F.col("_sum") - F.least("_low", F.lit(0).cast(_SCORE))).cast(_SCORE)).withColumn("_rest", (F.col("s") <= 0).cast("int"))
    bars = running(bars, key, order, "_rest", month, "_run", "sum")
    latest = metrics.groupBy("ticker_id").agg(F.max("fetched_at").alias("_latest"))
    runs = bars.where("s > 0").groupBy("ticker_id", "_run").agg(
        F.min("fetched_at").alias("started_at"),
        F.min(F.when(F.col("s") > Decimal(limit), F.col("fetched_at"))).alias("flagged_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count("*").alias("bars"),
        F.max("s").alias("peak"),
    )
    return runs.where("flagged_at IS NOT NULL").join(latest, "ticker_id").select(
        "ticker_id", "started_at", "flagged_at", "ended_at", "bars", "peak", (F.col("ended_at") == F.col("_latest")).alias("ongoing")
    )
