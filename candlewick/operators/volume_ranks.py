"""How each bar's volume ranks among the same ticker's volumes at the same hour of day.

The volumes of a ticker and hour are kept as a KLL sketch per month: a summary of
bounded size that can be merged, so that a new month needs no bars of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.market_time import local_time
from candlewick.sources.bar_store import month_label

#: Sketch size. Up to so many volumes are kept as they are; beyond it, ranks read from
#: the sketch are off by less than 0.3 percentage points in 99 of 100 cases.
SKETCH_SIZE = 2048
#: Volumes read from a sketch at equal steps of rank; bars are ranked between them.
STEPS = 250
GROUP = ["ticker_id", "hour"]


def hourly_volumes(staged: DataFrame) -> DataFrame:
    """Volumes with their UTC month and New York hour."""
    return staged.select(
        "ticker_id", "fetched_at", month_label(F.col("fetched_at")).alias("month"),
        F.hour(local_time(F.col("fetched_at"))).alias("hour"), "volume",
    )


def month_summaries(volumes: DataFrame, earlier: DataFrame | None = None, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Per ticker, hour and month of ``volumes``: a sketch of all volumes up to that month, and their number.

    ``earlier`` has the newest summary of each ticker and hour from months before.
    """
    own = volumes.groupBy(*GROUP, "month").agg(
        F.kll_sketch_agg_bigint("volume", F.lit(sketch_size)).alias("sketch"), F.count("*").alias("peers")
    )
    parts = own.withColumn("_new", F.lit(True))
    if earlier is not None:
        parts = parts.unionByName(earlier.select(*GROUP, "month", "sketch", "peers", F.lit(False).alias("_new")))
    upto = Window.partitionBy(*GROUP).orderBy("month")
    summed = parts.select(
        *GROUP, "month", "_new",
        F.kll_merge_agg_bigint("sketch", F.lit(sketch_size)).over(upto).alias("sketch"), F.sum("peers").over(upto).alias("peers"),
    )
    return summed.where("_new").drop("_new")


def volume_ranks(volumes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Share of a bar's peers, up to its month, whose volume is at most its own.

    Off by at most one step and the error of the sketch. ``summaries`` must be read from a
    table: a sketch made anew could rank equal volumes differently.
    """
    shares = F.array(*(F.lit(step / STEPS) for step in range(1, STEPS + 1)))
    scales = summaries.select(*GROUP, "month", "peers", F.kll_sketch_get_quantile_bigint("sketch", shares).alias("_scale"))
    reached = F.size(F.filter("_scale", lambda mark: mark <= F.col("volume")))
    return volumes.join(scales, [*GROUP, "month"]).select(
        "ticker_id", "fetched_at", "month", "hour", "volume", "peers", (reached / F.lit(float(STEPS))).alias("volume_rank")
    )
