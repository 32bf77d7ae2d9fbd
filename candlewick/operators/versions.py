"""Every version of a bar, and what was known at a given moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.alerts import alerts
from candlewick.operators.indicators import chunk_metrics
from candlewick.operators.reports import latest_rows
from candlewick.operators.sequence import CHUNK, POSITION
from candlewick.schemas import BAR_KEY, BAR_VALUES


def bar_versions(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """All distinct versions of every bar with the time each was valid.

    ``landed`` has the valid bars of resolved responses. A bar is known since its
    response landed or its stored row was written; of copies known since the same
    instant, landed ones count before stored ones and later ones before earlier
    ones. A copy that repeats the values before it is no new version.
    """
    def copies(rows: DataFrame, since: str, landed_: bool, response: str | None, place: str) -> DataFrame:
        order = F.struct(F.lit(landed_).alias("landed"), F.col(response or place).alias("source"), F.col(place).cast("long").alias("place"))
        number = F.col(response) if response else F.lit(None).cast("long")
        return rows.select(*BAR_KEY, F.col(since).alias("valid_from"), order.alias("_order"), F.struct(*BAR_VALUES).alias("_bar"), number.alias("response_id"))

    every = copies(landed, "response_landed_at", True, "response_id", "seq").unionByName(copies(stored, "ingested_at", False, None, "id"))
    # Copies of one instant are rare: all copies of a bar move once, and are then put in order where they are.
    known = every.repartition(*BAR_KEY).groupBy(*BAR_KEY, "valid_from").agg(F.max_by(F.struct("_bar", "response_id"), "_order").alias("_copy"))
    history = Window.partitionBy(*BAR_KEY).orderBy("valid_from")
    changed = (
        known.select(*BAR_KEY, "valid_from", "_copy.*")
        .withColumn("_before", F.lag("_bar").over(history))
        .where(F.col("_before").isNull() | ~F.col("_bar").eqNullSafe(F.col("_before")))
    )
    return changed.select(
        *BAR_KEY,
        F.row_number().over(history).cast("long").alias("version"),
        "valid_from",
        F.lead("valid_from").over(history).alias("valid_to"),
        "_bar.*",
        "response_id",
    )


def bars_as_known(versions: DataFrame, asked: DataFrame) -> DataFrame:
    """The versions valid at ``moment`` (null: the last ones) of each asked ticker's bars up to ``bar_at``.

    Returns the rows of ``asked``, each with every such bar. ``asked`` may also have
    a column ``months`` with the months (as dates) that are needed.
    """
    bars = versions.withColumn("_month", F.trunc("fetched_at", "month"))
    keys = ["ticker_id"]
    if "months" in asked.columns:
        asked, keys = asked.withColumn("_month", F.explode("months")).drop("months"), ["ticker_id", "_month"]
    joined = bars.join(asked, keys).where("fetched_at <= bar_at")
    return joined.where("CASE WHEN moment IS NULL THEN valid_to IS NULL ELSE valid_from <= moment AND (valid_to IS NULL OR valid_to > moment) END").drop("_month")


def alerts_as_known(versions: DataFrame, asked: DataFrame, lookback: int = 49) -> tuple[DataFrame, DataFrame]:
    """For each asked bar, its values as known at a moment and the alerts that it raised then.

    ``asked`` has a unique ``series_id``, ``ticker_id``, ``bar_at`` and ``moment``.
    Indicators look back at most ``lookback`` staged bars. The month of the bar and
    the one before nearly always hold them; only for the others is older history read.
    """
    month = F.trunc("bar_at", "month")
    near = F.array(month, F.add_months(month, -1))
    known = bars_as_known(versions, asked.withColumn("months", near)).select("series_id", "bar_at", "fetched_at", "close", "adj_close", "volume").checkpoint()

    def staged(rows: DataFrame) -> DataFrame:
        """Each asked bar's history as a series of its own."""
        usable = rows.where("adj_close > 0 AND volume IS NOT NULL")
        return usable.select(F.col("series_id").alias("ticker_id"), "bar_at", "fetched_at", "adj_close", "volume")

    recent = staged(known)
    held = recent.groupBy(F.col("ticker_id").alias("series_id")).agg(F.count("*").alias("_held"))
    short = asked.join(held, "series_id", "left").where(F.coalesce("_held", F.lit(0)) <= lookback).drop("_held")
    older = bars_as_known(versions, short).where(F.col("fetched_at") < F.add_months(month, -1))
    series = latest_rows(recent.unionByName(staged(older)), lookback + 1)
    # A series is short and already in one place: it is a chunk as it is.
    place = F.row_number().over(Window.partitionBy("ticker_id").orderBy("fetched_at")) - 1
    metrics = chunk_metrics(series.withColumn(POSITION, place).withColumn(CHUNK, F.lit(0)))
    raised = alerts(metrics.where("fetched_at = bar_at")).select(F.col("ticker_id").alias("series_id"), "alert_type")
    return known.where("fetched_at = bar_at").select("series_id", "close", "volume"), raised


def notices_as_known(notices: DataFrame, versions: DataFrame) -> DataFrame:
    """For every notice sent, its bar and whether its alert held, when it was sent and now.

    Repeated notices keep a row each. A notice without a bar time has null values
    and held at no time.
    """
    asked = notices.select("send_id", "ticker_id", F.col("fetched_at").alias("bar_at"), "alert_type", "sent_at").where("bar_at IS NOT NULL")
    moments = F.explode(F.array(F.struct(F.lit(0).alias("k"), F.col("sent_at").alias("moment")), F.struct(F.lit(1).alias("k"), F.lit(None).cast("timestamp").alias("moment"))))
    both = asked.select("send_id", "ticker_id", "bar_at", "alert_type", moments.alias("_at")).select(
        (F.col("send_id") * 2 + F.col("_at.k")).alias("series_id"), "ticker_id", "bar_at", "alert_type", "_at.moment"
    )
    bars, raised = alerts_as_known(versions, both.drop("alert_type"))
    held = both.join(raised, ["series_id", "alert_type"], "left_semi").select("series_id", F.lit(True).alias("held"))
    found = both.select("series_id").join(bars, "series_id", "left").join(held, "series_id", "left")
    out = notices.select("send_id", "ticker_id", "fetched_at", "alert_type", "sent_at")
    for k, when in enumerate(("then", "now")):
        side = found.where(F.pmod("series_id", F.lit(2)) == k).select(
            F.floor(F.col("series_id") / 2).alias("send_id"),
            F.col("close").alias(f"close_{when}"), F.col("volume").alias(f"volume_{when}"), F.col("held").alias(f"held_{when}"),
        )
        out = out.join(side, "send_id", "left")
    no = F.lit(False)
    return out.select(
        "send_id", "ticker_id", "fetched_at", "alert_type", "sent_at", "close_then", "volume_then", "close_now", "volume_now",
        F.coalesce("held_then", no).alias("held_then"), F.coalesce("held_now", no).alias("held_now"),
    )
