"""What alerts and trends amount to: crossovers, episodes, outcomes and notices.

All of these read the indicator metrics of earlier bars of the same ticker, so they
take the chunked series of :func:`candlewick.operators.indicators.series_metrics`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.alerts import fired_alerts
from candlewick.operators.indicators import over_series
from candlewick.operators.sequence import OWN, POSITION, month_bucket, with_positions
from candlewick.schemas import ALERT_TYPES

_NOTICE = ["ticker_id", "fetched_at", "alert_type"]
_ALERT_NAMES = f"transform({fired_alerts()}, a -> a.alert_type)"


def trend_crossovers(series: DataFrame, dim: DataFrame) -> DataFrame:
    """Bars where the short average passes the long one since the bar before.

    ``series`` must hold one earlier bar. Meeting exactly is no crossing.
    """
    trend = series.selectExpr("*", "sma_20 - sma_50 AS _trend")
    stepped = trend.selectExpr("*", f"lag(_trend) {over_series()} AS _before").where(F.col(OWN))
    return (
        stepped.where("(_before < 0 AND _trend > 0) OR (_before > 0 AND _trend < 0)")
        .join(dim.select("ticker_id", "symbol"), "ticker_id", "left")
        .selectExpr("ticker_id", "symbol", "fetched_at", "if(_trend > 0, 'up', 'down') AS direction",
                    "adj_close", "sma_20", "sma_50")
    )


def positioned_alerts(series: DataFrame) -> DataFrame:
    """All alerts with the position of their bar in its ticker's staged bars."""
    return series.where(F.col(OWN)).selectExpr("ticker_id", "fetched_at", POSITION, f"inline({fired_alerts()})")


def alert_episodes(positioned: DataFrame, staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Runs of consecutive staged bars that raise the same alert.

    Within a run, the bar's position and the alert's own rank grow together, so
    their difference names the run. Ranks come from monthly counts, so a
    ticker with very many alerts is never sorted in one task. ``positioned`` is
    read more than once: pass it materialised.
    """
    ranked = with_positions(
        positioned, ["ticker_id", "alert_type"], [POSITION], month_bucket("fetched_at"), position="_rank"
    )
    runs = ranked.groupBy("ticker_id", "alert_type", (F.col(POSITION) - F.col("_rank")).alias("_run")).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count(F.lit(1)).alias("bars"),
        F.max_by("metric_value", F.abs(F.col("metric_value") - F.col("threshold"))).alias("peak_metric"),
    )
    newest = staged.groupBy("ticker_id").agg(F.max("fetched_at").alias("_newest"))
    return (
        runs.join(newest, "ticker_id")
        .join(dim.select("ticker_id", "symbol"), "ticker_id", "left")
        .select("ticker_id", "symbol", "alert_type", "started_at", "ended_at", "bars", "peak_metric",
                (F.col("ended_at") == F.col("_newest")).alias("ongoing"))
    )


def alert_outcomes(series: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Returns over the next ``horizons`` staged bars after alerts, and after any bar.

    Each bar looks back at the bar ``horizon`` places earlier, whose return it
    completes; ``series`` must hold as many earlier bars as the longest horizon.
    One aggregation gives both the alerts' figures and the base figures.
    """
    bars = series.selectExpr("*", f"struct(adj_close AS price, {_ALERT_NAMES} AS names) AS _bar")
    steps = ", ".join(f"struct({int(h)} AS horizon, lag(_bar, {int(h)}) {over_series()} AS start)" for h in horizons)
    outcomes = (
        bars.selectExpr("adj_close", OWN, f"array({steps}) AS _steps")
        .where(F.col(OWN))
        .selectExpr("adj_close", "inline(_steps)")
        .where("start IS NOT NULL")
        .selectExpr(
            "horizon",
            "CAST(adj_close - start.price AS DOUBLE) / CAST(start.price AS DOUBLE) AS _return",
            # The empty name stands for the bar itself, alerted or not.
            "explode(concat(start.names, array(''))) AS alert_type",
        )
    )
    figures = outcomes.groupBy("horizon", "alert_type").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.avg("_return").alias("mean_return"),
        F.avg(F.when(F.col("_return") > 0, 1.0).otherwise(0.0)).alias("up_share"),
    )
    same_horizon = Window.partitionBy("horizon")  # at most one row per alert type

    def base(column: str):
        return F.max(F.when(F.col("alert_type") == "", F.col(column))).over(same_horizon)

    return figures.select(
        "alert_type", "horizon", "alerts", "mean_return", "up_share",
        base("mean_return").alias("base_return"), base("up_share").alias("base_up_share"),
    ).where("alert_type <> ''")


def notice_audit(sends: DataFrame, metrics: DataFrame) -> DataFrame:
    """Every notice sent, with what is wrong with it.

    ``unknown_type``, ``unknown_bar`` (no staged bar at that time), ``no_alert``
    (the bar does not raise it), ``repeat`` (an earlier notice said the same), or
    ``first``.
    """
    notices = sends.groupBy(*_NOTICE).agg(F.min(F.struct("sent_at", "send_id")).alias("_first"))
    noticed_bars = notices.select("ticker_id", "fetched_at").distinct()
    raised = (
        metrics.selectExpr("ticker_id", "fetched_at", f"{_ALERT_NAMES} AS names")
        .join(noticed_bars, ["ticker_id", "fetched_at"], "left_semi")
        .groupBy("ticker_id", "fetched_at")
        .agg(F.flatten(F.collect_list("names")).alias("_raised"))
    )
    known = notices.join(raised, ["ticker_id", "fetched_at"], "left").select(
        *[F.col(c).alias(f"_{c}") for c in _NOTICE], F.col("_first.send_id").alias("_first_id"), "_raised"
    )
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _NOTICE]
    verdict = (
        F.when(~F.col("alert_type").isin(ALERT_TYPES), "unknown_type")
        .when(F.col("_raised").isNull(), "unknown_bar")
        .when(~F.expr("array_contains(_raised, alert_type)"), "no_alert")
        .when(F.col("send_id") != F.col("_first_id"), "repeat")
        .otherwise("first")
    )
    return sends.join(known, same, "left").select(
        "send_id", "ticker_id", "fetched_at", "alert_type", "sent_at", verdict.alias("verdict")
    )
