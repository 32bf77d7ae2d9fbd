"""Hourly bars rolled up to New York trading days, and breadth by sector."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.functions.market_time import local_date
from candlewick.functions.numeric import from_units, half_away
from candlewick.operators.alerts import fired_alerts


def trading_days(bars: DataFrame, *extra: Column) -> DataFrame:
    """One row per ticker and day with a staged bar, and the close of its day before.

    ``extra`` aggregates are added to each day. The window over a ticker's days is
    small: a year has about 250 of them.
    """
    days = bars.groupBy("ticker_id", local_date(F.col("fetched_at")).alias("trade_date")).agg(
        F.min_by("open", "fetched_at").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "fetched_at").alias("close"),
        F.max_by("adj_close", "fetched_at").alias("adj_close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bars"),
        *extra,
    )
    return days.selectExpr("*", "lag(adj_close) OVER (PARTITION BY ticker_id ORDER BY trade_date) AS previous_close")


def daily_bars(staged: DataFrame) -> DataFrame:
    """Daily bars with the return since the ticker's previous day, 3 places."""
    units = trading_days(staged).selectExpr(
        "*",
        "CAST((adj_close - previous_close) * 10000 AS BIGINT) * 1000 AS _change",
        "CAST(previous_close * 10000 AS BIGINT) AS _base",
    )
    return units.selectExpr(
        "ticker_id", "trade_date", "open", "high", "low", "close", "adj_close", "volume", "bars",
        f"CAST({from_units(half_away('_change', '_base'), 20, 3)} AS DECIMAL(20,6)) AS day_return",
    )


def sector_days(metrics: DataFrame, dim: DataFrame) -> DataFrame:
    """Per sector and day: tickers, how many rose and fell, volume and alerts.

    Tickers without a sector form one group, whose sector is null.
    """
    counted = metrics.selectExpr("*", f"size({fired_alerts()}) AS _alerts")
    days = trading_days(counted, F.sum("_alerts").alias("alerts"))
    return (
        days.join(dim.select("ticker_id", "sector"), "ticker_id", "left")
        .groupBy("sector", "trade_date")
        .agg(
            F.count(F.lit(1)).alias("tickers"),
            F.count_if(F.col("adj_close") > F.col("previous_close")).alias("advancers"),
            F.count_if(F.col("adj_close") < F.col("previous_close")).alias("decliners"),
            F.sum("volume").alias("volume"),
            F.sum("alerts").alias("alerts"),
        )
    )
