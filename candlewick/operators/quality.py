"""Data-quality checks.

A check returns the violating rows and passes when it returns none; the
``*_counts`` forms summarise a check as one row per assertion. Checks run
after the marts are written and never block the next load.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.alerts import fired_alerts
from candlewick.schemas import ALERT_TYPES


def mart_counts(metrics: DataFrame) -> DataFrame:
    """Violations of the eight mart checks, as (check_name, violations).

    The three marts are cut from the rows of ``metrics``, so one aggregate over
    them answers every check.
    """
    rsi = F.col("rsi_14")
    unaccepted = F.filter(
        F.expr(f"transform({fired_alerts()}, c -> c.alert_type)"), lambda t: t.isNotNull() & ~t.isin(ALERT_TYPES)
    )
    return _stack(metrics.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"price_{c}_not_null") for c in ("ticker_id", "fetched_at", "adj_close")],
        *[F.count_if(F.col(c).isNull()).alias(f"indicator_{c}_not_null") for c in ("ticker_id", "fetched_at", "rsi_14")],
        F.coalesce(F.sum(F.size(unaccepted)), F.lit(0)).alias("alert_type_accepted"),
        F.count_if(rsi.isNotNull() & ~rsi.between(0, 100)).alias("rsi_14_in_range"),
    ))


def mart_not_null(metrics: DataFrame) -> DataFrame:
    """The six not-null assertions on the price and indicator marts."""
    name = r"^([a-z]+)_(.+)_not_null$"
    return mart_counts(metrics).where(F.col("check_name").rlike(name)).select(
        F.regexp_extract("check_name", name, 1).alias("mart"),
        F.regexp_extract("check_name", name, 2).alias("column_name"),
        "violations",
    )


def unaccepted_alert_types(df: DataFrame, id_col: str = "send_id") -> DataFrame:
    """Rows whose non-null alert_type is not one of the seven names (exact match)."""
    return df.where(
        F.col("alert_type").isNotNull() & ~F.col("alert_type").isin(ALERT_TYPES)
    ).select(id_col, "alert_type")


def rsi_out_of_range(indicators: DataFrame, low: int = 0, high: int = 100) -> DataFrame:
    """Indicator rows whose non-null RSI lies outside [low, high]."""
    rsi = F.col("rsi_14")
    return indicators.where(rsi.isNotNull() & ~rsi.between(low, high)).select(
        "ticker_id", "fetched_at", "rsi_14"
    )


def repeated_keys(stored: DataFrame, dim: DataFrame) -> DataFrame:
    """Bar keys held by several stored rows and symbols held by several tickers."""
    bars = (
        stored.groupBy("ticker_id", "fetched_at")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.lit("bar_key").alias("check_name"), "ticker_id", "fetched_at",
            F.lit(None).cast("string").alias("symbol"), "copies",
        )
    )
    symbols = (
        dim.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select(
            F.lit("symbol").alias("check_name"),
            F.lit(None).cast("long").alias("ticker_id"),
            F.lit(None).cast("timestamp").alias("fetched_at"),
            "symbol", "copies",
        )
    )
    return bars.unionByName(symbols)


def bars_without_price(indicators: DataFrame, prices: DataFrame) -> DataFrame:
    """Bar keys of the indicator mart that the price mart lacks; rows with a null in the key pass."""
    keys = indicators.select("ticker_id", "fetched_at").dropna()
    return keys.join(prices.select("ticker_id", "fetched_at"), ["ticker_id", "fetched_at"], "left_anti")


def unknown_ticker_refs(tables: dict[str, DataFrame], dim: DataFrame) -> DataFrame:
    """Per table, ticker ids absent from the dimension and how many rows use them.

    Rows are counted per id first (partial aggregation before the shuffle),
    then anti-joined with the dimension's ids.
    """
    known = dim.select("ticker_id").where(F.col("ticker_id").isNotNull()).distinct()
    parts = []
    for name, df in tables.items():
        counts = (
            df.where(F.col("ticker_id").isNotNull())
            .groupBy("ticker_id")
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        parts.append(
            counts.join(known, "ticker_id", "left_anti").select(
                F.lit(name).alias("table_name"), "ticker_id", "row_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def stale_tickers(
    dim: DataFrame, stored: DataFrame, as_of: datetime, max_age: timedelta
) -> DataFrame:
    """Active tickers whose newest written bar is older than ``as_of - max_age``."""
    cutoff = as_of - max_age
    last = stored.groupBy("ticker_id").agg(F.max("ingested_at").alias("last_ingested_at"))
    return (
        dim.where(F.col("is_active"))
        .select("ticker_id", "symbol")
        .join(last, "ticker_id", "left")
        .where(
            F.col("last_ingested_at").isNull()
            | (F.col("last_ingested_at") < F.lit(cutoff).cast("timestamp"))
        )
        .select("ticker_id", "symbol", "last_ingested_at")
    )


def arrival_lag(stored: DataFrame) -> DataFrame:
    """Seconds from bar start to write time, truncated toward zero."""
    # Integral division truncates toward zero, also for negative lags.
    seconds = F.expr(
        "(unix_micros(ingested_at) - unix_micros(fetched_at)) div 1000000"
    )
    return stored.select("ticker_id", "fetched_at", "ingested_at", seconds.alias("lag_seconds"))


def quality_report(stored: DataFrame, dim: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row per check with its violation count (eleven rows).

    Bars, metrics and dimension are each read once.
    """
    known = dim.where(F.col("ticker_id").isNotNull()).select("ticker_id").distinct().withColumn("known", F.lit(True))
    bar_counts = (
        stored.groupBy("ticker_id", "fetched_at")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("ticker_id")
        .agg(F.count_if(F.col("n") > 1).alias("repeated"), F.sum("n").alias("n"))
        .join(known, "ticker_id", "left")
        .agg(
            F.coalesce(F.sum("repeated"), F.lit(0)).alias("bar_key_unique"),
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).alias("bar_ticker_known"),
        )
    )
    symbol_counts = (
        dim.where(F.col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.count_if(F.col("n") > 1).alias("symbol_unique"))
    )
    return mart_counts(metrics).unionByName(_stack(bar_counts)).unionByName(_stack(symbol_counts))


def _stack(one_row: DataFrame) -> DataFrame:
    """Turn a one-row aggregate into (check_name, violations) rows."""
    return one_row.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("check_name"), F.col(c).cast("long").alias("violations"))
            for c in one_row.columns
        ]))
    )
