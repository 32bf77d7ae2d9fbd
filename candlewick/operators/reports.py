"""Dashboard queries: overview, price and RSI charts, anomalies and alert log.

Values that depend on history (returns, RSI) are computed over each chosen
ticker's full staged history first; the time range is applied afterwards.
Ticker choice is applied before any window, since tickers are independent.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.operators.indicators import DEFAULT_PERIODS, bar_metrics
from candlewick.operators.sessions import landed_responses


def symbol_frame(spark: SparkSession, symbols: Iterable[str] | DataFrame) -> DataFrame:
    """Chosen symbols as a one-column DataFrame (``symbol``), without repeats."""
    if isinstance(symbols, DataFrame):
        return symbols.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    rows = [(s,) for s in dict.fromkeys(symbols)]
    return spark.createDataFrame(rows, "symbol string")


def chosen_tickers(dim: DataFrame, symbols: DataFrame) -> DataFrame:
    """(ticker_id, symbol) of dimension rows whose symbol is chosen, exactly."""
    return dim.select("ticker_id", "symbol").join(symbols, "symbol", "left_semi")


def in_range(df: DataFrame, start: datetime, end: datetime, col: str = "fetched_at") -> DataFrame:
    ts = F.col(col)
    return df.where((ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp")))


def latest_rows(df: DataFrame, n: int, key: str = "ticker_id", order: str = "fetched_at") -> DataFrame:
    """The ``n`` rows with the latest ``order`` value of every key.

    The row-number filter becomes a group limit that Spark applies before
    the shuffle as well, so at most ``n`` rows per key and input partition
    are moved.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def price_history(
    staged: DataFrame, dim: DataFrame, symbols: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Staged bars with returns for chosen tickers in ``[start, end)``."""
    tickers = chosen_tickers(dim, symbols)
    metrics = bar_metrics(staged.join(tickers.select("ticker_id"), "ticker_id", "left_semi"))
    return in_range(metrics, start, end).join(tickers, "ticker_id").select(
        "symbol", "ticker_id", "fetched_at", "open", "high", "low", "close",
        "adj_close", "volume", "daily_return",
    )


def rsi_trend(
    staged: DataFrame, dim: DataFrame, symbols: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """RSI series of chosen tickers in ``[start, end)``."""
    tickers = chosen_tickers(dim, symbols)
    metrics = bar_metrics(staged.join(tickers.select("ticker_id"), "ticker_id", "left_semi"))
    return in_range(metrics, start, end).join(tickers, "ticker_id").select(
        "symbol", "ticker_id", "fetched_at", "rsi_14"
    )


def market_overview(staged: DataFrame, dim: DataFrame) -> DataFrame:
    """Latest price, return and key indicators of every active ticker.

    The newest bar's indicators read at most ``lookback + 1`` staged bars,
    so only that tail of each ticker is shuffled and windowed.
    """
    tail = latest_rows(staged, DEFAULT_PERIODS.lookback() + 1)
    metrics = bar_metrics(tail)
    latest = metrics.groupBy("ticker_id").agg(
        F.max_by(
            F.struct("fetched_at", "adj_close", "volume", "daily_return", "sma_20",
                     "rsi_14", "macd_value", "volume_zscore"),
            "fetched_at",
        ).alias("bar")
    )
    active = dim.where(F.col("is_active")).select("ticker_id", "symbol", "company_name")
    return active.join(latest, "ticker_id").select(
        "ticker_id", "symbol", "company_name", "bar.*"
    )


def volume_anomalies(metrics: DataFrame, dim: DataFrame) -> DataFrame:
    """Bars whose volume z-score is above 3, with symbol, price and volume."""
    return (
        metrics.where(F.col("volume_zscore") > 3)
        .join(dim.select("ticker_id", "symbol"), "ticker_id", "left")
        .select("ticker_id", "symbol", "fetched_at", "adj_close", "volume", "volume_zscore")
    )


_ALERT_KEY = ["ticker_id", "fetched_at", "alert_type"]


def alert_log(alert_rows: DataFrame, dim: DataFrame, sends: DataFrame) -> DataFrame:
    """Every alert with its symbol, whether a notice was sent and when first."""
    first_sends = (
        sends.where(F.col("fetched_at").isNotNull())
        .groupBy(*_ALERT_KEY)
        .agg(F.min("sent_at").alias("first_sent_at"))
    )
    return (
        alert_rows.join(first_sends, _ALERT_KEY, "left")
        .join(dim.select("ticker_id", "symbol"), "ticker_id", "left")
        .select(
            "ticker_id", "fetched_at", "alert_type", "metric_value", "threshold", "symbol",
            F.col("first_sent_at").isNotNull().alias("notified"), "first_sent_at",
        )
    )


def pending_alert_notices(alert_rows: DataFrame, dim: DataFrame, sends: DataFrame) -> DataFrame:
    """Alerts that no notice has been sent for yet."""
    sent = sends.where(F.col("fetched_at").isNotNull()).select(*_ALERT_KEY)
    return (
        alert_rows.join(sent, _ALERT_KEY, "left_anti")
        .join(dim.select("ticker_id", "symbol"), "ticker_id", "left")
        .select("ticker_id", "fetched_at", "alert_type", "metric_value", "threshold", "symbol")
    )


def watchlist_overview(entries: DataFrame, dim: DataFrame, overview: DataFrame) -> DataFrame:
    """Each watchlist's entries with the latest overview of their ticker.

    ``entries`` holds (watchlist_id, owner, symbol) as typed; symbols match
    active tickers exactly. Entries that match none keep null values and
    status 'unknown'.
    """
    active = dim.where(F.col("is_active")).select("symbol", "ticker_id")
    latest = overview.drop("symbol")
    return (
        entries.join(active, "symbol", "left")
        .join(latest, "ticker_id", "left")
        .select(
            "watchlist_id", "owner", "symbol", "ticker_id", "fetched_at", "adj_close",
            "daily_return", "rsi_14", "volume_zscore",
            F.when(F.col("ticker_id").isNull(), F.lit("unknown"))
            .when(F.col("fetched_at").isNull(), F.lit("no_bars"))
            .otherwise(F.lit("ok"))
            .alias("status"),
        )
    )


def notice_latency(sends: DataFrame) -> DataFrame:
    """Per alert type and channel: notices, and seconds from bar start to send
    (exact median and 95th percentile, and the maximum)."""
    delay = F.expr("(unix_micros(sent_at) - unix_micros(fetched_at)) div 1000000")
    return (
        sends.where(F.col("fetched_at").isNotNull())
        .select("alert_type", "channel", delay.alias("delay"))
        .groupBy("alert_type", "channel")
        .agg(
            F.count(F.lit(1)).alias("notices"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY delay)").cast("long").alias("median_delay_seconds"),
            F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY delay)").cast("long").alias("p95_delay_seconds"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def response_freshness(parsed: DataFrame, vendor: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per active ticker: its newest response, and the newest bar in it.

    A feed that stalls keeps landing responses whose newest bar stays behind, so
    ``trail_seconds`` grows long before a watermark looks old. Only exact symbols
    match. Without a response, or a valid bar in it, the values are null.
    """
    newest = (
        landed_responses(vendor)
        .groupBy("symbol")
        .agg(F.max(F.struct("landed_at", "response_id")).alias("newest"))
        .select("symbol", "newest.response_id", "newest.landed_at")
    )
    newest_bars = (
        parsed.where(F.col("reason").isNull()).groupBy("response_id").agg(F.max("fetched_at").alias("newest_bar_at"))
    )
    trail = F.expr("(unix_micros(landed_at) - unix_micros(newest_bar_at)) div 1000000")
    return (
        dim.where("is_active")
        .select("ticker_id", "symbol")
        .join(newest, "symbol", "left")
        .join(newest_bars, "response_id", "left")
        .select("ticker_id", "symbol", "response_id", "landed_at", "newest_bar_at", trail.alias("trail_seconds"))
    )
