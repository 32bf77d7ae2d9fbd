"""Queries on what the alerts and trends of the stored bars amount to, and on trading days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators import backtest, days, peers, signals
from candlewick.operators.indicators import bar_metrics, series_metrics, stage_prices
from candlewick.plans.storage import materialize
from candlewick.session import configure
from candlewick.sources.tables import read_table


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return stage_prices(read_table(spark, base_dir, "stored_bars"))


def trend_crossovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars where the 20-bar average crosses the 50-bar average."""
    series = series_metrics(_staged(spark, base_dir), earlier=1)
    return signals.trend_crossovers(series, read_table(spark, base_dir, "ticker_dim"))


def alert_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts that last over several bars as one row each, fit for notifying once."""
    staged = _staged(spark, base_dir)
    alerts = materialize(signals.positioned_alerts(series_metrics(staged)))
    return signals.alert_episodes(alerts, staged, read_table(spark, base_dir, "ticker_dim"))


def alert_outcomes(spark: SparkSession, base_dir: str, horizons: Sequence[int] = (1, 7, 35)) -> DataFrame:
    """How prices moved after each type of alert: by default over a bar, a day and a week."""
    return signals.alert_outcomes(series_metrics(_staged(spark, base_dir), earlier=max(horizons)), horizons)


def notice_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every alert notice sent, checked against the computed alerts."""
    return signals.notice_audit(read_table(spark, base_dir, "alert_sends"), bar_metrics(_staged(spark, base_dir)))


def daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged bars rolled up to New York trading days, with day-to-day returns."""
    return days.daily_bars(_staged(spark, base_dir))


def sector_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Market breadth, volume and alerts per sector and trading day."""
    return days.sector_days(bar_metrics(_staged(spark, base_dir)), read_table(spark, base_dir, "ticker_dim"))


def signal_backtest(
    spark: SparkSession, base_dir: str, enter: str = "macd_bullish_cross", leave: str = "macd_bearish_cross"
) -> DataFrame:
    """Buy on one type of alert and sell on another: trades, return against simply holding, and worst fall."""
    series = series_metrics(_staged(spark, base_dir))
    return backtest.signal_backtest(materialize(backtest.rule_signals(series, enter, leave)))


def peer_tickers(spark: SparkSession, base_dir: str, n: int = 5, min_days: int = 60) -> DataFrame:
    """The tickers whose daily returns move most closely with each ticker's own."""
    return peers.peer_tickers(days.daily_bars(_staged(spark, base_dir)), n, min_days)
