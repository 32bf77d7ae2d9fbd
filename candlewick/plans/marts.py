"""Price, indicator and alert marts, their parts, checks and dashboard queries."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import alerts as alert_ops
from candlewick.operators import ema as ema_ops
from candlewick.operators import indicators as ind
from candlewick.operators import quality
from candlewick.operators import reports
from candlewick.plans.storage import materialize, replace_mart
from candlewick.schemas import ALERT_TYPES
from candlewick.session import configure, mart_dir
from candlewick.sources.tables import read_table

UTC = timezone.utc
# Dashboard range used when none is given: all of history.
DEFAULT_START = datetime(1900, 1, 1, tzinfo=UTC)
DEFAULT_END = datetime(2200, 1, 1, tzinfo=UTC)


def _staged(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return ind.stage_prices(read_table(spark, base_dir, "stored_bars"))


def _metrics(spark: SparkSession, base_dir: str, periods: ind.Periods = ind.DEFAULT_PERIODS) -> DataFrame:
    return ind.bar_metrics(_staged(spark, base_dir), periods)


def watched_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct symbols on any watchlist, split on commas exactly as typed."""
    lists = read_table(spark, base_dir, "watchlists")
    return (
        lists.where(F.col("symbols").isNotNull())
        .select(F.explode(F.split("symbols", ",")).alias("symbol"))
        .where(F.col("symbol") != "")
        .distinct()
    )


# -- staging and the price mart ------------------------------------------------

def staged_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored bars fit for indicators (positive adjusted close, known volume)."""
    return _staged(spark, base_dir)


def price_mart_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged bars with their bar-to-bar return, without publishing."""
    return ind.price_mart(_metrics(spark, base_dir))


def price_mart(spark: SparkSession, base_dir: str, marts: str | None = None) -> DataFrame:
    """Build the price mart and replace the one in ``marts`` (default: the lasting folder of ``base_dir``)."""
    return replace_mart(price_mart_rows(spark, base_dir), marts or mart_dir(spark, base_dir), "fact_prices")


# -- indicator parts -------------------------------------------------------------

def rolling_sma(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Mean adjusted close over the last ``n`` staged bars, 4 places."""
    periods = ind.Periods(sma_short=n)
    return _metrics(spark, base_dir, periods).select(
        "ticker_id", "fetched_at", F.col("sma_20").alias("sma")
    )


def moving_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """sma_20, sma_50 and the two plain-mean "ema" columns of the mart."""
    return _metrics(spark, base_dir).select(
        "ticker_id", "fetched_at", "sma_20", "sma_50", "ema_12", "ema_26"
    )


def gains_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bar-to-bar change of the adjusted close split into gain and loss."""
    return _metrics(spark, base_dir).select("ticker_id", "fetched_at", "price_change", "gain", "loss")


def rsi_series(spark: SparkSession, base_dir: str, n: int = 14) -> DataFrame:
    """RSI from simple means of gains and losses over ``n`` staged bars."""
    return _metrics(spark, base_dir, ind.Periods(rsi=n)).select(
        "ticker_id", "fetched_at", F.col("rsi_14").alias("rsi")
    )


def macd_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """MACD, its signal, the histogram and the previous histogram."""
    return _metrics(spark, base_dir).select(
        "ticker_id", "fetched_at", "macd_value", "macd_signal", "macd_histogram",
        F.col("prev_histogram").alias("prev_histogram"),
    )


def bollinger_bands(spark: SparkSession, base_dir: str, n: int = 20, k: int = 2) -> DataFrame:
    """Mean of the last ``n`` prices plus and minus ``k`` sample deviations."""
    return _metrics(spark, base_dir, ind.Periods(bands=n, band_width=k)).select(
        "ticker_id", "fetched_at", "bb_upper", "bb_middle", "bb_lower"
    )


def volume_zscores(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """Volume z-score against the last ``n`` staged bars, this one included."""
    return _metrics(spark, base_dir, ind.Periods(zscore=n)).select(
        "ticker_id", "fetched_at", "volume_zscore"
    )


def return_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample deviation of the rounded returns over 20 bars, 6 places."""
    return _metrics(spark, base_dir).select("ticker_id", "fetched_at", "volatility_20")


def indicator_mart_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The indicator mart rows, without publishing."""
    return ind.indicator_mart(_metrics(spark, base_dir))


def indicator_mart(spark: SparkSession, base_dir: str, marts: str | None = None) -> DataFrame:
    """Build the indicator mart and replace the one in ``marts``."""
    return replace_mart(indicator_mart_rows(spark, base_dir), marts or mart_dir(spark, base_dir), "fact_indicators")


def true_ema_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exponentially weighted 12- and 26-bar averages of the adjusted close."""
    return ema_ops.true_ema(_staged(spark, base_dir))


def ema_approx_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the mart's plain-mean EMA columns stray from a true EMA, per ticker."""
    staged = _staged(spark, base_dir)
    return ema_ops.ema_gap_summary(ind.bar_metrics(staged), ema_ops.true_ema(staged))


# -- alerts ----------------------------------------------------------------------

def _alerts(spark: SparkSession, base_dir: str, types=ALERT_TYPES) -> DataFrame:
    return alert_ops.alerts(_metrics(spark, base_dir), types)


def rsi_overbought_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars whose 14-bar RSI is above 70."""
    return _alerts(spark, base_dir, ["rsi_overbought"])


def rsi_oversold_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars whose 14-bar RSI is below 30."""
    return _alerts(spark, base_dir, ["rsi_oversold"])


def volume_spike_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars whose 20-bar volume z-score is above 3."""
    return _alerts(spark, base_dir, ["volume_spike"])


def band_breach_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars whose adjusted close is outside the Bollinger bands."""
    return _alerts(spark, base_dir, ["bb_upper_breach", "bb_lower_breach"])


def macd_cross_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars where the MACD histogram changes sign."""
    return _alerts(spark, base_dir, ["macd_bullish_cross", "macd_bearish_cross"])


def alert_mart_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """All seven alert rules over every staged bar, without publishing."""
    return _alerts(spark, base_dir)


def alert_mart(spark: SparkSession, base_dir: str, marts: str | None = None) -> DataFrame:
    """Build the alert mart and replace the one in ``marts``."""
    return replace_mart(alert_mart_rows(spark, base_dir), marts or mart_dir(spark, base_dir), "fact_alerts")


# -- refresh job -------------------------------------------------------------------

def refresh_from_bars(stored: DataFrame, mart_root: str) -> dict[str, DataFrame]:
    """Rebuild the three marts from a bar table and run the mart checks.

    The metrics are checkpointed once, each mart is replaced in full, and the
    check report is written next to the marts. Checks report; they never
    raise, so a failing check does not block the next load.
    """
    metrics = materialize(ind.bar_metrics(ind.stage_prices(stored)))
    prices = replace_mart(ind.price_mart(metrics), mart_root, "fact_prices")
    indicators = replace_mart(ind.indicator_mart(metrics), mart_root, "fact_indicators")
    alerts = replace_mart(alert_ops.alerts(metrics), mart_root, "fact_alerts")
    report = replace_mart(quality.mart_counts(metrics), mart_root, "check_report")
    return {"prices": prices, "indicators": indicators, "alerts": alerts, "checks": report}


def refresh_marts(spark: SparkSession, base_dir: str, marts: str | None = None) -> DataFrame:
    """Rebuild all marts from the stored bars, run the checks; return the alert mart."""
    configure(spark)
    stored = read_table(spark, base_dir, "stored_bars")
    return refresh_from_bars(stored, marts or mart_dir(spark, base_dir))["alerts"]


# -- checks --------------------------------------------------------------------------

def check_mart_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six not-null assertions on the price and indicator marts."""
    return quality.mart_not_null(_metrics(spark, base_dir))


def check_rsi_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator rows whose RSI lies outside 0 to 100."""
    return quality.rsi_out_of_range(_metrics(spark, base_dir))


def check_alert_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert notices whose type is not one of the seven accepted names."""
    configure(spark)
    return quality.unaccepted_alert_types(read_table(spark, base_dir, "alert_sends"))


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated bar keys in the stored bars and repeated symbols in the dimension."""
    configure(spark)
    return quality.repeated_keys(
        read_table(spark, base_dir, "stored_bars"), read_table(spark, base_dir, "ticker_dim")
    )


def check_ticker_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ticker ids used by stored bars or alert notices but absent from the dimension."""
    configure(spark)
    return quality.unknown_ticker_refs(
        {
            "stored_bars": read_table(spark, base_dir, "stored_bars"),
            "alert_sends": read_table(spark, base_dir, "alert_sends"),
        },
        read_table(spark, base_dir, "ticker_dim"),
    )


def stale_tickers(
    spark: SparkSession,
    base_dir: str,
    as_of: datetime | None = None,
    max_age: timedelta = timedelta(days=7),
) -> DataFrame:
    """Active tickers not written for longer than ``max_age`` before ``as_of``.

    Without ``as_of`` the newest write time in the bar table is used, so the
    question is "which tickers fell behind the last load by a week".
    """
    configure(spark)
    stored = read_table(spark, base_dir, "stored_bars")
    if as_of is None:
        as_of = stored.agg(F.max("ingested_at")).first()[0] or datetime.now(UTC)
    return quality.stale_tickers(read_table(spark, base_dir, "ticker_dim"), stored, as_of, max_age)


def arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds between each stored bar's start and its write."""
    configure(spark)
    return quality.arrival_lag(read_table(spark, base_dir, "stored_bars"))


def quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts of every data check, one row per check."""
    metrics = _metrics(spark, base_dir)
    return quality.quality_report(
        read_table(spark, base_dir, "stored_bars"), read_table(spark, base_dir, "ticker_dim"), metrics
    )


# -- dashboard -------------------------------------------------------------------------

def market_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest price, return and indicators of every active ticker."""
    return reports.market_overview(_staged(spark, base_dir), read_table(spark, base_dir, "ticker_dim"))


def price_history(
    spark: SparkSession,
    base_dir: str,
    symbols=None,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """Price bars with returns of chosen symbols (default: the watched ones)."""
    chosen = watched_symbols(spark, base_dir) if symbols is None else reports.symbol_frame(spark, symbols)
    return reports.price_history(
        _staged(spark, base_dir), read_table(spark, base_dir, "ticker_dim"), chosen, start, end
    )


def rsi_trend(
    spark: SparkSession,
    base_dir: str,
    symbols=None,
    start: datetime = DEFAULT_START,
    end: datetime = DEFAULT_END,
) -> DataFrame:
    """RSI series of chosen symbols (default: the watched ones)."""
    chosen = watched_symbols(spark, base_dir) if symbols is None else reports.symbol_frame(spark, symbols)
    return reports.rsi_trend(
        _staged(spark, base_dir), read_table(spark, base_dir, "ticker_dim"), chosen, start, end
    )


def volume_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars with a volume z-score above 3, with symbol, price and volume."""
    return reports.volume_anomalies(_metrics(spark, base_dir), read_table(spark, base_dir, "ticker_dim"))


def alert_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every computed alert with its symbol and notice status."""
    return reports.alert_log(
        _alerts(spark, base_dir),
        read_table(spark, base_dir, "ticker_dim"),
        read_table(spark, base_dir, "alert_sends"),
    )


def pending_alert_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Computed alerts that no notice has been sent for yet."""
    return reports.pending_alert_notices(
        _alerts(spark, base_dir),
        read_table(spark, base_dir, "ticker_dim"),
        read_table(spark, base_dir, "alert_sends"),
    )


def watchlist_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per watchlist entry, the latest price, return, RSI and volume z-score."""
    lists = read_table(spark, base_dir, "watchlists")
    entries = (
        lists.where(F.col("symbols").isNotNull())
        .select("watchlist_id", "owner", F.explode(F.split("symbols", ",")).alias("symbol"))
        .where(F.col("symbol") != "")
        .distinct()
    )
    dim = read_table(spark, base_dir, "ticker_dim")
    overview = reports.market_overview(_staged(spark, base_dir), dim)
    return reports.watchlist_overview(entries, dim, overview)


def alert_notice_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after a bar started its alert notices went out, per type and channel."""
    configure(spark)
    return reports.notice_latency(read_table(spark, base_dir, "alert_sends"))
