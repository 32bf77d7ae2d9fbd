"""Staging, bar returns and the technical indicators of the marts.

Definitions (per ticker, over staged bars in bar-time order; "last n" is the
bar and up to n-1 staged bars before it, fewer at a ticker's start):

* staged bars: non-null volume and a positive, non-null ``adj_close`` (p).
* ``daily_return``: (p - previous p) / previous p to 3 places; per bar.
* ``sma_20``, ``sma_50``, ``ema_12``, ``ema_26``: plain means of p over the
  last 20, 50, 12 and 26 bars, 4 places. The two "ema" columns carry no
  exponential weighting; ``candlewick.operators.ema`` has the true EMA.
* ``rsi_14``: 100 * G / (G + L) (= 100 - 100 / (1 + G/L)) with G and L the
  14-bar means of gains and losses; 100 when L is 0; 2 places.
* ``macd_value``: mean12 - mean26; ``macd_signal``: 9-bar mean of the
  unrounded MACD; both 4 places.
* ``bb_*``: 20-bar mean plus and minus 2 sample standard deviations.
* ``volume_zscore``: (volume - mean) / sample sd over 20 volumes; null when
  the deviation is null or 0; 4 places.
* ``volatility_20``: sample sd of the rounded returns over 20 bars, 6 places.

Rounding is half away from zero. Every window has the same partitioning and
order, so Spark computes them with a single exchange and sort. Each ticker's
series is cut into overlapping chunks (``candlewick.operators.sequence``),
so a very long series is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numeric import from_units, half_away, snapped_round
from candlewick.operators.sequence import (
    CHUNK,
    OWN,
    POSITION,
    day_bucket,
    month_bucket,
    with_chunks,
    with_positions,
)
from candlewick.schemas import BAR_COLUMNS

# Rows per chunk of a ticker's series; context rows are added on top.
CHUNK_ROWS = 2048


@dataclass(frozen=True)
class Periods:
    """Window lengths of the indicators (the marts use the defaults)."""

    sma_short: int = 20
    sma_long: int = 50
    ema_fast: int = 12
    ema_slow: int = 26
    signal: int = 9
    rsi: int = 14
    bands: int = 20
    band_width: int = 2
    zscore: int = 20
    volatility: int = 20

    def lookback(self) -> int:
        """Earlier bars any output column (and the previous histogram) reads."""
        return max(
            self.sma_short - 1,
            self.sma_long - 1,
            self.ema_fast - 1,
            self.ema_slow + self.signal - 1,
            self.rsi,
            self.bands - 1,
            self.zscore - 1,
            self.volatility,
        )


DEFAULT_PERIODS = Periods()


def stage_prices(stored: DataFrame) -> DataFrame:
    """Bars fit for indicators: known volume and a positive adjusted close.

    Zero or negative volumes, ``high < low`` and null open/high/low/close pass.
    """
    return stored.where(
        F.col("adj_close").isNotNull() & (F.col("adj_close") > 0) & F.col("volume").isNotNull()
    ).select(*BAR_COLUMNS)


def positioned_chunks(
    staged: DataFrame, lookback: int, chunk_rows: int = CHUNK_ROWS, bucket: str = "month"
) -> DataFrame:
    """Staged bars numbered per ticker and cut into overlapping chunks.

    Positions are counted per (ticker, ``bucket``) of bar time: 'month' for
    hourly bars, 'day' for much denser series.
    """
    buckets = {"month": month_bucket, "day": day_bucket}
    positioned = with_positions(staged, ["ticker_id"], ["fetched_at"], buckets[bucket]("fetched_at"))
    return with_chunks(positioned, chunk_rows, lookback)


_SERIES = f"PARTITION BY ticker_id, {CHUNK} ORDER BY {POSITION}"
_RUNNING = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def over_series(frame: str = "") -> str:
    """SQL window over a ticker's bars in time order, within their chunk."""
    return f"OVER ({_SERIES} {frame})".replace(" )", ")")


def _last(n: int) -> str:
    """The bar and up to n-1 bars before it."""
    return f"ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"


def _trailing_sum(running: str, n: int) -> str:
    """Sum over the last n rows as a difference of running sums.

    Exact, and one addition per row where a sliding frame re-adds up to n
    values for every row. Own rows of a chunk always have their full frame
    inside the chunk, or start their series there.
    """
    return f"{running} - coalesce(lag({running}, {n}) {over_series()}, 0)"


def _frame_rows(n: int) -> str:
    return f"least({POSITION} + 1, {n})"


def bar_metrics(
    staged: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    chunk_rows: int = CHUNK_ROWS,
    bucket: str = "month",
) -> DataFrame:
    """One row per staged bar with its return and every indicator.

    Columns: the bar columns, ``price_change``, ``gain``, ``loss``,
    ``daily_return``, the twelve indicator columns, ``macd_histogram`` and
    ``prev_histogram``. Callers select what they need; unused windows are
    pruned by the optimizer.

    Prices are handled as whole 0.0001 units (longs): trailing sums are
    differences of running sums and every rounding is an exact integer
    ratio. Only the MACD signal, a mean of fractions, uses wide decimals.
    """
    return series_metrics(staged, periods, chunk_rows, bucket).where(F.col(OWN)).drop(POSITION, CHUNK, OWN)


def series_metrics(
    staged: DataFrame,
    periods: Periods = DEFAULT_PERIODS,
    chunk_rows: int = CHUNK_ROWS,
    bucket: str = "month",
    earlier: int = 0,
) -> DataFrame:
    """The rows of :func:`bar_metrics` still in their overlapping chunks.

    For windows (``over_series``) that read the metrics of up to ``earlier``
    bars before each bar: they run on the same chunks without another shuffle.
    Keep only rows whose ``OWN`` column is true afterwards.
    """
    return chunk_metrics(positioned_chunks(staged, periods.lookback() + earlier, chunk_rows, bucket), periods)


def chunk_metrics(chunked: DataFrame, periods: Periods = DEFAULT_PERIODS) -> DataFrame:
    """The metrics of staged bars that have their ``POSITION`` in a ``CHUNK`` of their ticker.

    Right for every bar whose ``lookback`` earlier bars are in the same chunk, or
    whose series starts there.
    """
    q = periods
    fast, slow, bands = q.ema_fast, q.ema_slow, q.bands
    spans = sorted({q.sma_short, q.sma_long, fast, slow, bands})

    # Layer 1: previous price and the running sum of prices (in units).
    step = chunked.selectExpr("*", "CAST(adj_close * 10000 AS BIGINT) AS _p").selectExpr(
        "*", f"lag(adj_close) {over_series()} AS _prev", f"sum(_p) {over_series(_RUNNING)} AS _cum_p"
    )
    step = step.selectExpr(
        "*",
        "CAST(adj_close - _prev AS DECIMAL(13,4)) AS price_change",
        "CAST(greatest(adj_close - _prev, 0) AS DECIMAL(13,4)) AS gain",
        "CAST(greatest(_prev - adj_close, 0) AS DECIMAL(13,4)) AS loss",
        "CAST(_prev * 10000 AS BIGINT) AS _q",
    ).selectExpr("*", "(_p - _q) * 1000 AS _ret_num")
    step = step.selectExpr(
        "*",
        f"CASE WHEN _prev IS NULL OR _prev = 0 THEN NULL ELSE {half_away('_ret_num', '_q')} END AS _ret",
        "CAST(gain * 10000 AS BIGINT) AS _gain",
        "CAST(loss * 10000 AS BIGINT) AS _loss",
    ).selectExpr("*", f"CAST({from_units('_ret', 20, 3)} AS DECIMAL(20,6)) AS daily_return")

    # Layer 2: trailing price sums, running gain and loss sums, deviations.
    step = step.selectExpr(
        "*",
        *[f"{_trailing_sum('_cum_p', n)} AS _s{n}" for n in spans],
        *[f"{_frame_rows(n)} AS _n{n}" for n in spans],
        f"sum(_gain) {over_series(_RUNNING)} AS _cum_gain",
        f"sum(_loss) {over_series(_RUNNING)} AS _cum_loss",
        f"stddev_samp(adj_close) {over_series(_last(bands))} AS _band_sd",
        f"avg(volume) {over_series(_last(q.zscore))} AS _vol_mean",
        f"stddev_samp(volume) {over_series(_last(q.zscore))} AS _vol_sd",
        f"stddev_samp(daily_return) {over_series(_last(q.volatility))} AS _ret_sd",
    ).selectExpr(
        "*",
        f"_s{fast} * _n{slow} - _s{slow} * _n{fast} AS _u_num",
        f"_n{fast} * _n{slow} AS _u_den",
    )
    step = step.selectExpr(
        "*",
        f"{from_units(half_away(f'_s{q.sma_short}', f'_n{q.sma_short}'), 12)} AS sma_20",
        f"{from_units(half_away(f'_s{q.sma_long}', f'_n{q.sma_long}'), 12)} AS sma_50",
        f"{from_units(half_away(f'_s{fast}', f'_n{fast}'), 12)} AS ema_12",
        f"{from_units(half_away(f'_s{slow}', f'_n{slow}'), 12)} AS ema_26",
        f"{from_units(half_away(f'_s{bands}', f'_n{bands}'), 14)} AS bb_middle",
        f"{from_units(half_away('_u_num', '_u_den'), 14)} AS macd_value",
        # Unrounded MACD in price units, 18 fractional digits, for the signal.
        "CAST(CAST(_u_num AS DECIMAL(24,0)) / CAST(_u_den AS DECIMAL(10,0))"
        " / CAST(10000 AS DECIMAL(5,0)) AS DECIMAL(38,18)) AS _macd",
    )

    # Layer 3: trailing gain and loss sums, running MACD sum.
    step = step.selectExpr(
        "*",
        f"{_trailing_sum('_cum_gain', q.rsi)} AS _g",
        f"{_trailing_sum('_cum_loss', q.rsi)} AS _l",
        f"sum(_macd) {over_series(_RUNNING)} AS _cum_macd",
    ).selectExpr("*", "_g * 10000 AS _rsi_num", "_g + _l AS _rsi_den")
    band_mid = f"(_s{bands} / (_n{bands} * 10000D))"
    width = f"({float(q.band_width)}D * _band_sd)"
    step = step.selectExpr(
        "*",
        "CAST(CASE WHEN _l = 0 THEN 100 ELSE "
        f"{from_units(half_away('_rsi_num', '_rsi_den'), 8, 2)} END AS DECIMAL(6,2)) AS rsi_14",
        f"CAST(round({band_mid} + {width}, 4) AS DECIMAL(14,4)) AS bb_upper",
        f"CAST(round({band_mid} - {width}, 4) AS DECIMAL(14,4)) AS bb_lower",
        "CAST(CASE WHEN _vol_sd IS NULL OR _vol_sd = 0 THEN NULL "
        "ELSE round((volume - _vol_mean) / _vol_sd, 4) END AS DECIMAL(8,4)) AS volume_zscore",
        "CAST(round(_ret_sd, 6) AS DECIMAL(20,6)) AS volatility_20",
    )

    # Layer 4: the signal (trailing MACD mean); layer 5: previous histogram.
    signal_mean = (
        f"({_trailing_sum('_cum_macd', q.signal)}) / CAST({_frame_rows(q.signal)} AS DECIMAL(20,0))"
    )
    step = step.selectExpr(
        "*",
        f"CAST({snapped_round(signal_mean, 4)} AS DECIMAL(14,4)) AS macd_signal",
    ).selectExpr("*", "CAST(macd_value - macd_signal AS DECIMAL(14,4)) AS macd_histogram")
    step = step.selectExpr("*", f"lag(macd_histogram) {over_series()} AS prev_histogram")
    return step.drop(*[c for c in step.columns if c.startswith("_") and c not in chunked.columns])


def price_mart(metrics: DataFrame) -> DataFrame:
    """The price mart: staged bars with their bar-to-bar return."""
    return metrics.select(
        "ticker_id", "fetched_at", "open", "high", "low", "close",
        "adj_close", "volume", "daily_return",
    )


def indicator_mart(metrics: DataFrame) -> DataFrame:
    """The indicator mart: the key and the twelve indicator columns."""
    return metrics.select(
        "ticker_id", "fetched_at", "sma_20", "sma_50", "ema_12", "ema_26",
        "rsi_14", "macd_value", "macd_signal", "bb_upper", "bb_middle",
        "bb_lower", "volume_zscore", "volatility_20",
    )
