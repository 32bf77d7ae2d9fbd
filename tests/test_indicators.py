"""Indicator and alert values on small hand-built series."""

from __future__ import annotations

from decimal import Decimal

import pytest

from builders import d, series_bars
from candlewick.operators.alerts import alerts
from candlewick.operators.indicators import bar_metrics, stage_prices


def metrics_rows(spark, prices, volumes=None, **kw):
    df = bar_metrics(stage_prices(series_bars(spark, prices, volumes)), **kw)
    return sorted(df.collect(), key=lambda r: r.fetched_at)


def alert_set(spark, prices, volumes=None):
    rows = alerts(bar_metrics(stage_prices(series_bars(spark, prices, volumes)))).collect()
    start = min(r.fetched_at for r in series_bars(spark, prices, volumes).collect())
    return {
        (int((r.fetched_at - start).total_seconds() // 3600) + 1, r.alert_type, r.metric_value)
        for r in rows
    }


def test_warm_up_values(spark):
    rows = metrics_rows(spark, [100, 102, 101, 105, 103], [1000, 1200, 800, 1000, 3000])
    assert [r.daily_return for r in rows] == [None, d("0.020"), d("-0.010"), d("0.040"), d("-0.019")]
    assert [r.sma_20 for r in rows] == [d(100), d(101), d(101), d(102), d("102.2")]
    assert [r.rsi_14 for r in rows] == [d(100), d(100), d("66.67"), d("85.71"), d("66.67")]
    assert [r.bb_upper for r in rows] == [None, d("103.8284"), d(103), d("106.3205"), d("106.0471")]
    assert [r.bb_lower for r in rows] == [None, d("98.1716"), d(99), d("97.6795"), d("98.3529")]
    assert [r.volume_zscore for r in rows] == [None, d("0.7071"), d(-1), d(0), d("1.7669")]
    assert [r.volatility_20 for r in rows] == [None, None, d("0.021213"), d("0.025166"), d("0.027208")]
    for r in rows:
        assert r.sma_50 == r.ema_12 == r.ema_26 == r.bb_middle == r.sma_20
        assert r.macd_value == 0 and r.macd_signal == 0


def test_warm_up_alerts(spark):
    fired = alert_set(spark, [100, 102, 101, 105, 103], [1000, 1200, 800, 1000, 3000])
    assert {(bar, kind) for bar, kind, _ in fired} == {
        (1, "rsi_overbought"), (2, "rsi_overbought"), (4, "rsi_overbought")
    }


def test_flat_series(spark):
    rows = metrics_rows(spark, [50] * 25)
    last = rows[-1]
    assert last.bb_upper == last.bb_lower == d(50)
    assert last.volume_zscore is None
    assert last.volatility_20 == d("0.000000")
    fired = alert_set(spark, [50] * 25)
    assert fired == {(i, "rsi_overbought", Decimal("100.0000")) for i in range(1, 26)}


def test_jump_and_drop(spark):
    volumes = [1000] * 19 + [5000]
    up = metrics_rows(spark, [100] * 19 + [110], volumes)[-1]
    assert (up.rsi_14, up.volume_zscore, up.bb_upper) == (d(100), d("4.2485"), d("104.9721"))
    assert (up.macd_value, up.macd_signal) == (d("0.3333"), d("0.0370"))
    kinds = {k for bar, k, _ in alert_set(spark, [100] * 19 + [110], volumes) if bar == 20}
    assert kinds == {"rsi_overbought", "volume_spike", "bb_upper_breach"}

    down = metrics_rows(spark, [100] * 19 + [90], volumes)[-1]
    assert (down.rsi_14, down.volume_zscore, down.bb_lower) == (d(0), d("4.2485"), d("95.0279"))
    kinds = {k for bar, k, _ in alert_set(spark, [100] * 19 + [90], volumes) if bar == 20}
    assert kinds == {"rsi_oversold", "volume_spike", "bb_lower_breach"}


def test_zigzag_crosses(spark):
    prices = list(range(100, 120)) + list(range(120, 100, -1)) + list(range(100, 120))
    fired = alert_set(spark, prices)
    crosses = {(bar, kind, metric) for bar, kind, metric in fired if "cross" in kind}
    assert crosses == {(28, "macd_bearish_cross", d("-0.5211")), (47, "macd_bullish_cross", d("0.6082"))}
    over = sorted(bar for bar, kind, _ in fired if kind == "rsi_overbought")
    under = sorted(bar for bar, kind, _ in fired if kind == "rsi_oversold")
    assert over == list(range(1, 26)) + list(range(51, 61))
    assert under == list(range(31, 46))
    last = metrics_rows(spark, prices)[-1]
    assert (last.sma_20, last.sma_50, last.ema_12, last.ema_26) == (
        d("109.5"), d("110.9"), d("113.5"), d("108.1154"))


def test_non_positive_prices_are_not_staged(spark):
    rows = metrics_rows(spark, [100, 0, 110])
    assert len(rows) == 2
    assert rows[-1].daily_return == d("0.100")


@pytest.mark.parametrize("chunk_rows", [7, 50, 1 << 20])
def test_chunking_does_not_change_results(spark, chunk_rows):
    prices = [100 + ((i * 37) % 23) - 11 for i in range(180)]
    volumes = [1000 + (i * 53) % 700 for i in range(180)]
    staged = stage_prices(series_bars(spark, prices, volumes))
    small = bar_metrics(staged, chunk_rows=chunk_rows, bucket="day" if chunk_rows == 7 else "month")
    whole = bar_metrics(staged, chunk_rows=1 << 22)
    assert small.exceptAll(whole).count() == 0
    assert whole.exceptAll(small).count() == 0
