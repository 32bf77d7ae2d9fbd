"""Properties of the indicator metrics: independence, order and causality."""

from __future__ import annotations

from datetime import timedelta

from builders import START, series_bars
from candlewick.operators.indicators import bar_metrics, stage_prices


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_tickers_are_independent_and_order_free(spark):
    a = series_bars(spark, [100 + (i * 7) % 13 for i in range(70)], ticker_id=1)
    b = series_bars(spark, [40 + (i * 5) % 11 for i in range(55)], ticker_id=2, start=START + timedelta(minutes=30))
    together = bar_metrics(stage_prices(a.unionByName(b).repartition(5).orderBy("volume")))
    alone = bar_metrics(stage_prices(a)).unionByName(bar_metrics(stage_prices(b)))
    assert _rows(together) == _rows(alone)


def test_a_newer_bar_never_changes_older_rows(spark):
    prices = [100 + (i * 3) % 17 for i in range(60)]
    before = bar_metrics(stage_prices(series_bars(spark, prices)))
    after = bar_metrics(stage_prices(series_bars(spark, prices + [250])))
    last = START.replace(tzinfo=None) + timedelta(hours=len(prices))
    kept = [r for r in _rows(after) if r[1] != last]
    assert kept == _rows(before)
