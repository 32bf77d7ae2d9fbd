"""Crossovers, episodes, outcomes, notices and trading days against plain Python.

The expected rows come from the marts' own rows, walked bar by bar.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean
from zoneinfo import ZoneInfo

import pytest

from builders import START, sends, series_bars
from candlewick.operators import signals as ops
from candlewick.operators.indicators import bar_metrics, series_metrics, stage_prices
from candlewick.plans import marts, signals


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def series(spark, folder):
    """Per ticker its bars in time order: the mart row and the alerts it raises."""
    raised = defaultdict(dict)
    for a in marts.alert_mart_rows(spark, folder).collect():
        raised[a.ticker_id, a.fetched_at][a.alert_type] = a
    rows = defaultdict(list)
    for r in bar_metrics(marts.staged_bars(spark, folder)).orderBy("ticker_id", "fetched_at").collect():
        rows[r.ticker_id].append((r, raised[r.ticker_id, r.fetched_at]))
    return rows


def test_crossovers(spark, folder, series):
    expected = set()
    for ticker, bars in series.items():
        for (a, _), (b, _) in zip(bars, bars[1:]):
            was, now = a.sma_20 - a.sma_50, b.sma_20 - b.sma_50
            if was * now < 0:
                expected.add((ticker, b.fetched_at, "up" if now > 0 else "down"))
    got = signals.trend_crossovers(spark, folder).collect()
    assert len(expected) > 5
    assert {(r.ticker_id, r.fetched_at, r.direction) for r in got} == expected and len(got) == len(expected)


def test_small_chunks_change_no_crossover(spark, folder):
    staged = marts.staged_bars(spark, folder)
    dim = spark.createDataFrame([], "ticker_id long, symbol string")
    cut = ops.trend_crossovers(series_metrics(staged, chunk_rows=13, earlier=1), dim)
    whole = ops.trend_crossovers(series_metrics(staged, earlier=1), dim)
    assert sorted(cut.collect()) == sorted(whole.collect())


def test_episodes(spark, folder, series):
    expected = {}
    for ticker, bars in series.items():
        for name in {n for _, raised in bars for n in raised}:
            run = []
            for i, (bar, raised) in enumerate(bars):
                if name in raised:
                    run.append(raised[name])
                if run and (name not in raised or i == len(bars) - 1):
                    metrics = [a for a in run if a.metric_value is not None]
                    peak = max(metrics, key=lambda a: abs(a.metric_value - a.threshold)).metric_value if metrics else None
                    expected[ticker, name, run[0].fetched_at] = (run[-1].fetched_at, len(run), peak, name in raised)
                    run = []
    got = {
        (r.ticker_id, r.alert_type, r.started_at): (r.ended_at, r.bars, r.peak_metric, r.ongoing)
        for r in signals.alert_episodes(spark, folder).collect()
    }
    assert got == expected


def test_outcomes(spark, folder, series):
    returns = defaultdict(list)
    for bars in series.values():
        for h in (1, 7, 35):
            for (a, raised), (b, _) in zip(bars, bars[h:]):
                change = float((b.adj_close - a.adj_close) / a.adj_close)
                for name in (None, *raised):
                    returns[name, h].append(change)

    def figures(name, h):
        values = returns[name, h]
        return fmean(values), sum(v > 0 for v in values) / len(values)

    got = signals.alert_outcomes(spark, folder).collect()
    assert {(r.alert_type, r.horizon): r.alerts for r in got} == {k: len(v) for k, v in returns.items() if k[0]}
    for r in got:
        assert (r.mean_return, r.up_share) == pytest.approx(figures(r.alert_type, r.horizon))
        assert (r.base_return, r.base_up_share) == pytest.approx(figures(None, r.horizon))


def test_notice_verdicts(spark):
    # A constant price has no losses, so every bar is overbought. The notices are made up.
    metrics = bar_metrics(stage_prices(series_bars(spark, [50] * 3)))
    hour = timedelta(hours=1)
    notices = sends(spark, [
        (1, 1, START, "rsi_overbought", START + 2 * hour, "email"),
        (2, 1, START, "rsi_overbought", START + hour, "chat"),
        (3, 1, START, "rsi_overbought", START + hour, "email"),
        (4, 1, START, "RSI_OVERBOUGHT", START, "chat"),
        (5, 1, None, "rsi_overbought", START, "chat"),
        (6, 1, START - hour, "rsi_overbought", START, "chat"),
        (7, 1, START, "rsi_oversold", START, "chat"),
        (8, 1, START, "rsi_oversold", START, "chat"),
        (9, 2, START, "rsi_overbought", START, "chat"),
    ])
    assert {r.send_id: r.verdict for r in ops.notice_audit(notices, metrics).collect()} == {
        1: "repeat", 2: "first", 3: "repeat", 4: "unknown_type", 5: "unknown_bar",
        6: "unknown_bar", 7: "no_alert", 8: "no_alert", 9: "unknown_bar",
    }


def test_days_and_sectors(spark, folder, series):
    sector = {r.ticker_id: r.sector for r in spark.read.parquet(f"{folder}/ticker_dim.parquet").collect()}
    days, breadth = {}, defaultdict(lambda: [0] * 5)
    for ticker, bars in series.items():
        by_day = defaultdict(list)
        for bar, raised in bars:
            local = bar.fetched_at.replace(tzinfo=timezone.utc).astimezone(ZoneInfo("America/New_York"))
            by_day[local.date()].append((bar, len(raised)))
        before = None
        for day, rows in by_day.items():
            first, last = rows[0][0], rows[-1][0]
            change = None if before is None else ((last.adj_close - before) / before).quantize(Decimal("0.001"), ROUND_HALF_UP)
            volume = sum(b.volume for b, _ in rows)
            days[ticker, day] = (
                first.open, max((b.high for b, _ in rows if b.high is not None), default=None),
                min((b.low for b, _ in rows if b.low is not None), default=None),
                last.close, last.adj_close, volume, len(rows), change,
            )
            rose, fell = (0, 0) if before is None else (last.adj_close > before, last.adj_close < before)
            totals = breadth[sector.get(ticker), day]
            for i, value in enumerate((1, rose, fell, volume, sum(n for _, n in rows))):
                totals[i] += value
            before = last.adj_close
    assert {(r.ticker_id, r.trade_date): tuple(r)[2:] for r in signals.daily_bars(spark, folder).collect()} == days
    assert {(r.sector, r.trade_date): list(r)[2:] for r in signals.sector_days(spark, folder).collect()} == breadth
