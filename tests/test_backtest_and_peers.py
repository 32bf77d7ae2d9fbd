"""The trading rule and the peers of tickers against plain Python."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from random import Random
from statistics import correlation

import pytest

from candlewick.operators import backtest, peers
from candlewick.operators.sequence import POSITION
from candlewick.plans import marts, signals


def trade(prices: list[float], names: list[set[str]], enter: str, leave: str) -> tuple:
    """The rule, one bar after the other."""
    value, top, fall, bought, trades, wins = 1.0, 1.0, 0.0, None, 0, 0
    for i, (price, raised) in enumerate(zip(prices, names)):
        if bought is not None:
            value *= price / prices[i - 1]
        top = max(top, value)
        fall = max(fall, 1 - value / top)
        last = i == len(prices) - 1
        if bought is None and enter in raised and leave not in raised:
            bought, trades = price, trades + 1
        elif bought is not None and (last or leave in raised and enter not in raised):
            wins += price > bought
            bought = None
    return trades, wins, value - 1, prices[-1] / prices[0] - 1, fall


@pytest.mark.parametrize("enter, leave", [("macd_bullish_cross", "macd_bearish_cross"), ("rsi_oversold", "bb_upper_breach")])
def test_backtest(spark, data_root, enter, leave):
    folder = str(data_root / "sf0.001")
    raised = defaultdict(set)
    for a in marts.alert_mart_rows(spark, folder).collect():
        raised[a.ticker_id, a.fetched_at].add(a.alert_type)
    bars = defaultdict(list)
    for r in marts.staged_bars(spark, folder).orderBy("ticker_id", "fetched_at").collect():
        bars[r.ticker_id].append((float(r.adj_close), raised[r.ticker_id, r.fetched_at]))
    expected = {t: trade(*map(list, zip(*rows)), enter, leave) for t, rows in bars.items()}
    got = {r.ticker_id: tuple(r)[1:] for r in signals.signal_backtest(spark, folder, enter, leave).collect()}
    assert sum(trades for trades, *_ in expected.values()) > 20
    assert got.keys() == expected.keys()
    for ticker, row in got.items():
        assert row == pytest.approx(expected[ticker], abs=1e-9)


def test_backtest_across_blocks(spark, monkeypatch):
    # Made-up prices and signals, with blocks of three bars so that every state is carried over.
    monkeypatch.setattr(backtest, "_BLOCK_ROWS", 3)
    random, rows, expected = Random(5), [], {}
    for ticker in range(1, 6):
        prices = [random.randint(50, 150) for _ in range(40)]
        names = [random.choice([set(), set(), {"in"}, {"out"}, {"in", "out"}]) for _ in prices]
        for i, (price, fired) in enumerate(zip(prices, names)):
            signal = 2 * i + ("in" in fired) if len(fired) == 1 else None
            rows.append((ticker, i, Decimal(price), Decimal(prices[i - 1]) if i else None, signal))
        expected[ticker] = trade(prices, names, "in", "out")
    given = spark.createDataFrame(rows, f"ticker_id long, {POSITION} long, price decimal(12,4), price_before decimal(12,4), signal long")
    for r in backtest.signal_backtest(given).collect():
        assert tuple(r)[1:] == pytest.approx(expected.pop(r.ticker_id), abs=1e-9)
    assert not expected


def closest(returns: dict[int, dict[date, int]], n: int, min_days: int) -> dict:
    """Every pair of tickers, one after the other."""
    best = {}
    for a, own in returns.items():
        found = []
        for b, other in returns.items():
            both = own.keys() & other.keys()
            x, y = [own[d] for d in both], [other[d] for d in both]
            if a != b and len(both) >= min_days and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(correlation(x, y), 6), b, len(both)))
        best |= {(a, rank): (b, -c, days) for rank, (c, b, days) in enumerate(sorted(found)[:n], 1)}
    return best


def test_peers_of_stored_bars(spark, data_root):
    folder = str(data_root / "sf0.001")
    returns = defaultdict(dict)
    for r in signals.daily_bars(spark, folder).where("day_return IS NOT NULL").collect():
        returns[r.ticker_id][r.trade_date] = int(r.day_return * 1000)
    expected = closest(returns, 5, 20)
    got = {(r.ticker_id, r.peer_rank): tuple(r)[2:] for r in signals.peer_tickers(spark, folder, min_days=20).collect()}
    assert expected and got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], abs=2e-6) for k in got)


def test_peers_in_blocks(spark):
    # Made-up returns: ticker 7 repeats ticker 1, ticker 8 never moves, ticker 9 has few days and 10 a huge jump.
    random, start = Random(3), date(2025, 1, 1)
    returns = {t: {start + timedelta(d): random.randint(-50, 50) for d in range(30) if random.random() < 0.9} for t in range(1, 7)}
    returns[7] = dict(returns[1])
    returns[8] = dict.fromkeys(returns[1], 4)
    returns[9] = dict(list(returns[2].items())[:5])
    returns[10] = returns[3] | {start: 10**9}
    rows = [(t, d, Decimal(v) / 1000) for t, days in returns.items() for d, v in days.items()] + [(1, start - timedelta(1), None)]
    daily = spark.createDataFrame(rows, "ticker_id long, trade_date date, day_return decimal(20,6)")
    expected = closest(returns, 3, 10)
    for block in (2, 256):
        got = {(r.ticker_id, r.peer_rank): tuple(r)[2:] for r in peers.peer_tickers(daily, 3, 10, block).collect()}
        assert got.keys() == expected.keys()
        assert all(got[k] == pytest.approx(expected[k], abs=2e-6) for k in got)
    assert not peers.peer_tickers(daily.where("false")).collect()
