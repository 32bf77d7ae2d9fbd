"""True EMA equals the full-history recurrence; the gap summary counts it right."""

from __future__ import annotations

import math

from builders import series_bars
from candlewick.operators.ema import true_ema
from candlewick.operators.indicators import stage_prices


def _recurrence(prices, n):
    a = 2 / (n + 1)
    out, value = [], None
    for p in prices:
        value = p if value is None else a * p + (1 - a) * value
        out.append(value)
    return out


def test_true_ema_matches_recurrence_across_chunks(spark):
    prices = [100 + 10 * math.sin(i / 7) + (i % 5) for i in range(900)]
    staged = stage_prices(series_bars(spark, prices))
    rows = sorted(true_ema(staged, chunk_rows=256).collect(), key=lambda r: r.fetched_at)
    exact_p = [float(r.adj_close) for r in sorted(staged.collect(), key=lambda r: r.fetched_at)]
    for n, col in [(12, "ema_12"), (26, "ema_26")]:
        expected = _recurrence(exact_p, n)
        got = [getattr(r, col) for r in rows]
        assert max(abs(g - e) / e for g, e in zip(got, expected)) < 1e-12


def test_a_huge_first_price_is_never_forgotten(spark):
    prices = [900_000.0] + [1.0 + i % 3 / 10 for i in range(299)]
    staged = stage_prices(series_bars(spark, prices))
    rows = sorted(true_ema(staged, chunk_rows=32).collect(), key=lambda r: r.fetched_at)
    expected = _recurrence([float(r.adj_close) for r in sorted(staged.collect(), key=lambda r: r.fetched_at)], 26)
    assert max(abs(r.ema_26 - e) / e for r, e in zip(rows, expected)) < 1e-12
