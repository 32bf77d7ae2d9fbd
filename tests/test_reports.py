"""Dashboard queries and alert notices on small series."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from builders import START, dim, sends, series_bars, vendor
from candlewick.operators import reports
from candlewick.operators.alerts import alerts
from candlewick.operators.indicators import bar_metrics, stage_prices

UTC = timezone.utc


def test_overview_uses_latest_bar_and_active_tickers(spark):
    bars = series_bars(spark, [100 + i for i in range(80)], ticker_id=1).unionByName(
        series_bars(spark, [50] * 10, ticker_id=2)
    )
    tickers = dim(spark, [(1, "AAA", True), (2, "BBB", False)])
    rows = reports.market_overview(stage_prices(bars), tickers).collect()
    full = {r.fetched_at: r for r in bar_metrics(stage_prices(bars)).where("ticker_id = 1").collect()}
    assert [r.ticker_id for r in rows] == [1]
    latest = full[max(full)]
    assert (rows[0].fetched_at, rows[0].sma_20, rows[0].rsi_14, rows[0].macd_value) == (
        latest.fetched_at, latest.sma_20, latest.rsi_14, latest.macd_value)


def test_history_uses_bars_before_the_range(spark):
    bars = series_bars(spark, [100, 110, 121, 133.1])
    tickers = dim(spark, [(1, "AAA", True)])
    symbols = reports.symbol_frame(spark, ["AAA", "ZZZ"])
    start = START + timedelta(hours=1)
    rows = reports.price_history(stage_prices(bars), tickers, symbols, start, START + timedelta(hours=3)).collect()
    assert sorted(str(r.daily_return) for r in rows) == ["0.100000", "0.100000"]
    trend = reports.rsi_trend(stage_prices(bars), tickers, symbols, start, START + timedelta(hours=9)).collect()
    assert len(trend) == 3 and all(r.symbol == "AAA" for r in trend)


def test_alert_log_and_pending(spark):
    staged = stage_prices(series_bars(spark, [50] * 3))
    fired = alerts(bar_metrics(staged))
    tickers = dim(spark, [(1, "AAA", True)])
    notices = sends(spark, [
        (1, 1, START, "rsi_overbought", START + timedelta(hours=2), "email"),
        (2, 1, START, "rsi_overbought", START + timedelta(hours=1), "chat"),
        (3, 1, START + timedelta(hours=1), "RSI_OVERBOUGHT", START, "chat"),
        (4, 1, None, "rsi_overbought", START, "chat"),
    ])
    t0 = START.replace(tzinfo=None)  # collected timestamps are naive UTC
    log = {r.fetched_at: (r.notified, r.first_sent_at) for r in reports.alert_log(fired, tickers, notices).collect()}
    assert log[t0] == (True, t0 + timedelta(hours=1))
    assert log[t0 + timedelta(hours=1)] == (False, None)
    pending = {r.fetched_at for r in reports.pending_alert_notices(fired, tickers, notices).collect()}
    assert pending == {t0 + timedelta(hours=1), t0 + timedelta(hours=2)}


def test_watchlist_overview_and_notice_latency(spark):
    bars = series_bars(spark, [100 + i for i in range(30)], ticker_id=1)
    tickers = dim(spark, [(1, "AAA", True), (2, "BBB", True)])
    overview = reports.market_overview(stage_prices(bars), tickers)
    entries = spark.createDataFrame(
        [(1, "desk", "AAA"), (1, "desk", "aaa"), (2, "quant", "BBB")], "watchlist_id long, owner string, symbol string"
    )
    rows = {(r.watchlist_id, r.symbol): r.status for r in reports.watchlist_overview(entries, tickers, overview).collect()}
    assert rows == {(1, "AAA"): "ok", (1, "aaa"): "unknown", (2, "BBB"): "no_bars"}
    notices = sends(spark, [
        (1, 1, START, "rsi_overbought", START + timedelta(seconds=60), "email"),
        (2, 1, START, "rsi_overbought", START + timedelta(seconds=120), "email"),
        (3, 1, START, "rsi_overbought", START + timedelta(seconds=600), "email"),
        (4, 1, None, "rsi_overbought", START, "email"),
    ])
    [row] = reports.notice_latency(notices).collect()
    assert (row.notices, row.median_delay_seconds, row.max_delay_seconds) == (3, 120, 600)


def test_response_freshness_finds_a_stalled_feed(spark):
    from candlewick.operators import cleaning
    from candlewick.operators.reports import response_freshness

    at = lambda day, hour: datetime(2025, 3, day, hour, tzinfo=timezone.utc)
    bar = lambda response, symbol, landed, text, close="1": (response, 0, symbol, landed, text, "1", "1", "1", close, "5")
    rows = vendor(spark, [
        bar(1, "LIVE", at(3, 15), "2025-03-03 14:30:00"),
        bar(2, "STALL", at(3, 15), "2025-03-03 14:30:00"),
        bar(3, "STALL", at(5, 15), "2025-03-03 14:30:00"),
        bar(4, "JUNK", at(5, 15), "14:30"),
        bar(5, "live", at(6, 15), "2025-03-06 14:30:00"),
    ])
    parsed = cleaning.parse_rows(cleaning.distinct_rows(rows))
    found = response_freshness(parsed, rows, dim(spark, [(1, "LIVE", True), (2, "STALL", True), (3, "JUNK", True), (4, "NONE", True), (5, "live", False)]))
    assert {r.symbol: (r.response_id, r.trail_seconds) for r in found.collect()} == {
        "LIVE": (1, 1800), "STALL": (3, 2 * 86400 + 1800), "JUNK": (4, None), "NONE": (None, None),
    }
