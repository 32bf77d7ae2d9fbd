"""Each check catches a planted fault and passes clean input."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from builders import START, d, dim, sends, series_bars, stored
from candlewick.operators import quality
from candlewick.operators.indicators import bar_metrics, stage_prices
from pyspark.sql import functions as F

UTC = timezone.utc
T0 = datetime(2025, 3, 3, 14, 30, tzinfo=UTC)


def _bar(row_id, ticker, at, ingested=None, close=d(10)):
    return (row_id, ticker, at, ingested or at + timedelta(minutes=1), close, close, close, close, close, 10)


def test_repeated_keys_and_unknown_refs(spark):
    bars = stored(spark, [_bar(1, 1, T0), _bar(2, 1, T0), _bar(3, 9, T0)])
    tickers = dim(spark, [(1, "AAA", True), (2, "AAA", False), (3, "BBB", False)])
    found = {(r.check_name, r.ticker_id, r.symbol, r.copies) for r in quality.repeated_keys(bars, tickers).collect()}
    assert found == {("bar_key", 1, None, 2), ("symbol", None, "AAA", 2)}
    notices = sends(spark, [(1, 7, T0, "rsi_overbought", T0, "email"), (2, 3, None, "x", T0, "chat")])
    refs = {tuple(r) for r in quality.unknown_ticker_refs({"stored_bars": bars, "alert_sends": notices}, tickers).collect()}
    assert refs == {("stored_bars", 9, 1), ("alert_sends", 7, 1)}


def test_alert_types_rsi_range_and_not_null(spark):
    # Made-up notices with misspelled alert types, for this test.
    notices = sends(spark, [
        (1, 1, T0, "rsi_overbought", T0, "email"),
        (2, 1, T0, "RSI_OVERBOUGHT", T0, "email"),
        (3, 1, T0, "volume spike", T0, "email"),
        (4, 1, None, None, T0, "email"),
    ])
    assert {r.send_id for r in quality.unaccepted_alert_types(notices).collect()} == {2, 3}
    rsi = spark.createDataFrame(
        [(1, T0, d("-0.01")), (2, T0, d("100.01")), (3, T0, d(0)), (4, T0, d(100)), (5, T0, None)],
        "ticker_id long, fetched_at timestamp, rsi_14 decimal(6,2)",
    )
    assert {r.ticker_id for r in quality.rsi_out_of_range(rsi).collect()} == {1, 2}


def _faulty_metrics(spark):
    """Metrics of 30 bars, with faults planted in five of them for this test."""
    metrics = bar_metrics(stage_prices(series_bars(spark, [100 + i % 7 for i in range(30)])))
    at = {name: F.col("fetched_at") == F.lit(START + timedelta(hours=hour)) for name, hour in
          (("ticker_id", 3), ("adj_close", 4), ("rsi_14", 5))}
    for name, planted in at.items():
        metrics = metrics.withColumn(name, F.when(~planted, F.col(name)))
    out_of_range = F.col("volume") < 0
    for hour in (6, 7):
        out_of_range = out_of_range | (F.col("fetched_at") == F.lit(START + timedelta(hours=hour)))
    return metrics.withColumn("rsi_14", F.when(out_of_range, F.lit(d("100.01"))).otherwise(F.col("rsi_14")))


def test_not_null_counts_name_the_faulty_columns(spark):
    counts = {(r.mart, r.column_name): r.violations for r in quality.mart_not_null(_faulty_metrics(spark)).collect()}
    assert counts == {
        ("price", "ticker_id"): 1, ("price", "fetched_at"): 0, ("price", "adj_close"): 1,
        ("indicator", "ticker_id"): 1, ("indicator", "fetched_at"): 0, ("indicator", "rsi_14"): 1,
    }


def test_quality_report_counts_planted_faults_in_one_pass(spark):
    bars = stored(spark, [_bar(1, 1, T0), _bar(2, 1, T0), _bar(3, 9, T0), _bar(4, 9, T0 + timedelta(hours=1))])
    tickers = dim(spark, [(1, "AAA", True), (2, "AAA", False), (3, "BBB", False)])
    report = quality.quality_report(bars, tickers, _faulty_metrics(spark))
    assert {r.check_name: r.violations for r in report.collect()} == {
        "price_ticker_id_not_null": 1, "price_fetched_at_not_null": 0, "price_adj_close_not_null": 1,
        "indicator_ticker_id_not_null": 1, "indicator_fetched_at_not_null": 0, "indicator_rsi_14_not_null": 1,
        "alert_type_accepted": 0, "rsi_14_in_range": 2,
        "bar_key_unique": 1, "symbol_unique": 1, "bar_ticker_known": 2,
    }
    once = bar_metrics(stage_prices(bars))._jdf.queryExecution().optimizedPlan().toString().count("Window [")
    whole = quality.quality_report(bars, tickers, bar_metrics(stage_prices(bars)))
    assert 0 < whole._jdf.queryExecution().optimizedPlan().toString().count("Window [") <= once


def test_stale_tickers_and_arrival_lag(spark):
    bars = stored(spark, [
        _bar(1, 1, T0, T0 + timedelta(days=1)),
        _bar(2, 2, T0, T0 - timedelta(seconds=90, microseconds=500000)),
    ])
    tickers = dim(spark, [(1, "AAA", True), (2, "BBB", True), (3, "CCC", True), (4, "DDD", False)])
    stale = {r.ticker_id for r in quality.stale_tickers(tickers, bars, T0 + timedelta(days=3), timedelta(days=1)).collect()}
    assert stale == {1, 2, 3}
    lags = {r.ticker_id: r.lag_seconds for r in quality.arrival_lag(bars).collect()}
    assert lags == {1: 86400, 2: -90}
