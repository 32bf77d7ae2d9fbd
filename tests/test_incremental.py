"""Incremental indicator rows equal a full rebuild, also after an outage."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from builders import series_bars
from candlewick.operators.indicators import bar_metrics, indicator_mart, stage_prices
from candlewick.plans.loads import affected_metrics
from candlewick.schemas import BAR_COLUMNS
from candlewick.sources.bar_store import MonthTable

UTC = timezone.utc


def test_affected_rows_equal_full_rebuild(spark, scratch):
    # Ticker 1 trades through spring; ticker 2 stops in January (an outage) and
    # resumes in May, so its context lies months before the new bars.
    one = series_bars(spark, [100 + (i % 17) for i in range(120)], ticker_id=1,
                      start=datetime(2025, 3, 20, 14, 30, tzinfo=UTC))
    two_old = series_bars(spark, [50 + (i % 9) for i in range(60)], ticker_id=2,
                          start=datetime(2025, 1, 6, 14, 30, tzinfo=UTC))
    two_new = series_bars(spark, [55 + (i % 4) for i in range(10)], ticker_id=2,
                          start=datetime(2025, 5, 5, 14, 30, tzinfo=UTC))
    one_new = series_bars(spark, [99, 101, 98], ticker_id=1,
                          start=datetime(2025, 5, 5, 14, 30, tzinfo=UTC) + timedelta(days=3))
    store = MonthTable(spark, f"{scratch}/bars")
    store.write_all(one.unionByName(two_old))
    written = two_new.unionByName(one_new).select(*BAR_COLUMNS)
    store.merge(written, f"{scratch}/stage")
    got = indicator_mart(affected_metrics(store, written))
    full = indicator_mart(bar_metrics(stage_prices(store.read().select(*BAR_COLUMNS))))
    cut = written.groupBy("ticker_id").agg({"fetched_at": "min"}).withColumnRenamed("min(fetched_at)", "f")
    expected = full.join(cut, "ticker_id").where("fetched_at >= f").drop("f")
    assert got.count() == 13
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())
    marks = {r.ticker_id: r.watermark for r in store.watermarks().collect()}
    assert marks[2] == datetime(2025, 5, 5, 23, 30)
