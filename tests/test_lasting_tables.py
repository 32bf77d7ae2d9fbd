"""Jobs go on from the tables that earlier runs left, and write no more than they change."""

from __future__ import annotations

from datetime import datetime, timezone

from builders import series_bars
from candlewick.plans import loads, marts
from candlewick.plans.storage import current_mart
from candlewick.schemas import BAR_COLUMNS, BAR_KEY
from candlewick.sources.bar_store import MonthTable, month_label
from candlewick.sources.tables import read_table

VALUES = [c for c in BAR_COLUMNS if c != "ingested_at"]


def _rows(df, columns=VALUES):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_a_load_writes_only_the_months_it_changes(spark, data_root, scratch):
    base = str(data_root / "sf0.001")
    path = f"{scratch}/bars"
    first = _rows(loads.ingest_landed_bars(spark, base, path))
    stored = read_table(spark, base, "stored_bars")
    old = set(_rows(stored))
    changed = {r[1].strftime("%Y_%m") for r in first if r not in old}
    months = {r[0] for r in stored.select(month_label(stored.fetched_at)).distinct().collect()}
    table = MonthTable(spark, path)
    assert set(table.written_months()) == changed and changed < months
    assert old <= set(first) and len({r[:2] for r in first}) == len(first)

    # The same landings again change nothing, and corrections go into the same table.
    assert _rows(loads.ingest_landed_bars(spark, base, path)) == first
    corrected = loads.upsert_late_bars(spark, base, path)
    assert _rows(corrected) == _rows(loads.upsert_late_bars(spark, base))
    assert corrected.select(*BAR_KEY).distinct().count() == corrected.count() >= len(first)


def test_range_reads_filter_the_stored_files(spark, data_root, scratch):
    base = str(data_root / "sf0.001")
    start, end = datetime(2025, 4, 20, tzinfo=timezone.utc), datetime(2025, 5, 2, tzinfo=timezone.utc)
    ranged = loads.read_bar_range(spark, base, start, end)
    assert "GreaterThanOrEqual(fetched_at" in ranged._jdf.queryExecution().executedPlan().toString()
    inside = read_table(spark, base, "stored_bars").where("fetched_at >= '2025-04-20' AND fetched_at < '2025-05-02'")
    assert _rows(ranged) == _rows(inside) != []


def test_a_new_build_replaces_the_mart(spark, scratch):
    first = marts.refresh_from_bars(series_bars(spark, [100 + i % 5 for i in range(40)]), scratch)["prices"]
    marts.refresh_from_bars(series_bars(spark, [200, 201, 202]), scratch)
    now = current_mart(spark, scratch, "fact_prices")
    assert [int(r.adj_close) for r in now.orderBy("fetched_at").collect()] == [200, 201, 202]
    # Prices that never fall have an RSI of 100.
    assert [r.alert_type for r in current_mart(spark, scratch, "fact_alerts").collect()] == ["rsi_overbought"] * 3
    assert {r.violations for r in current_mart(spark, scratch, "check_report").collect()} == {0}
    assert first.count() == 40, "a reader of the earlier build is not disturbed"
