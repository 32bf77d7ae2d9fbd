"""Jobs that change a lasting bar table: their reports, and that a second run changes nothing."""

from __future__ import annotations

import pytest

from candlewick.operators.sessions import expected_bar_starts
from candlewick.plans import cycles, loads
from candlewick.plans.storage import current_mart
from candlewick.schemas import BAR_KEY, BAR_VALUES


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


def values(df):
    return sorted(map(repr, df.select(*BAR_KEY, *BAR_VALUES).collect()))


def test_watchlist_cycle(spark, folder, scratch):
    plan = {r.symbol: r for r in loads.fetch_plan(spark, folder).collect()}
    summary = loads.ingest_run_summary(spark, folder).collect()
    first = cycles.watchlist_cycle(spark, folder, f"{scratch}/bars", f"{scratch}/marts").collect()
    assert {r.symbol for r in first} == set(plan) and len(first) == len(plan)
    for r in first:
        own = [s for s in summary if s.symbol == r.symbol]
        assert (r.ticker_id, r.responses) == (plan[r.symbol].ticker_id, len(own))
        assert r.rows_upserted == sum(s.rows_upserted for s in own)
        assert r.new_high_ts == max((s.new_high_ts for s in own if s.new_high_ts), default=None)
        assert r.status == ("rejected" if r.ticker_id is None else "success")
    assert current_mart(spark, f"{scratch}/marts", "fact_alerts").count() > 0
    again = cycles.watchlist_cycle(spark, folder, f"{scratch}/bars", f"{scratch}/marts").collect()
    assert all(r.rows_upserted == 0 and r.new_high_ts is None for r in again)


def test_correction_cycle(spark, folder, scratch):
    changes = cycles.correction_cycle(spark, folder, f"{scratch}/bars", f"{scratch}/marts").collect()
    assert values(loads.open_bar_table(spark, folder, f"{scratch}/bars").read()) == values(
        loads.upsert_late_bars(spark, folder))

    def alert_rows(df):
        return {(r.ticker_id, r.fetched_at, r.alert_type): r.metric_value for r in df.collect()}

    old = alert_rows(loads.hourly_market_cycle(spark, folder, marts=f"{scratch}/strict"))
    new = alert_rows(current_mart(spark, f"{scratch}/marts", "fact_alerts"))
    expected = {(*k, "withdrawn", old[k], None) for k in old.keys() - new.keys()}
    expected |= {(*k, "raised", None, new[k]) for k in new.keys() - old.keys()}
    expected |= {(*k, "revised", old[k], new[k]) for k in old.keys() & new.keys() if old[k] != new[k]}
    assert expected and {tuple(r) for r in changes} == expected and len(changes) == len(expected)
    assert cycles.correction_cycle(spark, folder, f"{scratch}/bars", f"{scratch}/marts").count() == 0


def test_backfill_gaps(spark, folder, scratch):
    loaded = loads.ingest_landed_bars(spark, folder)
    before = set(values(loaded))
    keys = {(r.ticker_id, r.fetched_at) for r in loaded.collect()}
    gaps = cycles.backfill_gaps(spark, folder, f"{scratch}/bars").collect()
    active = {r.ticker_id for r in spark.read.parquet(f"{folder}/ticker_dim.parquet").where("is_active").collect()}
    slots = sorted(
        r.slot for r in expected_bar_starts(
            spark.read.parquet(f"{folder}/session_calendar.parquet")).collect()
    )
    upserted = {(r.ticker_id, r.fetched_at) for r in loads.upsert_late_bars(spark, folder).collect()}
    expected = {}
    for ticker in active & {t for t, _ in keys}:
        times = [at for t, at in keys if t == ticker]
        run = []
        for at in [*(s for s in slots if min(times) <= s <= max(times)), None]:
            if at is not None and (ticker, at) not in keys:
                run.append(at)
            elif run:
                expected[ticker, run[0]] = (run[-1], len(run), sum((ticker, x) in upserted for x in run))
                run = []
    assert {(g.ticker_id, g.gap_start): (g.gap_end, g.missing_bars, g.restored_bars) for g in gaps} == expected
    restored = sum(g.restored_bars for g in gaps)
    after = values(loads.open_bar_table(spark, folder, f"{scratch}/bars").read())
    assert restored > 0 and before <= set(after) and len(after) == len(keys) + restored
    assert sum(g.restored_bars for g in cycles.backfill_gaps(spark, folder, f"{scratch}/bars").collect()) == 0


def test_corrections_survive_a_stop_after_the_write(spark, folder, scratch, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped before the marts were rebuilt")

    with monkeypatch.context() as patch:
        patch.setattr(cycles, "refresh_from_bars", stop)
        with pytest.raises(RuntimeError):
            cycles.correction_cycle(spark, folder, f"{scratch}/stopped", f"{scratch}/marts")
    resumed = cycles.correction_cycle(spark, folder, f"{scratch}/stopped", f"{scratch}/marts").collect()
    clean = cycles.correction_cycle(spark, folder, f"{scratch}/clean", f"{scratch}/marts").collect()
    assert clean and sorted(resumed, key=str) == sorted(clean, key=str)


def test_watchers_are_told_once_when_an_alert_begins(spark, folder, scratch, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped before anyone was told")

    with monkeypatch.context() as patch:
        patch.setattr(cycles, "refresh_from_bars", stop)
        with pytest.raises(RuntimeError):
            cycles.notify_watchers(spark, folder, f"{scratch}/bars", f"{scratch}/marts")
    notices = cycles.notify_watchers(spark, folder, f"{scratch}/bars", f"{scratch}/marts").collect()

    held = {(r.ticker_id, r.fetched_at) for r in spark.read.parquet(f"{folder}/stored_bars.parquet").collect()}
    series = {}
    for r in current_mart(spark, f"{scratch}/marts", "fact_prices").select(*BAR_KEY).orderBy(*BAR_KEY).collect():
        series.setdefault(r.ticker_id, []).append(r.fetched_at)
    raised = {(r.ticker_id, r.fetched_at, r.alert_type): (r.metric_value, r.threshold) for r in current_mart(spark, f"{scratch}/marts", "fact_alerts").collect()}
    sent = {(r.ticker_id, r.fetched_at, r.alert_type) for r in spark.read.parquet(f"{folder}/alert_sends.parquet").collect()}
    known = {r.symbol: r.ticker_id for r in spark.read.parquet(f"{folder}/ticker_dim.parquet").where("is_active").collect()}
    lists = spark.read.parquet(f"{folder}/watchlists.parquet").collect()
    watched = {(r.owner, s) for r in lists if r.owner is not None for s in (r.symbols or "").split(",") if s in known}
    before = {(t, at): earlier for t, times in series.items() for earlier, at in zip([None, *times], times)}
    expected = {
        (owner, t, symbol, kind, at, *figures)
        for (t, at, kind), figures in raised.items()
        if (t, before[t, at], kind) not in raised and (t, at) not in held and (t, at, kind) not in sent
        for owner, symbol in watched if known[symbol] == t
    }
    assert expected and len(notices) == len(expected) and {tuple(r) for r in notices} == expected
    assert cycles.notify_watchers(spark, folder, f"{scratch}/bars", f"{scratch}/marts").count() == 0
