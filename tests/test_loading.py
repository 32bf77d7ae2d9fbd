"""Strict and upsert loads against a sequential loader, plus edge cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from builders import d, dim, stored, vendor
from candlewick.operators import cleaning, loading
from candlewick.plans.loads import run_load
from candlewick.schemas import BAR_COLUMNS
from candlewick.sources.bar_store import MonthTable
from candlewick.sources.tables import read_table
from sequential_load import replay

UTC = timezone.utc
T0 = datetime(2025, 5, 4, 13, 30, tzinfo=UTC)


def _as_dicts(df):
    return [r.asDict() for r in df.collect()]


def _load(spark, vendor_df, dim_df, stored_df, scratch, policy="strict"):
    store = MonthTable(spark, f"{scratch}/bars")
    store.write_all(stored_df)
    parsed = cleaning.parse_rows(cleaning.distinct_rows(vendor_df))
    outcome = run_load(parsed, dim_df, store, f"{scratch}/run", policy)
    return store, outcome


def _table(store):
    return {
        (r.ticker_id, r.fetched_at): (r.open, r.high, r.low, r.close, r.adj_close, r.volume)
        for r in store.read().collect()
    }


@pytest.mark.parametrize("policy", ["strict", "upsert"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_load_matches_sequential_loader(spark, data_root, scratch, policy, folder):
    base = str(data_root / folder)
    v, t, s = (read_table(spark, base, n) for n in ("vendor_bars", "ticker_dim", "stored_bars"))
    expected, expected_summary = replay(_as_dicts(v), _as_dicts(t), _as_dicts(s), policy)
    store, outcome = _load(spark, v, t, s, scratch, policy)
    assert _table(store) == expected
    if policy == "strict":
        got = {r.response_id: tuple(r) for r in outcome["summary"].collect()}
        assert got == expected_summary


def _bar(rid, seq, symbol, at, close, volume="100", landed=T0):
    text = at if isinstance(at, str) else at.strftime("%Y-%m-%d %H:%M:%S")
    return (rid, seq, symbol, landed, text, close, close, close, close, volume)


def test_landed_rows_move_once_to_meet_their_tickers(spark, data_root):
    vendor_df, dim_df = (read_table(spark, f"{data_root}/sf0.001", name) for name in ("vendor_bars", "ticker_dim"))
    parsed = cleaning.parse_rows(cleaning.distinct_rows(vendor_df))
    found = loading.resolved_bars(loading.with_tickers(parsed, dim_df))
    joined = loading.resolved_bars(parsed, loading.landed_responses(parsed, dim_df))
    columns = ["response_id", "seq", "ticker_id", "fetched_at", "response_landed_at", "close", "volume"]
    rows = [sorted(map(tuple, df.select(columns).collect())) for df in (found, joined)]
    assert rows[0] and rows[0] == rows[1]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(response_id") == 1


def test_watermark_policies(spark, scratch):
    stored_df = stored(spark, [(1, 1, T0 + timedelta(hours=1), T0, d(10), d(10), d(10), d(10), d(10), 5)])
    landed = vendor(spark, [
        _bar(1, 0, "AAA", T0, "9.5"),
        _bar(1, 1, "AAA", T0 + timedelta(hours=1), "9.9"),
        _bar(1, 2, "AAA", T0 + timedelta(hours=2), "11"),
    ])
    tickers = dim(spark, [(1, "AAA", True)])
    strict_store, _ = _load(spark, landed, tickers, stored_df, f"{scratch}/s")
    assert sorted(k[1].hour for k in _table(strict_store)) == [14, 15]
    assert _table(strict_store)[(1, datetime(2025, 5, 4, 14, 30))][3] == d(10)
    upsert_store, _ = _load(spark, landed, tickers, stored_df, f"{scratch}/u", "upsert")
    table = _table(upsert_store)
    assert sorted(k[1].hour for k in table) == [13, 14, 15]
    assert table[(1, datetime(2025, 5, 4, 14, 30))][3] == d("9.9")


def test_duplicates_rejects_and_dirty_values(spark, scratch):
    # Made-up landed rows with deliberately corrupted values, for this test.
    at = T0 + timedelta(hours=3)
    landed = vendor(spark, [
        _bar(1, 0, "AAA", at, "10", "abc"),
        _bar(1, 1, "AAA", at, "11", "12.7"),
        _bar(1, 1, "AAA", at, "11", "12.7"),  # the same row delivered twice
        _bar(1, 2, "AAA", T0 + timedelta(hours=4), "NaN"),
        _bar(1, 3, "AAA", "2025-05-04 09:30:00-04:00", "12", "-5"),
        _bar(2, 0, "aaa", at, "10"),
        _bar(3, 0, "OLD", at, "10"),
    ])
    tickers = dim(spark, [(1, "AAA", True), (2, "OLD", False)])
    store, outcome = _load(spark, landed, tickers, stored(spark, []), scratch)
    table = _table(store)
    assert table == {
        (1, datetime(2025, 5, 4, 16, 30)): (d(11), d(11), d(11), d(11), d(11), 12),
        (1, datetime(2025, 5, 4, 13, 30)): (d(12), d(12), d(12), d(12), d(12), -5),
    }
    summary = {r.response_id: r for r in outcome["summary"].collect()}
    assert summary[1].rows_upserted == 3 and summary[1].status == "success"
    assert summary[2].status == summary[3].status == "rejected"
    reasons = {r.response_id: r.reason for r in outcome["rejected"].collect()}
    assert reasons == {2: "unknown", 3: "inactive"}


def test_replay_and_empty_batch_change_nothing(spark, data_root, scratch):
    base = str(data_root / "sf0.001")
    v, t, s = (read_table(spark, base, n) for n in ("vendor_bars", "ticker_dim", "stored_bars"))
    store, first = _load(spark, v, t, s, f"{scratch}/a")
    before = sorted(tuple(r) for r in store.read().collect())
    parsed = cleaning.parse_rows(cleaning.distinct_rows(v))
    again = run_load(parsed, t, store, f"{scratch}/b")
    assert again["months"] == [] and again["written"].count() == 0
    assert sorted(tuple(r) for r in store.read().collect()) == before
    empty = run_load(parsed.limit(0), t, store, f"{scratch}/c")
    assert empty["months"] == []
    upsert_store, _ = _load(spark, v, t, s, f"{scratch}/d", "upsert")
    upsert_before = sorted(tuple(r) for r in upsert_store.read().collect())
    again = run_load(parsed, t, upsert_store, f"{scratch}/e", "upsert")
    assert again["months"] == []
    assert sorted(tuple(r) for r in upsert_store.read().collect()) == upsert_before


def test_month_layout_and_range_reads(spark, scratch):
    edge = [
        (1, 1, datetime(2025, 4, 30, 23, 59, 59, tzinfo=UTC), T0, d(1), d(1), d(1), d(1), d(1), 1),
        (2, 1, datetime(2025, 5, 1, 0, 0, 0, tzinfo=UTC), T0, d(1), d(1), d(1), d(1), d(1), 1),
        (3, 1, datetime(2025, 6, 3, 0, 0, 0, tzinfo=UTC), T0, d(1), d(1), d(1), d(1), d(1), 1),
    ]
    store = MonthTable(spark, f"{scratch}/bars")
    store.write_all(stored(spark, edge))
    months = {r.fetched_at.day: r.month for r in store.read().collect()}
    assert months == {30: "2025_04", 1: "2025_05", 3: "2025_06"}
    window = store.read_range(datetime(2025, 5, 1, tzinfo=UTC), datetime(2025, 6, 1, tzinfo=UTC))
    assert [r.fetched_at.day for r in window.collect()] == [1]
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "month" in plan
    # Rewriting May leaves April and June files untouched.
    april = sorted(p.name for p in (__import__("pathlib").Path(scratch) / "bars" / "month=2025_04").iterdir())
    later = stored(spark, [(4, 1, datetime(2025, 5, 2, tzinfo=UTC), T0, d(2), d(2), d(2), d(2), d(2), 2)])
    assert store.merge(later.select(*BAR_COLUMNS), f"{scratch}/stage") == ["2025_05"]
    assert sorted(p.name for p in (__import__("pathlib").Path(scratch) / "bars" / "month=2025_04").iterdir()) == april
    assert store.read().count() == 4


def test_last_write_wins_prefers_latest_landing(spark):
    at = T0 + timedelta(hours=2)
    landed = vendor(spark, [
        _bar(5, 0, "AAA", at, "10", landed=T0 + timedelta(hours=3)),
        _bar(6, 7, "AAA", at, "11", landed=T0 + timedelta(hours=4)),
        _bar(7, 1, "AAA", at, "12", landed=T0 + timedelta(hours=4)),
        _bar(7, 2, "AAA", at, "13", landed=T0 + timedelta(hours=4)),
    ])
    parsed = cleaning.parse_rows(cleaning.distinct_rows(landed))
    responses = loading.landed_responses(parsed, dim(spark, [(1, "AAA", True)]))
    [row] = loading.last_write_wins(loading.resolved_bars(parsed, responses)).collect()
    assert (row.close, row.response_id) == (d(13), 7)


def test_append_new_skips_keys_already_held(spark, scratch):
    first = [(1, 1, datetime(2025, 5, 2, tzinfo=UTC), T0, d(1), d(1), d(1), d(1), d(1), 1)]
    store = MonthTable(spark, f"{scratch}/bars")
    store.write_all(stored(spark, first))
    rows = stored(spark, [
        (2, 1, datetime(2025, 5, 3, tzinfo=UTC), T0, d(2), d(2), d(2), d(2), d(2), 2),
        (3, 1, datetime(2025, 6, 3, tzinfo=UTC), T0, d(3), d(3), d(3), d(3), d(3), 3),
    ]).select(*BAR_COLUMNS)
    assert store.append_new(rows, f"{scratch}/a") == ["2025_05", "2025_06"]
    store.append_new(rows, f"{scratch}/b")
    assert store.read().count() == 3
    marks = {r.ticker_id: r.watermark for r in store.watermarks().collect()}
    assert marks == {1: datetime(2025, 6, 3)}


def test_selected_symbols_print_one_summary_each(spark, data_root, capsys):
    import json

    from candlewick.plans.loads import ingest_selected_symbols

    base = str(data_root / "sf0.001")
    symbols = [r.symbol for r in read_table(spark, base, "ticker_dim").limit(1).collect()] + ["NOPE"]
    bars = ingest_selected_symbols(spark, base, symbols)
    lines = [json.loads(x) for x in capsys.readouterr().out.splitlines() if x.startswith("{")]
    by_symbol = {x["symbol"]: x for x in lines}
    assert set(by_symbol) == set(symbols) and len(lines) == len(symbols)
    assert by_symbol["NOPE"]["status"] == "no_data"
    assert by_symbol[symbols[0]]["status"] == "success"
    stored_ids = {r.ticker_id for r in read_table(spark, base, "stored_bars").select("ticker_id").distinct().collect()}
    chosen = read_table(spark, base, "ticker_dim").where(f"symbol = '{symbols[0]}'").first().ticker_id
    assert {r.ticker_id for r in bars.select("ticker_id").distinct().collect()} <= stored_ids | {chosen}
