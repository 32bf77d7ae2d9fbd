"""Bar versions, notices as known, symbol suggestions and volume build-ups against plain Python."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from candlewick.operators import cleaning, loading, quality
from candlewick.operators.alerts import alerts
from candlewick.operators.build_ups import volume_build_ups
from candlewick.operators.indicators import bar_metrics, indicator_mart, price_mart, stage_prices
from candlewick.operators.reports import latest_rows, volume_anomalies
from candlewick.operators.suggestions import suggest_symbols
from candlewick.plans import cycles, history
from candlewick.plans.storage import KEPT_BUILDS, mart_table, replace_mart
from candlewick.schemas import BAR_COLUMNS, BAR_VALUES
from candlewick.sources.tables import read_table, subfolders


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def versions(spark, folder):
    return history.bar_versions(spark, folder)


def test_versions_equal_a_replay_of_all_copies(spark, folder, versions):
    parsed = cleaning.parse_rows(cleaning.distinct_rows(read_table(spark, folder, "vendor_bars")))
    landed = loading.resolved_bars(parsed, loading.landed_responses(parsed, read_table(spark, folder, "ticker_dim")))
    copies = defaultdict(list)
    for r in landed.collect():
        copies[r.ticker_id, r.fetched_at].append((r.response_landed_at, 1, r.response_id, r.seq, tuple(r[c] for c in BAR_VALUES)))
    for r in read_table(spark, folder, "stored_bars").collect():
        copies[r.ticker_id, r.fetched_at].append((r.ingested_at, 0, r.id, 0, tuple(r[c] for c in BAR_VALUES)))
    expected = set()
    for key, held in copies.items():
        latest = {copy[0]: copy for copy in sorted(held, key=lambda c: c[:4])}
        kept = []
        for copy in latest.values():
            if not kept or copy[4] != kept[-1][4]:
                kept.append(copy)
        ends = [copy[0] for copy in kept[1:]] + [None]
        expected |= {(*key, n + 1, c[0], end, *c[4], c[2] if c[1] else None) for n, (c, end) in enumerate(zip(kept, ends))}
    assert {tuple(r) for r in versions.collect()} == expected


def test_notices_are_judged_by_what_was_known(spark, folder, versions):
    found = {r.send_id: r for r in history.notices_as_known(spark, folder).collect()}
    notices = read_table(spark, folder, "alert_sends").collect()
    assert found.keys() == {r.send_id for r in notices}
    dated = sorted((r for r in notices if r.fetched_at), key=lambda r: (not found[r.send_id].held_then, r.send_id))
    changed = [r for r in dated if found[r.send_id].held_then != found[r.send_id].held_now]
    for notice in [dated[0], dated[-1], *changed[:2]]:
        for moment, held in ((notice.sent_at, found[notice.send_id].held_then), (None, found[notice.send_id].held_now)):
            valid = F.col("valid_to").isNull() if moment is None else (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))
            table = versions.where((F.col("ticker_id") == notice.ticker_id) & valid).withColumn("ingested_at", F.col("valid_from"))
            raised = alerts(bar_metrics(stage_prices(table.select(*BAR_COLUMNS))))
            same = (F.col("fetched_at") == notice.fetched_at) & (F.col("alert_type") == notice.alert_type)
            assert bool(raised.where(same).count()) == held
    assert not any(found[r.send_id].held_then or found[r.send_id].close_now for r in notices if r.fetched_at is None)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_suggestions_equal_brute_force_edit_distance(spark):
    tickers = [(1, "AAPL", True), (2, "AAP", True), (3, "A", True), (4, "GOOGL", True), (5, "OLD", False), (6, "BRKÄ", True), (7, "AB", True)]
    typed = ["aapl", " AAPL ", "APL", "AAPLE", "PAAL", "OLD", "old", "GOGL", "", "Z", "brkä", "ZZZZZZ", "X" * 5000, "AAPL", "É", "BA"]
    dim = spark.createDataFrame(tickers, "ticker_id long, symbol string, is_active boolean")
    found = suggest_symbols(spark.createDataFrame([(s,) for s in typed + typed], "symbol string"), dim)
    expected = set()
    for symbol in set(typed) - {t[1] for t in tickers}:
        near = [(edits("".join(c.upper() if c < "\x7f" else c for c in symbol.strip()), t[1]), t) for t in tickers if t[2]]
        least = min(near)[0]
        expected |= {(symbol, t[0], t[1], d) for d, t in near if d == least} if least <= 2 else {(symbol, None, None, None)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


def test_build_ups_equal_a_loop_over_bars(spark, folder):
    metrics = bar_metrics(stage_prices(read_table(spark, folder, "stored_bars"))).select("ticker_id", "fetched_at", "volume_zscore").checkpoint()
    series = defaultdict(list)
    for r in metrics.orderBy("ticker_id", "fetched_at").collect():
        series[r.ticker_id].append((r.fetched_at, r.volume_zscore or Decimal(0)))
    expected = set()
    for ticker, bars in series.items():
        s, run = Decimal(0), []
        for at, z in [*bars, (None, Decimal(-(10**9)))]:
            s = max(Decimal(0), s + z - Decimal("0.5"))
            if s > 0:
                run.append((at, s))
                continue
            flagged = [t for t, high in run if high > 5]
            if flagged:
                expected.add((ticker, run[0][0], flagged[0], run[-1][0], len(run), max(h for _, h in run), run[-1][0] == bars[-1][0]))
            run = []
    assert expected and {tuple(r) for r in volume_build_ups(metrics).collect()} == expected


def test_indicator_without_price_is_found(spark, folder):
    metrics = bar_metrics(stage_prices(read_table(spark, folder, "stored_bars")))
    prices, gone = price_mart(metrics), price_mart(metrics).orderBy("ticker_id", "fetched_at").first()
    fewer = prices.where((F.col("ticker_id") != gone.ticker_id) | (F.col("fetched_at") != gone.fetched_at))
    assert [tuple(r) for r in quality.bars_without_price(indicator_mart(metrics), fewer).collect()] == [(gone.ticker_id, gone.fetched_at)]
    assert history.check_indicator_refs(spark, folder).count() == 0


def test_a_plain_read_gives_the_newest_build_and_old_builds_expire(spark, scratch):
    view = mart_table(f"{scratch}/marts", "fact_prices")
    reader = None
    for build in range(1, KEPT_BUILDS + 3):
        replace_mart(spark.range(build).withColumn("build", F.lit(build)), f"{scratch}/marts", "fact_prices")
        if reader is not None:
            assert reader.count() == build - 1
        reader = spark.table(view)
        assert reader.count() == build and reader.select("build").distinct().count() == 1
    assert len(subfolders(spark, f"{scratch}/marts/fact_prices")) == KEPT_BUILDS


def test_published_marts_agree(spark, folder, scratch):
    found = {r.mart: r for r in cycles.publish_marts(spark, folder, f"{scratch}/bars", f"{scratch}/marts").collect()}
    assert found["fact_prices"].row_count == found["fact_indicators"].row_count > 0 and found["fact_alerts"].row_count > 0
    assert {r.unmatched for r in found.values()} == {0}
    again = cycles.publish_marts(spark, folder, f"{scratch}/bars", f"{scratch}/marts").collect()
    assert {r.mart: r for r in again} == found


def test_latest_rows_of_short_and_tied_histories(spark):
    rows = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (2, 5), (3, 4), (3, 4), (3, 4)], "ticker_id long, fetched_at long")
    found = sorted(tuple(r) for r in latest_rows(rows, 2).collect())
    assert found == [(1, 2), (1, 3), (2, 5), (3, 4), (3, 4)]


def test_only_volumes_far_above_normal_are_anomalies(spark):
    rows = [(1, 1, 10, 5, 3.0), (1, 2, 11, 90, 3.0001), (1, 3, 12, 1, -9.0), (2, 1, 13, 7, None), (3, 1, 14, 80, 4.0)]
    metrics = spark.createDataFrame(rows, "ticker_id long, fetched_at long, adj_close long, volume long, volume_zscore double")
    known = spark.createDataFrame([(1, "A"), (2, "B")], "ticker_id long, symbol string")
    found = sorted(tuple(r) for r in volume_anomalies(metrics, known).collect())
    assert found == [(1, "A", 2, 11, 90, 3.0001), (3, None, 1, 14, 80, 4.0)]
