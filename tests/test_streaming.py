"""The load stream over several landed files, stopped and resumed, equals the batch load."""

from __future__ import annotations

from pyspark.sql import functions as F

from candlewick.operators import cleaning
from candlewick.operators.alerts import alerts
from candlewick.operators.indicators import bar_metrics, indicator_mart, stage_prices
from candlewick.plans.loads import run_load
from candlewick.schemas import BAR_COLUMNS, BAR_KEY, INDICATOR_MART
from candlewick.sources.bar_store import MonthTable
from candlewick.sources.tables import read_table
from candlewick.streaming.ingest_stream import StreamTargets, process_batch, start_load_stream, stream_alerts


def _land(vendor, landing, cut_points):
    """Write landed rows as files in landing order, one per landed_at slice."""
    bounds = [None, *cut_points, None]
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = vendor
        if lo is not None:
            part = part.where(F.col("landed_at") >= F.lit(lo))
        if hi is not None:
            part = part.where(F.col("landed_at") < F.lit(hi))
        part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/tmp-{i}")
        src = next(p for p in __import__("os").listdir(f"{landing}/tmp-{i}") if p.endswith(".parquet"))
        __import__("shutil").copyfile(f"{landing}/tmp-{i}/{src}", f"{landing}/in/vendor_bars-{i:03d}.parquet")


def test_stream_with_restart_equals_batch(spark, data_root, scratch):
    import os

    base = str(data_root / "sf0.001")
    vendor = read_table(spark, base, "vendor_bars")
    tickers = read_table(spark, base, "ticker_dim")
    stored_bars = read_table(spark, base, "stored_bars")
    landed = sorted({r[0] for r in vendor.select("landed_at").distinct().collect()})
    cuts = [landed[len(landed) // 3], landed[2 * len(landed) // 3]]
    landing = f"{scratch}/landing"
    os.makedirs(f"{landing}/in")
    _land(vendor, landing, cuts[:1])

    store = MonthTable(spark, f"{scratch}/bars")
    store.write_all(stored_bars)
    mart = MonthTable(spark, f"{scratch}/indicators", INDICATOR_MART, track_latest=False)
    mart.write_all(indicator_mart(bar_metrics(stage_prices(stored_bars))))
    targets = StreamTargets(store, f"{scratch}/epochs", mart, f"{scratch}/alerts")
    first = start_load_stream(spark, f"{landing}/in", tickers, targets, f"{scratch}/cp", max_files_per_trigger=1)
    first.awaitTermination()
    # New files land after a stop; the restarted stream picks up only those.
    for name in os.listdir(f"{landing}/in"):
        os.remove(f"{landing}/in/{name}")
    _land(vendor, landing, cuts)
    os.remove(f"{landing}/in/vendor_bars-000.parquet")
    second = start_load_stream(spark, f"{landing}/in", tickers, targets, f"{scratch}/cp", max_files_per_trigger=1)
    second.awaitTermination()

    batch_store = MonthTable(spark, f"{scratch}/batch")
    batch_store.write_all(stored_bars)
    parsed = cleaning.parse_rows(cleaning.distinct_rows(vendor))
    outcome = run_load(parsed, tickers, batch_store, f"{scratch}/batch_run")

    def values(df):
        return sorted(tuple(r) for r in df.select(*BAR_KEY, "open", "high", "low", "close", "adj_close", "volume").collect())

    assert values(store.read()) == values(batch_store.read())
    full = bar_metrics(stage_prices(batch_store.read().select(*BAR_COLUMNS)))
    assert sorted(tuple(r) for r in mart.read().drop("month").collect()) == sorted(
        tuple(r) for r in indicator_mart(full).collect()
    )
    expected_alerts = alerts(full).join(outcome["written"].select(*BAR_KEY), BAR_KEY, "left_semi")
    got = stream_alerts(spark, f"{scratch}/alerts")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected_alerts.collect())
    assert got.count() == got.distinct().count()


def _bars(store):
    return sorted(tuple(r) for r in store.read().select(*BAR_KEY, "close", "volume").collect())


def _marks(store):
    return sorted(tuple(r) for r in store.watermarks().collect())


def test_a_repeated_or_interrupted_batch_leaves_the_same_table(spark, data_root, scratch, monkeypatch):
    import os

    base = str(data_root / "sf0.001")
    vendor, tickers = read_table(spark, base, "vendor_bars"), read_table(spark, base, "ticker_dim")
    stores = []
    for name in ("clean", "repeated", "interrupted"):
        store = MonthTable(spark, f"{scratch}/{name}")
        store.write_all(read_table(spark, base, "stored_bars"))
        stores.append((store, StreamTargets(store, f"{scratch}/{name}-epochs")))
    (clean, once), (repeated, twice), (interrupted, stopped) = stores
    process_batch(vendor, 0, tickers, once)
    process_batch(vendor, 0, tickers, twice)
    process_batch(vendor, 0, tickers, twice)

    def stop(rows):
        raise RuntimeError("stopped between the append and the watermarks")

    with monkeypatch.context() as patch:
        patch.setattr(interrupted.latest_times, "advance", stop)
        try:
            process_batch(vendor, 0, tickers, stopped)
        except RuntimeError:
            pass
    process_batch(vendor, 0, tickers, stopped)
    assert _bars(repeated) == _bars(clean) == _bars(interrupted)
    assert _marks(repeated) == _marks(clean) == _marks(interrupted)

    # An empty watermark folder, as a stopped overwrite leaves it, is rebuilt from the bars.
    fresh = MonthTable(spark, f"{scratch}/fresh")
    os.makedirs(f"{scratch}/fresh_watermarks")
    fresh._overwrite_months(fresh._layout(clean.read()), fresh.path)
    assert _marks(fresh) == _marks(clean)
