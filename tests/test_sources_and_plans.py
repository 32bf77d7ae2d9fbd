"""Landed JSON envelopes, model publishing and the shape of the main plans."""

from __future__ import annotations

import io
import json
from contextlib import redirect_stdout

from builders import series_bars
from candlewick.operators.alerts import alerts
from candlewick.operators.indicators import bar_metrics, indicator_mart, stage_prices
from candlewick.plans.storage import publish_model
from candlewick.sources.bar_store import MonthTable
from candlewick.sources.landed import read_landed_json


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_read_landed_json(spark, scratch):
    # Made-up vendor envelopes for this test; one price is deliberately junk.
    envelopes = [
        {"response_id": 7, "symbol": "AAA", "landed_at": "2025-05-04T14:01:35Z",
         "values": [
             {"datetime": "2025-05-04 12:30:00", "open": "1.00000", "high": "1", "low": "1", "close": "1", "volume": "10"},
             {"datetime": "2025-05-04 13:30:00", "open": "abc", "high": "1", "low": "1", "close": "1", "volume": None},
         ]},
        {"response_id": 8, "symbol": "BBB", "landed_at": "2025-05-04T15:00:00Z", "values": []},
    ]
    with open(f"{scratch}/landed.json", "w") as out:
        out.write("\n".join(json.dumps(e) for e in envelopes))
    rows = read_landed_json(spark, f"{scratch}/landed.json").collect()
    assert [(r.response_id, r.seq, r.symbol, r.open) for r in rows] == [(7, 0, "AAA", "1.00000"), (7, 1, "AAA", "abc")]
    assert rows[0].landed_at.hour == 14


def test_publish_model_as_view_and_table(spark, scratch):
    df = series_bars(spark, [1, 2, 3])
    assert publish_model(df, "bars_view", "view").count() == 3
    assert spark.table("bars_view").count() == 3
    assert publish_model(df, "bars", "table", scratch).count() == 3


def test_indicator_plan_has_one_window_exchange_and_no_python(spark):
    staged = stage_prices(series_bars(spark, [100 + i % 7 for i in range(60)]))
    plan = _plan(alerts(bar_metrics(staged)).unionByName(alerts(bar_metrics(staged)).limit(0)))
    single = _plan(indicator_mart(bar_metrics(staged)))
    assert single.count("hashpartitioning(ticker_id#") >= 1
    chunk_exchanges = [line for line in single.splitlines() if "Exchange" in line or "hashpartitioning" in line]
    assert sum("_chunk" in line for line in chunk_exchanges) == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_range_reads_prune_months(spark, scratch):
    from datetime import datetime, timezone

    store = MonthTable(spark, f"{scratch}/bars")
    store.write_all(series_bars(spark, [1] * 5))
    plan = _plan(store.read_range(datetime(2025, 1, 1, tzinfo=timezone.utc), datetime(2025, 2, 1, tzinfo=timezone.utc)))
    assert "PartitionFilters: [isnotnull(month" in plan
    assert "2025_01" in plan
