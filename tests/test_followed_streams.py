"""Alert changes and silent feeds: against replays in order, in one micro-batch and in several with a stop."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from candlewick.operators.alerts import alerts
from candlewick.operators.feed_silence import silences
from candlewick.operators.indicators import bar_metrics, stage_prices
from candlewick.schemas import BAR_VALUES
from candlewick.sources.tables import read_table

UTC = timezone.utc
START = datetime(2025, 1, 2, 14, 30, tzinfo=UTC)
_LANDED = "response_id long, ticker_id long, response_landed_at timestamp, seq int, fetched_at timestamp, " + ", ".join(
    f"{c} {'long' if c == 'volume' else 'decimal(12,4)'}" for c in BAR_VALUES
)


def bar(hour: int, price: float, volume: int = 1000) -> tuple:
    return (START + timedelta(hours=hour), *[Decimal(str(price)).quantize(Decimal("0.0001"))] * 5, volume)


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def land(vendor, path: str, start, end) -> None:
    """Add the rows that landed in ``[start, end)`` to the landing folder."""
    vendor.where((F.col("landed_at") >= start) & (F.col("landed_at") < end)).coalesce(1).write.mode("append").parquet(path)


def test_silences_equal_a_walk_through_the_sessions(spark, folder):
    calendar = read_table(spark, folder, "session_calendar")
    sessions = sorted((r.open_at, r.close_at) for r in calendar.collect())
    first, last = sessions[0][0], sessions[-1][1]
    limit = timedelta(hours=9)
    # Made-up landings: before the calendar, at an open, at a close, at night, exactly in time, after the calendar.
    landed = {
        1: [first - timedelta(days=3), first, sessions[1][1], sessions[4][0] + timedelta(minutes=7)],
        2: [sessions[0][0], sessions[1][0] + timedelta(hours=2, minutes=30), sessions[9][1] + timedelta(hours=3)],
        3: [sessions[-2][0], last, last + timedelta(days=5)],
        4: [sessions[7][0] + timedelta(microseconds=1)],
    }
    now = last + timedelta(days=6)

    def silent_at(at):
        left = limit
        for start, end in sessions:
            if end - max(start, at) >= left:
                return max(start, at) + left
            left -= max(timedelta(0), end - max(start, at))
        return None

    expected = set()
    for ticker, times in landed.items():
        for at, back in zip(times, [*times[1:], None]):
            silent = silent_at(at)
            if silent and (silent < back if back else silent <= now):
                expected.add((ticker, at.replace(tzinfo=None), silent.replace(tzinfo=None), back and back.replace(tzinfo=None)))
    rows = spark.createDataFrame([(t, at) for t, times in landed.items() for at in times], "ticker_id long, landed_at timestamp")
    clock = spark.createDataFrame([(now,)], "now timestamp")
    assert len(expected) > 3 and {tuple(r) for r in silences(rows, clock, calendar, limit).collect()} == expected
