"""Market-hours and calendar flags around session edges and daylight saving."""

from __future__ import annotations

from datetime import date, datetime, timezone

from candlewick.operators import sessions
from candlewick.schemas import SESSION_CALENDAR

UTC = timezone.utc

CASES = [
    (datetime(2024, 3, 8, 14, 29, 59), False),
    (datetime(2024, 3, 8, 14, 30, 0), True),
    (datetime(2024, 3, 9, 15, 0, 0), False),
    (datetime(2024, 3, 11, 13, 30, 0), True),
    (datetime(2024, 3, 11, 20, 0, 0, 900000), True),
    (datetime(2024, 3, 11, 20, 0, 1), False),
    (datetime(2024, 1, 15, 15, 0, 0), True),
]


def _responses(spark):
    rows = [(i, "AAA", at.replace(tzinfo=UTC)) for i, (at, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "response_id long, symbol string, landed_at timestamp")


def test_market_hours(spark):
    flags = {r.response_id: r.market_open for r in sessions.market_hours_flag(_responses(spark)).collect()}
    assert flags == {i: expected for i, (_, expected) in enumerate(CASES)}


def test_session_flag_uses_calendar(spark):
    calendar = spark.createDataFrame(
        [
            (date(2024, 3, 8), datetime(2024, 3, 8, 14, 30, tzinfo=UTC), datetime(2024, 3, 8, 21, 0, tzinfo=UTC)),
            (date(2024, 3, 11), datetime(2024, 3, 11, 13, 30, tzinfo=UTC), datetime(2024, 3, 11, 17, 0, tzinfo=UTC)),
        ],
        SESSION_CALENDAR,
    )
    flags = {r.response_id: r.in_session for r in sessions.session_flag(_responses(spark), calendar).collect()}
    # 2024-03-11 closes early at 17:00 UTC; 2024-01-15 is a holiday (absent).
    assert flags == {0: False, 1: True, 2: False, 3: True, 4: False, 5: False, 6: False}


def test_missing_session_bars(spark):
    calendar = spark.createDataFrame(
        [(date(2024, 3, 8), datetime(2024, 3, 8, 14, 30, tzinfo=UTC), datetime(2024, 3, 8, 18, 0, tzinfo=UTC))],
        SESSION_CALENDAR,
    )
    bars = spark.createDataFrame(
        [(1, datetime(2024, 3, 8, 14, 30, tzinfo=UTC)), (1, datetime(2024, 3, 8, 17, 30, tzinfo=UTC)),
         (1, datetime(2024, 3, 8, 16, 0, tzinfo=UTC))],
        "ticker_id long, fetched_at timestamp",
    )
    missing = sorted(r.fetched_at.hour for r in sessions.missing_session_bars(bars, calendar).collect())
    assert missing == [15, 16]
