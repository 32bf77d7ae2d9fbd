"""Tickers whose landings stop while the market is open.

Silence is measured in open-market time: nights, weekends and holidays stand still.
Every instant is placed on a clock that runs only during sessions; the instant at
which a landing has been followed by too long a silence is then a sum on that clock,
read back through the calendar. The calendar has one row per trading day and does
not grow with the data, so both lookups are joins with a small table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.sequence import day_bucket, running_max_before

_HOUR = 3_600_000_000  # microseconds


def _market_clock(calendar: DataFrame) -> DataFrame:
    """Sessions in microseconds, with the open time of all sessions before each (``_before``)."""
    order = Window.orderBy("open_at")
    sessions = calendar.select(
        "open_at", F.unix_micros("open_at").alias("_open"), (F.unix_micros("close_at") - F.unix_micros("open_at")).alias("_length")
    )
    earlier = F.sum("_length").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return sessions.select("*", F.coalesce(earlier, F.lit(0)).alias("_before"), F.lead("open_at").over(order).alias("_next"))


def with_silent_at(landings: DataFrame, calendar: DataFrame, max_silence: timedelta) -> DataFrame:
    """Add ``silent_at``: when the market has been open for ``max_silence`` since ``last_landed_at``.

    Landings for which the calendar ends before that are left out.
    """
    clock = _market_clock(calendar)
    until = F.greatest(F.to_date("open_at"), F.date_sub(F.to_date(F.coalesce("_next", "open_at")), 1))
    days = clock.select("_open", "_length", "_before", F.explode(F.sequence(F.to_date("open_at"), until)).alias("_day"))
    into = F.greatest(F.lit(0), F.least(F.col("_length"), F.unix_micros("last_landed_at") - F.col("_open")))
    due = F.coalesce(F.col("_before") + into, F.lit(0)) + F.lit(max_silence // timedelta(microseconds=1))
    placed = landings.withColumn("_day", F.to_date("last_landed_at")).join(F.broadcast(days), "_day", "left").select(
        *landings.columns, due.alias("_due")
    )
    hours = F.explode(F.sequence(F.floor(F.col("_before") / _HOUR), F.floor((F.col("_before") + F.col("_length") - 1) / _HOUR)))
    marks = clock.where("_length > 0").select("_open", "_length", "_before", hours.alias("_hour"))
    reached = placed.withColumn("_hour", F.floor((F.col("_due") - 1) / _HOUR)).join(F.broadcast(marks), "_hour")
    return (
        reached.where("_due > _before AND _due <= _before + _length")
        .select(*landings.columns, F.timestamp_micros(F.col("_open") + F.col("_due") - F.col("_before")).alias("silent_at"))
        # A landing after the last session lies on no day of the clock and seems to come first.
        .where("silent_at > last_landed_at")
    )


def silences(landings: DataFrame, clock: DataFrame, calendar: DataFrame, max_silence: timedelta) -> DataFrame:
    """Landings after which a ticker was silent for ``max_silence`` of open market.

    ``landings`` has distinct ``ticker_id`` and ``landed_at``; ``clock`` one row with the
    time up to which the feed was watched (``now``). ``back_at`` is the next landing, null
    while the ticker is still silent. A landing exactly at ``silent_at`` is in time.
    """
    followed = running_max_before(landings, ["ticker_id"], ["landed_at"], "landed_at", day_bucket("landed_at"), "last_landed_at")
    ended = followed.where("last_landed_at IS NOT NULL").select("ticker_id", "last_landed_at", F.col("landed_at").alias("back_at"))
    newest = landings.groupBy("ticker_id").agg(F.max("landed_at").alias("last_landed_at")).withColumn("back_at", F.lit(None).cast("timestamp"))
    timed = with_silent_at(ended.unionByName(newest), calendar, max_silence)
    late = timed.join(F.broadcast(clock), F.lit(True)).where("silent_at < back_at OR (back_at IS NULL AND silent_at <= now)")
    return late.select("ticker_id", "last_landed_at", "silent_at", "back_at")
