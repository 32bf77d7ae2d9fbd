"""Market-hours flags and gaps against the trading calendar.

The calendar holds one row per trading day, a fixed and small table, so
it is broadcast explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.market_time import in_regular_hours, local_date


def landed_responses(vendor: DataFrame) -> DataFrame:
    """One row per response_id with its symbol and landing time.

    A response is one fetch of one symbol; grouping by the symbol as well
    keeps the aggregation hash-based (no string aggregation buffer).
    """
    return vendor.groupBy("response_id", "symbol").agg(F.min("landed_at").alias("landed_at"))


def market_hours_flag(responses: DataFrame) -> DataFrame:
    return responses.select(
        "response_id", "symbol", "landed_at",
        F.coalesce(in_regular_hours(F.col("landed_at")), F.lit(False)).alias("market_open"),
    )


def session_flag(responses: DataFrame, calendar: DataFrame) -> DataFrame:
    """True when the landing falls inside its New York day's session."""
    sessions = F.broadcast(
        calendar.select(F.col("session_date").alias("_day"), "open_at", "close_at")
    )
    with_day = responses.withColumn("_day", local_date(F.col("landed_at")))
    joined = with_day.join(sessions, "_day", "left")
    inside = (F.col("open_at") <= F.col("landed_at")) & (F.col("landed_at") <= F.col("close_at"))
    return joined.select(
        "response_id", "symbol", "landed_at",
        F.coalesce(inside, F.lit(False)).alias("in_session"),
    )


def expected_bar_starts(calendar: DataFrame) -> DataFrame:
    """Hourly bar starts of every session: open, open + 1h, ... before close."""
    starts = calendar.select(
        F.explode(
            F.sequence("open_at", "close_at", F.expr("INTERVAL 1 HOUR"))
        ).alias("slot"),
        "close_at",
    ).where(F.col("slot") < F.col("close_at"))
    return starts.select("slot", F.to_date("slot").alias("_day"))


def missing_session_bars(stored: DataFrame, calendar: DataFrame) -> DataFrame:
    """Expected bar starts inside each ticker's stored span with no stored row.

    Each ticker's span is expanded to the days it covers and joined with
    the expected starts on the day (an equi-join), so no ticker is paired
    with slots outside its span.
    """
    spans = stored.groupBy("ticker_id").agg(
        F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at")
    )
    span_days = spans.select(
        "ticker_id", "first_at", "last_at",
        F.explode(F.sequence(F.to_date("first_at"), F.to_date("last_at"))).alias("_day"),
    )
    slots = F.broadcast(expected_bar_starts(calendar))
    expected = span_days.join(slots, "_day").where(
        F.col("slot").between(F.col("first_at"), F.col("last_at"))
    ).select("ticker_id", F.col("slot").alias("fetched_at"))
    return expected.join(stored.select("ticker_id", "fetched_at"), ["ticker_id", "fetched_at"], "left_anti")


def session_gaps(missing: DataFrame, restored: DataFrame, calendar: DataFrame) -> DataFrame:
    """Runs of missing bars that follow each other in the calendar, per ticker.

    Nights and holidays do not end a run. Both windows are bounded by the calendar:
    one numbers its bar starts, the other a ticker's missing ones.
    """
    slots = expected_bar_starts(calendar).select(
        F.col("slot").alias("fetched_at"), F.row_number().over(Window.orderBy("slot")).alias("_slot")
    )
    per_ticker = Window.partitionBy("ticker_id").orderBy("_slot")
    return (
        missing.join(restored.select("ticker_id", "fetched_at", F.lit(1).alias("_restored")), ["ticker_id", "fetched_at"], "left")
        .join(slots, "fetched_at")
        .withColumn("_run", F.col("_slot") - F.row_number().over(per_ticker))
        .groupBy("ticker_id", "_run")
        .agg(
            F.min("fetched_at").alias("gap_start"),
            F.max("fetched_at").alias("gap_end"),
            F.count(F.lit(1)).alias("missing_bars"),
            F.count("_restored").alias("restored_bars"),
        )
        .drop("_run")
    )
