"""Small hand-built tables for tests; every value in them is made up."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from candlewick.schemas import ALERT_SENDS, STORED_BARS, TICKER_DIM, VENDOR_BARS

UTC = timezone.utc
START = datetime(2025, 1, 2, 14, 30, tzinfo=UTC)


def series_bars(
    spark: SparkSession,
    prices: list,
    volumes: list | None = None,
    ticker_id: int = 1,
    start: datetime = START,
) -> DataFrame:
    """Hourly stored bars of one ticker with all five prices equal to ``prices``."""
    volumes = volumes or [1000] * len(prices)
    rows = []
    for i, (p, v) in enumerate(zip(prices, volumes)):
        at = start + timedelta(hours=i)
        price = None if p is None else Decimal(str(p)).quantize(Decimal("0.0001"))
        rows.append((i + 1, ticker_id, at, at + timedelta(minutes=5), price, price, price, price, price, v))
    return spark.createDataFrame(rows, STORED_BARS)


def stored(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, STORED_BARS)


def vendor(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, VENDOR_BARS)


def dim(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Dimension rows given as (ticker_id, symbol, is_active)."""
    full = [
        (tid, sym, f"Company {tid}", "NYSE", None, None, None, active, START)
        for tid, sym, active in rows
    ]
    return spark.createDataFrame(full, TICKER_DIM)


def sends(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ALERT_SENDS)


def d(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))
