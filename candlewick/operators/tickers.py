"""The ticker dimension: symbol resolution, watermarks, fetch plans and seeding.

Symbols match exactly: case, spaces and punctuation count, so ``bmn`` or
`` BMN`` never resolve to ``BMN``. Only active tickers accept bars. The
dimension holds one row per instrument, so joins against it are left to
the planner, which broadcasts it while its estimated size stays under the
broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.sequence import with_positions

# Field limits of the dimension: symbol, company name and exchange lengths.
SYMBOL_MAX = 10
COMPANY_NAME_MAX = 255
EXCHANGE_MAX = 20


def active_symbols(dim: DataFrame) -> DataFrame:
    """(symbol, ticker_id) of active tickers."""
    return dim.where(F.col("is_active")).select("symbol", "ticker_id")


def symbol_status(symbols: DataFrame, dim: DataFrame) -> DataFrame:
    """For each distinct symbol: ticker_id of its active exact match and a status.

    status is 'known' (active match), 'inactive' (only an inactive ticker has
    exactly that symbol) or 'unknown'.
    """
    per_symbol = dim.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.max(F.when(F.col("is_active"), F.col("ticker_id"))).alias("ticker_id"),
        F.count(F.lit(1)).alias("_matches"),
    )
    return symbols.join(per_symbol, "symbol", "left").select(
        "symbol",
        "ticker_id",
        F.when(F.col("ticker_id").isNotNull(), F.lit("known"))
        .when(F.col("_matches").isNotNull(), F.lit("inactive"))
        .otherwise(F.lit("unknown"))
        .alias("status"),
    )


def watermarks(stored: DataFrame) -> DataFrame:
    """Latest stored bar time per ticker, counting bars with any prices."""
    return stored.groupBy("ticker_id").agg(F.max("fetched_at").alias("watermark"))


def ticker_watermarks(dim: DataFrame, stored: DataFrame) -> DataFrame:
    """Every dimension row with its watermark (null without stored bars)."""
    return dim.select("ticker_id", "symbol").join(watermarks(stored), "ticker_id", "left")


def watchlist_entries(watchlists: DataFrame) -> DataFrame:
    """Distinct symbols typed on watchlists: comma split, untrimmed, no empties."""
    return (
        watchlists.where(F.col("symbols").isNotNull())
        .select(F.explode(F.split("symbols", ",")).alias("symbol"))
        .where(F.col("symbol") != "")
        .distinct()
    )


def watched_tickers(watchlists: DataFrame, dim: DataFrame) -> DataFrame:
    """Each owner with the active tickers on any of their lists, once each; lists without an owner do not count."""
    entries = watchlists.where(F.col("owner").isNotNull()).select("owner", F.explode(F.split("symbols", ",")).alias("symbol"))
    return entries.distinct().join(active_symbols(dim), "symbol")


def fetch_plan(watchlists: DataFrame, dim: DataFrame, stored: DataFrame,
               first_load: int = 500, later_loads: int = 90) -> DataFrame:
    """Per watched symbol: its active ticker, watermark and bars to request."""
    planned = watchlist_entries(watchlists).join(active_symbols(dim), "symbol", "left")
    with_wm = planned.join(watermarks(stored), "ticker_id", "left")
    has_ticker = F.col("ticker_id").isNotNull()
    return with_wm.select(
        "symbol",
        "ticker_id",
        F.when(has_ticker, F.col("watermark")).alias("watermark"),
        F.when(has_ticker & F.col("watermark").isNull(), F.lit(first_load))
        .when(has_ticker, F.lit(later_loads))
        .cast("int")
        .alias("outputsize"),
        F.when(has_ticker, F.lit("planned")).otherwise(F.lit("rejected")).alias("status"),
    )


def _first_invalid_field(seed: DataFrame):
    def bad(name: str, limit: int):
        return F.col(name).isNull() | (F.length(name) > limit)

    return (
        F.when(bad("symbol", SYMBOL_MAX), F.lit("symbol"))
        .when(bad("company_name", COMPANY_NAME_MAX), F.lit("company_name"))
        .when(bad("exchange", EXCHANGE_MAX), F.lit("exchange"))
    )


def seed_line_rejects(seed: DataFrame) -> DataFrame:
    """Seed lines with a missing or too long symbol, company name or exchange."""
    return (
        seed.withColumn("reason", _first_invalid_field(seed))
        .where(F.col("reason").isNotNull())
        .select("line_no", "symbol", "reason")
    )


def seed_tickers(dim: DataFrame, seed: DataFrame, now: datetime) -> DataFrame:
    """Merge a seed file into the dimension; existing rows stay untouched.

    A valid line is inserted when its symbol is in neither the dimension nor
    an earlier line; inserted rows get ids after the largest existing id, in
    line order, and are active. Seeding again inserts nothing.
    """
    valid = seed.where(_first_invalid_field(seed).isNull())
    first_per_symbol = valid.groupBy("symbol").agg(
        F.min_by(F.struct("line_no", "company_name", "exchange", "sector", "industry"), "line_no")
        .alias("line")
    )
    unseen = first_per_symbol.join(dim.select("symbol"), "symbol", "left_anti").select(
        "symbol", "line.*"
    )
    numbered = with_positions(
        unseen.withColumn("_all", F.lit(0)),
        ["_all"],
        ["line_no"],
        F.floor(F.col("line_no") / F.lit(1 << 20)),
    )
    base = dim.agg(F.max("ticker_id")).first()[0] or 0
    inserted = numbered.select(
        (F.lit(base) + F.col("_pos") + 1).cast("long").alias("ticker_id"),
        "symbol", "company_name", "exchange", "sector", "industry",
        F.lit(None).cast("long").alias("market_cap"),
        F.lit(True).alias("is_active"),
        F.lit(now).cast("timestamp").alias("created_at"),
    )
    return dim.select(*inserted.columns).unionByName(inserted)
