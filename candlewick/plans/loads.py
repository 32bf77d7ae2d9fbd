"""Cleaning landed responses, planning fetches and loading the bar table."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import cleaning, loading, reports, sessions, tickers
from candlewick.operators.indicators import bar_metrics, indicator_mart, stage_prices
from candlewick.operators.reports import latest_rows
from candlewick.plans.marts import refresh_from_bars
from candlewick.plans.storage import materialize, publish
from candlewick.schemas import BAR_COLUMNS, INDICATOR_MART
from candlewick.session import configure, mart_dir, run_dir
from candlewick.sources.bar_store import MonthTable, month_label, previous_month
from candlewick.sources.tables import read_table

UTC = timezone.utc
# Range shown by the range-read query when none is given.
DEFAULT_RANGE = (datetime(2025, 4, 15, tzinfo=UTC), datetime(2025, 6, 15, tzinfo=UTC))


def _vendor(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return read_table(spark, base_dir, "vendor_bars")


def _parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.parse_rows(cleaning.distinct_rows(_vendor(spark, base_dir)))


# -- cleaning ------------------------------------------------------------------------

def normalize_bar_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor time strings as UTC instants (null when unparsable)."""
    return cleaning.normalized_times(_parsed(spark, base_dir))


def coerce_bar_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor volume strings as whole numbers: junk is 0, fractions truncate."""
    return cleaning.coerced_volumes(_parsed(spark, base_dir))


def clean_vendor_bars(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every valid landed row as a typed bar; malformed rows are set aside.

    The malformed rows, with their response and position, are written to
    ``quarantine_dir`` (a fresh folder below the shared folder by default).
    """
    parsed = materialize(_parsed(spark, base_dir))
    target = quarantine_dir or f"{run_dir(spark, 'quarantine')}/malformed_rows"
    cleaning.malformed_rows(parsed).write.mode("overwrite").parquet(target)
    return cleaning.typed_bars(parsed).drop("last_in_response")


def malformed_bar_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed symbol: rows and rows dropped as malformed."""
    return cleaning.malformed_counts(_parsed(spark, base_dir))


def malformed_bar_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed rows that cannot become bars, with the reason."""
    return cleaning.malformed_rows(_parsed(spark, base_dir))


def duplicate_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses delivered more than once."""
    return cleaning.duplicate_deliveries(_vendor(spark, base_dir))


# -- tickers and plans ---------------------------------------------------------------------

def resolve_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each landed symbol with its active ticker id and status."""
    symbols = _vendor(spark, base_dir).select("symbol").distinct()
    return tickers.symbol_status(symbols, read_table(spark, base_dir, "ticker_dim"))


def rejected_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Responses that cannot load because their symbol is unknown or inactive."""
    responses = loading.landed_responses(_parsed(spark, base_dir), read_table(spark, base_dir, "ticker_dim"))
    return loading.rejected_responses(responses)


def ticker_watermarks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest stored bar time of every ticker."""
    configure(spark)
    return tickers.ticker_watermarks(
        read_table(spark, base_dir, "ticker_dim"), read_table(spark, base_dir, "stored_bars")
    )


def bars_after_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid landed bars of known tickers newer than the stored watermark."""
    parsed = _parsed(spark, base_dir)
    responses = loading.landed_responses(parsed, read_table(spark, base_dir, "ticker_dim"))
    return loading.bars_after_watermark(parsed, responses, read_table(spark, base_dir, "stored_bars"))


def last_write_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """The copy of each bar the loader would leave last."""
    parsed = _parsed(spark, base_dir)
    responses = loading.landed_responses(parsed, read_table(spark, base_dir, "ticker_dim"))
    return loading.last_write_wins(loading.resolved_bars(parsed, responses))


def fetch_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per watched symbol: whether it can be fetched, from where, how many bars."""
    configure(spark)
    return tickers.fetch_plan(
        read_table(spark, base_dir, "watchlists"),
        read_table(spark, base_dir, "ticker_dim"),
        read_table(spark, base_dir, "stored_bars"),
    )


def response_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per active ticker, its newest landed response and how far the newest bar in it trails the landing."""
    configure(spark)
    return reports.response_freshness(
        _parsed(spark, base_dir), _vendor(spark, base_dir), read_table(spark, base_dir, "ticker_dim")
    )


def latest_bars_per_ticker(spark: SparkSession, base_dir: str, n: int = 90) -> DataFrame:
    """The newest ``n`` stored bars of every ticker."""
    configure(spark)
    return latest_rows(read_table(spark, base_dir, "stored_bars"), n).select(*BAR_COLUMNS)


def seed_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seed lines with a missing or too long required field."""
    configure(spark)
    return tickers.seed_line_rejects(read_table(spark, base_dir, "ticker_seed"))


def seed_tickers(spark: SparkSession, base_dir: str, now: datetime | None = None) -> DataFrame:
    """The dimension after merging the seed file; invalid lines are set aside."""
    configure(spark)
    seed = read_table(spark, base_dir, "ticker_seed")
    run = run_dir(spark, "seed")
    tickers.seed_line_rejects(seed).write.mode("overwrite").parquet(f"{run}/rejected_lines")
    return tickers.seed_tickers(read_table(spark, base_dir, "ticker_dim"), seed, now or datetime.now(UTC))


# -- market time ----------------------------------------------------------------------------

def market_hours_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each response landed in regular New York hours."""
    return sessions.market_hours_flag(sessions.landed_responses(_vendor(spark, base_dir)))


def session_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each response landed inside a session of the calendar."""
    return sessions.session_flag(
        sessions.landed_responses(_vendor(spark, base_dir)),
        read_table(spark, base_dir, "session_calendar"),
    )


def missing_session_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly session bars missing inside each ticker's stored span."""
    configure(spark)
    return sessions.missing_session_bars(
        read_table(spark, base_dir, "stored_bars"), read_table(spark, base_dir, "session_calendar")
    )


# -- the bar table ---------------------------------------------------------------------------

def open_bar_table(spark: SparkSession, base_dir: str, path: str | None = None) -> MonthTable:
    """The bar table at ``path`` (default: a fresh folder), which starts from the stored bars.

    Months that no load has changed are read where the stored bars lie. Pass the
    same ``path`` again to go on from what earlier loads left there.
    """
    configure(spark)
    stored = read_table(spark, base_dir, "stored_bars")
    return MonthTable(spark, path or f"{run_dir(spark, 'bars')}/bars", base=stored)


def write_bars_by_month(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The stored bars written partitioned by calendar month of bar time."""
    configure(spark)
    store = MonthTable(spark, path or f"{run_dir(spark, 'bars')}/bars")
    store.write_all(read_table(spark, base_dir, "stored_bars"))
    return store.read()


def read_bar_range(
    spark: SparkSession,
    base_dir: str,
    start: datetime = DEFAULT_RANGE[0],
    end: datetime = DEFAULT_RANGE[1],
    table: str | None = None,
) -> DataFrame:
    """Bars with ``start <= fetched_at < end``, read from the overlapping months.

    ``table`` names a bar table that loads have written to; by default the
    stored bars are read as they are.
    """
    return open_bar_table(spark, base_dir, table).read_range(start, end).select(*BAR_COLUMNS)


def run_load(
    parsed: DataFrame,
    dim: DataFrame,
    store: MonthTable,
    run: str,
    policy: str = "strict",
    now: datetime | None = None,
    settled: bool = False,
) -> dict[str, object]:
    """Load parsed landed rows into ``store`` under ``policy``.

    The summary, the rejected responses and the rows to write are written to
    ``run`` first, then only the months those rows fall in are rewritten.
    Replaying the same landings writes nothing. ``settled`` says that ``parsed`` is
    already read from storage.
    """
    # Parsed rows feed the summary, the rejects and the writes: parse once,
    # and summarise the responses (a small table) once.
    parsed = parsed if settled else materialize(loading.with_tickers(parsed, dim))
    responses = materialize(loading.landed_responses(parsed, dim))
    if policy == "strict":
        result = loading.strict_load(parsed, dim, store.watermarks(), now, responses)
    else:
        # Only the months the landed bars fall in can hold rows they replace.
        months = [
            r[0]
            for r in cleaning.typed_bars(parsed)
            .select(month_label(F.col("fetched_at")))
            .distinct()
            .collect()
        ]
        stored = store.read_months(months).select(*BAR_COLUMNS)
        result = loading.upsert_load(parsed, dim, stored, now, responses)
    summary = publish(result.summary, f"{run}/summary")
    rejected = publish(result.rejected, f"{run}/rejected")
    written = publish(result.written, f"{run}/written")
    if policy == "strict":
        # Strict writes are all past the watermark: append, never rewrite.
        months = store.append_new(written, f"{run}/staging")
    else:
        months = store.merge(written, f"{run}/staging")
    return {"summary": summary, "rejected": rejected, "written": written, "months": months}


def _load(spark: SparkSession, base_dir: str, policy: str, table: str | None, symbols: DataFrame | None = None):
    run = run_dir(spark, f"load-{policy}")
    store = open_bar_table(spark, base_dir, table)
    vendor = _vendor(spark, base_dir)
    if symbols is not None:
        vendor = vendor.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    parsed = cleaning.parse_rows(cleaning.distinct_rows(vendor))
    outcome = run_load(parsed, read_table(spark, base_dir, "ticker_dim"), store, run, policy)
    return store, outcome


def ingest_landed_bars(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Strict, replay-safe load of all landed responses into ``table``; returns the bar table."""
    store, _ = _load(spark, base_dir, "strict", table)
    return store.read().select(*BAR_COLUMNS)


def ingest_run_summary(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """One summary row per landed response of a strict load."""
    _, outcome = _load(spark, base_dir, "strict", table)
    return outcome["summary"]


def upsert_late_bars(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Upsert load of all landed responses into ``table``; returns the bar table."""
    store, _ = _load(spark, base_dir, "upsert", table)
    return store.read().select(*BAR_COLUMNS)


def ingest_selected_symbols(
    spark: SparkSession,
    base_dir: str,
    symbols: Iterable[str] | DataFrame | None = None,
    table: str | None = None,
) -> DataFrame:
    """Manual strict load of the responses of chosen symbols, without marts.

    Default symbols: those on the watchlists. Prints one JSON summary line
    per symbol, with status ``no_data`` where nothing landed for it; a rejected
    symbol does not stop the others.
    """
    configure(spark)
    if symbols is None:
        chosen = tickers.watchlist_entries(read_table(spark, base_dir, "watchlists"))
    elif isinstance(symbols, DataFrame):
        chosen = symbols
    else:
        chosen = spark.createDataFrame([(x,) for x in dict.fromkeys(symbols)], "symbol string")
    store, outcome = _load(spark, base_dir, "strict", table, chosen)
    per_symbol = outcome["summary"].groupBy("symbol").agg(
        F.first("ticker_id", ignorenulls=True).alias("ticker_id"),
        F.sum("rows_upserted").alias("rows_upserted"),
        F.min("watermark_was").alias("watermark_was"),
        F.max("new_high_ts").alias("new_high_ts"),
        F.max(F.when(F.col("status") == "success", 1).otherwise(0)).alias("_ok"),
    )
    requested = chosen.select("symbol").distinct().join(per_symbol, "symbol", "left")
    for row in requested.toLocalIterator():
        line = row.asDict()
        line["status"] = {1: "success", 0: "rejected", None: "no_data"}[line.pop("_ok")]
        print(json.dumps(line, default=str))
    return store.read().select(*BAR_COLUMNS)


def lost_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars the strict load drops but the upsert policy would keep."""
    parsed = materialize(_parsed(spark, base_dir))
    dim = read_table(spark, base_dir, "ticker_dim")
    stored = read_table(spark, base_dir, "stored_bars")
    responses = materialize(loading.landed_responses(parsed, dim))
    strict = loading.strict_load(parsed, dim, tickers.watermarks(stored), responses=responses)
    latest = loading.last_write_wins(loading.resolved_bars(parsed, responses))
    return loading.lost_corrections(stored, strict.written, latest)


# -- the hourly job ----------------------------------------------------------------------------

def hourly_market_cycle(
    spark: SparkSession, base_dir: str, table: str | None = None, marts: str | None = None
) -> DataFrame:
    """Strict load of the landed responses, then a full mart rebuild and checks.

    Returns the alert mart over the loaded bar table.
    """
    store, _ = _load(spark, base_dir, "strict", table)
    return refresh_from_bars(store.read().select(*BAR_COLUMNS), marts or mart_dir(spark, base_dir))["alerts"]


def affected_metrics(store: MonthTable, written: DataFrame, lookback: int = 49) -> DataFrame:
    """Metrics of every staged bar at or after each written ticker's first
    written bar, computed over those bars and at most ``lookback`` earlier
    staged bars per ticker as context.

    Every indicator looks only backward, so the rows equal those of a full
    rebuild. Only the months from the month before the earliest written bar
    are read; a ticker with fewer context bars there is completed from
    older months, read for those tickers alone.
    """
    first = written.groupBy("ticker_id").agg(F.min("fetched_at").alias("_first"))
    earliest = first.agg(F.min(month_label(F.col("_first")))).first()[0]
    if earliest is None:
        return bar_metrics(stage_prices(store.read().select(*BAR_COLUMNS).limit(0)))
    cutoff = previous_month(earliest)
    recent = stage_prices(store.read_since(cutoff).select(*BAR_COLUMNS)).join(first, "ticker_id")
    fresh = recent.where(F.col("fetched_at") >= F.col("_first"))
    # At most ``lookback`` bars per written ticker: small, and read twice below.
    context = materialize(latest_rows(recent.where(F.col("fetched_at") < F.col("_first")), lookback))
    short = (
        first.join(context.groupBy("ticker_id").agg(F.count(F.lit(1)).alias("_n")), "ticker_id", "left")
        .where(F.coalesce(F.col("_n"), F.lit(0)) < lookback)
        .select("ticker_id", "_first")
    )
    if short.count() > 0:
        older = stage_prices(store.read_before(cutoff).select(*BAR_COLUMNS)).join(short, "ticker_id")
        context = latest_rows(context.unionByName(older), lookback)
    metrics = bar_metrics(fresh.unionByName(context))
    return metrics.where(F.col("fetched_at") >= F.col("_first")).drop("_first")


def incremental_indicator_refresh(
    spark: SparkSession, base_dir: str, table: str | None = None, mart_path: str | None = None
) -> DataFrame:
    """After a strict load, recompute and rewrite only the affected indicator rows.

    ``mart_path`` names an indicator mart kept by month; only its months that
    hold affected rows are rewritten. Without one, a fresh mart takes the affected
    rows alone, since nothing else needs computing. Returns the recomputed rows.
    """
    run = run_dir(spark, "incremental")
    mart = MonthTable(spark, mart_path or f"{run}/fact_indicators", INDICATOR_MART, track_latest=False)
    store, outcome = _load(spark, base_dir, "strict", table)
    rows = publish(
        indicator_mart(affected_metrics(store, outcome["written"])),
        f"{run}/affected_indicators",
    )
    mart.merge(rows, f"{run}/mart_staging")
    return rows
