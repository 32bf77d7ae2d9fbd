"""Jobs that load into a lasting bar table and report what the load changed.

Each takes the path of a bar table and a folder of marts, and can be run again: a
second run over the same landed responses changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import cleaning, loading, sessions, signals, tickers
from candlewick.operators.alerts import alerts
from candlewick.operators.indicators import bar_metrics, series_metrics, stage_prices
from candlewick.plans.loads import open_bar_table, run_load
from candlewick.plans.marts import refresh_from_bars
from candlewick.plans.storage import mart_table, materialize, publish
from candlewick.schemas import BAR_COLUMNS, BAR_KEY
from candlewick.session import configure, mart_dir, run_dir
from candlewick.sources.tables import committed, read_table, subfolders


def _parsed(vendor: DataFrame) -> DataFrame:
    return cleaning.parse_rows(cleaning.distinct_rows(vendor))


def watchlist_cycle(
    spark: SparkSession, base_dir: str, table: str | None = None, marts: str | None = None
) -> DataFrame:
    """Load the watched symbols, rebuild the marts and report every symbol's outcome.

    A symbol that is unknown, or for which nothing landed, gets its row as well and
    does not hold up the others.
    """
    configure(spark)
    dim = read_table(spark, base_dir, "ticker_dim")
    store = open_bar_table(spark, base_dir, table)
    entries = tickers.watchlist_entries(read_table(spark, base_dir, "watchlists"))
    # The load moves the watermarks, so the earlier ones are set down first.
    watched = materialize(
        entries.join(tickers.active_symbols(dim), "symbol", "left")
        .join(store.watermarks(), "ticker_id", "left")
        .select("symbol", "ticker_id", F.col("watermark").alias("watermark_was"))
    )
    landed = read_table(spark, base_dir, "vendor_bars").join(watched.select("symbol"), "symbol", "left_semi")
    outcome = run_load(_parsed(landed), dim, store, run_dir(spark, "watchlist"))
    refresh_from_bars(store.read().select(*BAR_COLUMNS), marts or mart_dir(spark, base_dir))
    responses = outcome["summary"].groupBy("symbol").agg(
        F.count(F.lit(1)).alias("responses"), F.sum("rows_upserted").alias("rows_upserted")
    )
    newest = outcome["written"].groupBy("ticker_id").agg(F.max("fetched_at").alias("new_high_ts"))
    return watched.join(responses, "symbol", "left").join(newest, "ticker_id", "left").select(
        "symbol", "ticker_id",
        F.coalesce("responses", F.lit(0)).alias("responses"),
        "watermark_was",
        F.coalesce("rows_upserted", F.lit(0)).alias("rows_upserted"),
        "new_high_ts",
        F.when(F.col("ticker_id").isNull(), "rejected").otherwise("success").alias("status"),
    )


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alerts that are ``raised``, ``withdrawn`` or, with another metric, ``revised``."""
    key = [*BAR_KEY, "alert_type"]
    old = before.select(*key, F.col("metric_value").alias("old_metric"), F.lit(True).alias("_old"))
    new = after.select(*key, F.col("metric_value").alias("new_metric"), F.lit(True).alias("_new"))
    change = (
        F.when(F.col("_old").isNull(), "raised")
        .when(F.col("_new").isNull(), "withdrawn")
        .when(~F.col("old_metric").eqNullSafe(F.col("new_metric")), "revised")
    )
    return (
        old.join(new, key, "full")
        .select(*key, change.alias("change"), "old_metric", "new_metric")
        .where(F.col("change").isNotNull())
    )


def correction_cycle(
    spark: SparkSession, base_dir: str, table: str | None = None, marts: str | None = None
) -> DataFrame:
    """Put late and corrected bars into the loaded table and list the alerts that change.

    New bars are loaded first, so that only corrections count as changes. The landed
    rows and the alerts before the corrections are kept beside the bar table until the
    report is written: a run that stopped in between is taken up by the next one, which
    still lists every change.
    """
    configure(spark)
    dim = read_table(spark, base_dir, "ticker_dim")
    store = open_bar_table(spark, base_dir, table)
    log = f"{store.path}_corrections"
    number = len(subfolders(spark, log))
    if number and committed(spark, f"{log}/run={number - 1:08d}/report") is None:
        number -= 1
    run = f"{log}/run={number:08d}"
    before = committed(spark, f"{run}/alerts_before")
    if before is None:
        parsed = publish(loading.with_tickers(_parsed(read_table(spark, base_dir, "vendor_bars")), dim), f"{run}/parsed")
        run_load(parsed, dim, store, f"{run}/new", settled=True)
        before = publish(alerts(bar_metrics(stage_prices(store.read().select(*BAR_COLUMNS)))), f"{run}/alerts_before")
    run_load(spark.read.parquet(f"{run}/parsed"), dim, store, f"{run}/corrected", policy="upsert", settled=True)
    after = refresh_from_bars(store.read().select(*BAR_COLUMNS), marts or mart_dir(spark, base_dir))["alerts"]
    return publish(alert_changes(before, after), f"{run}/report")


def backfill_gaps(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Fill holes behind the watermark from landed responses, and report every hole.

    Bars already stored stay as they are. Where ``restored_bars`` is below
    ``missing_bars``, the rest must be fetched again.
    """
    configure(spark)
    dim = read_table(spark, base_dir, "ticker_dim")
    calendar = read_table(spark, base_dir, "session_calendar")
    store = open_bar_table(spark, base_dir, table)
    parsed = materialize(_parsed(read_table(spark, base_dir, "vendor_bars")))
    run = run_dir(spark, "backfill")
    run_load(parsed, dim, store, f"{run}/new", settled=True)

    active = dim.where("is_active").select("ticker_id", "symbol")
    stored = store.read().select(*BAR_COLUMNS).join(active, "ticker_id", "left_semi")
    missing = publish(sessions.missing_session_bars(stored, calendar), f"{run}/missing")
    latest = loading.last_write_wins(loading.resolved_bars(parsed, loading.landed_responses(parsed, dim)))
    found = latest.join(missing, BAR_KEY, "left_semi").withColumn("ingested_at", F.current_timestamp())
    restored = publish(found.select(*BAR_COLUMNS), f"{run}/restored")
    store.append_new(restored, f"{run}/staging")
    return sessions.session_gaps(missing, restored, calendar).join(active, "ticker_id").select(
        "ticker_id", "symbol", "gap_start", "gap_end", "missing_bars", "restored_bars"
    )


def publish_marts(spark: SparkSession, base_dir: str, table: str | None = None, marts: str | None = None) -> DataFrame:
    """Publish the marts, load what has landed, publish them again, and list what a plain read finds.

    ``unmatched`` counts the rows of a mart whose bar the price mart lacks.
    """
    configure(spark)
    root = marts or mart_dir(spark, base_dir)
    store = open_bar_table(spark, base_dir, table)
    refresh_from_bars(store.read().select(*BAR_COLUMNS), root)
    run_load(_parsed(read_table(spark, base_dir, "vendor_bars")), read_table(spark, base_dir, "ticker_dim"), store, run_dir(spark, "publish"))
    refresh_from_bars(store.read().select(*BAR_COLUMNS), root)

    prices = spark.table(mart_table(root, "fact_prices")).select(*BAR_KEY, F.lit(True).alias("_priced"))
    found = []
    for name in ("fact_prices", "fact_indicators", "fact_alerts"):
        rows = spark.table(mart_table(root, name)).select(*BAR_KEY).join(prices, BAR_KEY, "left")
        found.append(
            rows.agg(
                F.count("*").alias("row_count"), F.countDistinct("ticker_id").alias("tickers"),
                F.min("fetched_at").alias("first_bar_at"), F.max("fetched_at").alias("last_bar_at"),
                F.count_if(F.col("_priced").isNull()).alias("unmatched"),
            ).select(F.lit(name).alias("mart"), "*")
        )
    return reduce(DataFrame.unionByName, found)


def notify_watchers(spark: SparkSession, base_dir: str, table: str | None = None, marts: str | None = None) -> DataFrame:
    """Load what has landed, rebuild the marts, and tell each owner of a watchlist of alerts that begin.

    One notice per owner, ticker and alert, for episodes whose first bar this load wrote
    and that no notice sent so far names. Notices are recorded beside the bar table. A run
    that stopped before that is finished by the next one, so that none is lost.
    """
    configure(spark)
    dim = read_table(spark, base_dir, "ticker_dim")
    store = open_bar_table(spark, base_dir, table)
    log = f"{store.path}_notices"
    number = len(subfolders(spark, log))
    if number and committed(spark, f"{log}/run={number - 1:08d}/notices") is None:
        number -= 1
    run = f"{log}/run={number:08d}"
    written = committed(spark, f"{run}/written")
    if written is None:
        written = run_load(_parsed(read_table(spark, base_dir, "vendor_bars")), dim, store, run)["written"]
    else:
        store.append_new(written, f"{run}/staging")
    bars = store.read().select(*BAR_COLUMNS)
    raised = refresh_from_bars(bars, marts or mart_dir(spark, base_dir))["alerts"]

    staged = stage_prices(bars)
    episodes = signals.alert_episodes(materialize(signals.positioned_alerts(series_metrics(staged))), staged, dim)
    first = [*BAR_KEY, "alert_type"]
    begun = (
        episodes.select("ticker_id", F.col("started_at").alias("fetched_at"), "alert_type")
        .join(written, BAR_KEY, "left_semi")
        .join(read_table(spark, base_dir, "alert_sends"), first, "left_anti")
        .join(raised, first)
    )
    notices = begun.join(tickers.watched_tickers(read_table(spark, base_dir, "watchlists"), dim), "ticker_id").select(
        "owner", "ticker_id", "symbol", "alert_type", F.col("fetched_at").alias("started_at"), "metric_value", "threshold"
    )
    return publish(notices, f"{run}/notices")
