"""Queries on how bars came to be known, and on symbols and volumes that need a look."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import build_ups, cleaning, loading, quality, suggestions, tickers, versions, volume_ranks
from candlewick.operators.indicators import bar_metrics, indicator_mart, price_mart, stage_prices
from candlewick.operators.reports import latest_rows
from candlewick.plans.storage import materialize, publish
from candlewick.session import configure, run_dir
from candlewick.sources.bar_store import MONTH, month_start
from candlewick.sources.tables import read_table, subfolders


def bar_versions(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Every version of every bar with the time it was valid, written to ``path`` in full."""
    configure(spark)
    parsed = cleaning.parse_rows(cleaning.distinct_rows(read_table(spark, base_dir, "vendor_bars")))
    landed = loading.resolved_bars(loading.with_tickers(parsed, read_table(spark, base_dir, "ticker_dim")))
    found = versions.bar_versions(read_table(spark, base_dir, "stored_bars"), landed)
    return publish(found, path or f"{run_dir(spark, 'versions')}/bar_versions")


def notices_as_known(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each alert notice with its bar and whether its alert held, as known when it was sent and now."""
    return versions.notices_as_known(read_table(spark, base_dir, "alert_sends"), bar_versions(spark, base_dir))


def suggest_symbols(spark: SparkSession, base_dir: str, max_distance: int = 2) -> DataFrame:
    """The active tickers that landed and watched symbols without a ticker most likely mean."""
    configure(spark)
    landed = read_table(spark, base_dir, "vendor_bars").select("symbol")
    watched = tickers.watchlist_entries(read_table(spark, base_dir, "watchlists"))
    return suggestions.suggest_symbols(landed.union(watched), read_table(spark, base_dir, "ticker_dim"), max_distance)


def volume_build_ups(spark: SparkSession, base_dir: str, slack: str = "0.5", limit: str = "5") -> DataFrame:
    """Runs of bars over which volume stayed raised."""
    configure(spark)
    metrics = materialize(bar_metrics(stage_prices(read_table(spark, base_dir, "stored_bars"))).select("ticker_id", "fetched_at", "volume_zscore"))
    return build_ups.volume_build_ups(metrics, slack, limit)


def check_indicator_refs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indicator rows whose bar is missing from the price mart; none after a correct build."""
    configure(spark)
    metrics = materialize(bar_metrics(stage_prices(read_table(spark, base_dir, "stored_bars"))))
    return quality.bars_without_price(indicator_mart(metrics), price_mart(metrics))


def volume_hour_ranks(spark: SparkSession, base_dir: str, path: str | None = None, since: str | None = None) -> DataFrame:
    """Each bar's volume ranked among its ticker's volumes at the same hour, up to its month.

    Ranks and the summaries behind them are kept by month below ``path``. A later run
    reads only the bars of months after the last one ranked, or from ``since``
    (``yyyy_MM``) on, to rank again a month that was not over.
    """
    configure(spark)
    root = path or run_dir(spark, "volume-ranks")
    summaries, ranks = f"{root}/summaries", f"{root}/ranks"
    ranked = [name.removeprefix(f"{MONTH}=") for name in subfolders(spark, ranks) if name.startswith(f"{MONTH}=")]
    staged = stage_prices(read_table(spark, base_dir, "stored_bars"))
    earlier = None
    if ranked:
        start = month_start(since) if since else month_start(max(ranked), 1)
        staged = staged.where(F.col("fetched_at") >= F.lit(start).cast("timestamp"))
        before = spark.read.parquet(summaries).where(F.col(MONTH) < start.strftime("%Y_%m"))
        earlier = materialize(latest_rows(before, 1, key=volume_ranks.GROUP, order=MONTH))

    def keep(rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(folder)

    volumes = volume_ranks.hourly_volumes(staged)
    keep(volume_ranks.month_summaries(volumes, earlier), summaries)
    kept = spark.read.parquet(summaries)
    kept = kept.where(F.col(MONTH) >= start.strftime("%Y_%m")) if ranked else kept
    keep(volume_ranks.volume_ranks(volumes, kept), ranks)
    return spark.read.parquet(ranks).select("ticker_id", "fetched_at", MONTH, "hour", "volume", "peers", "volume_rank")
