"""Load landed vendor files as a stream under the strict policy.

Landed files are read with the file stream source and every micro-batch
runs the batch load (``foreachBatch``): parse, resolve, check against the
current watermarks, stage and merge the touched months of the bar table.
Row-based indicator windows are not supported on streaming DataFrames, so
each micro-batch is an ordinary batch job over the batch's rows and the
stored tables.

Strict writes never replace a stored bar, so each micro-batch appends its
new bars to their months (dropping keys a replay already appended) instead
of rewriting them. Exactly-once effect across restarts: the stream's
checkpoint records which files were consumed. Each micro-batch also commits its rows to write
under ``<work_dir>/epoch=<id>/written`` before it touches the bar table. A
micro-batch replayed after a failure reuses that committed output instead
of recomputing it, so its bar merge, indicator rewrite and alert output are
the same rows again. The strict watermark would otherwise see the bars as
already stored and emit nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import alerts as alert_ops
from candlewick.operators import cleaning, loading
from candlewick.plans.loads import affected_metrics
from candlewick.plans.storage import materialize, publish
from candlewick.schemas import BAR_KEY, VENDOR_BARS
from candlewick.sources.bar_store import MonthTable
from candlewick.sources.tables import committed


@dataclass
class StreamTargets:
    """Where a load stream keeps its outputs."""

    bars: MonthTable                      # the bar table, merged each micro-batch
    work_dir: str                         # per-epoch logs: summary, rejects, writes
    indicators: MonthTable | None = None  # indicator mart kept current, if given
    alerts_dir: str | None = None         # alerts on newly written bars, if given


def process_batch(
    batch: DataFrame,
    epoch_id: int,
    dim: DataFrame,
    targets: StreamTargets,
    now: datetime | None = None,
) -> None:
    """Apply one micro-batch of landed rows (idempotent per epoch)."""
    spark = batch.sparkSession
    epoch_dir = f"{targets.work_dir}/epoch={epoch_id}"
    written = committed(spark, f"{epoch_dir}/written")
    if written is None:
        parsed = materialize(loading.with_tickers(cleaning.parse_rows(cleaning.distinct_rows(batch)), dim))
        responses = materialize(loading.landed_responses(parsed, dim))
        result = loading.strict_load(parsed, dim, targets.bars.watermarks(), now, responses)
        publish(result.summary, f"{epoch_dir}/summary")
        publish(result.rejected, f"{epoch_dir}/rejected")
        written = publish(result.written, f"{epoch_dir}/written")
    if not targets.bars.append_new(written, f"{epoch_dir}/staging"):
        return
    if targets.indicators is None and targets.alerts_dir is None:
        return
    metrics = publish(affected_metrics(targets.bars, written), f"{epoch_dir}/metrics")
    if targets.indicators is not None:
        targets.indicators.merge(
            metrics.select(*targets.indicators.columns), f"{epoch_dir}/indicator_staging"
        )
    if targets.alerts_dir is not None:
        new_bars = written.select(*BAR_KEY)
        raised = alert_ops.alerts(metrics.join(new_bars, BAR_KEY, "left_semi"))
        raised.write.mode("overwrite").parquet(f"{targets.alerts_dir}/epoch={epoch_id}")


def start_load_stream(
    spark: SparkSession,
    source: str,
    dim: DataFrame,
    targets: StreamTargets,
    checkpoint: str,
    max_files_per_trigger: int = 200,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the strict load stream over landed files matching ``source``.

    ``source`` is a folder or a glob of landed Parquet files with the vendor
    row schema; files are taken oldest first, at most ``max_files_per_trigger``
    in one micro-batch, so that a backlog is worked off in bounded steps.
    """
    reader = spark.readStream.schema(VENDOR_BARS).option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(
        lambda batch, epoch_id: process_batch(batch, epoch_id, dim, targets)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """All alerts the stream has emitted so far."""
    return spark.read.parquet(alerts_dir).select(
        "ticker_id", "fetched_at", "alert_type", "metric_value", "threshold"
    )
