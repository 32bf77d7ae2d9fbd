"""Raise an alarm when a ticker's feed falls silent, and an all-clear when it returns.

Between micro-batches the stream keeps one row per ticker: its newest landing and
whether an alarm stands for it. Events and that state are committed per micro-batch,
so one repeated after a stop reports nothing twice.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.feed_silence import silences
from candlewick.operators.tickers import active_symbols
from candlewick.plans.storage import materialize, publish
from candlewick.schemas import VENDOR_BARS
from candlewick.sources.tables import committed, logged

#: The row without a ticker holds the newest landing of all, which is the stream's clock.
_STATE = "ticker_id long, landed_at timestamp, alarmed boolean"
EVENTS = "ticker_id long, event string, at timestamp, last_landed_at timestamp"


def process_batch(
    batch: DataFrame, epoch: int, dim: DataFrame, calendar: DataFrame, work_dir: str, max_silence: timedelta
) -> None:
    """Report the alarms and all-clears that one micro-batch of landed rows brings.

    Landings must arrive in time order: one older than its ticker's newest is ignored.
    """
    spark = batch.sparkSession
    state_dir = f"{work_dir}/state/epoch={epoch}"
    if committed(spark, state_dir) is not None:
        return
    state = committed(spark, f"{work_dir}/state/epoch={epoch - 1}")
    state = spark.createDataFrame([], _STATE) if state is None else state
    landed = materialize(batch.groupBy("symbol", "landed_at").agg(F.lit(None).alias("_")).drop("_"))
    clock = materialize(
        landed.select("landed_at").unionByName(state.where("ticker_id IS NULL").select("landed_at")).agg(F.max("landed_at").alias("now"))
    )
    known = state.where("ticker_id IS NOT NULL")
    fresh = landed.join(active_symbols(dim), "symbol").join(known.select("ticker_id", F.col("landed_at").alias("_newest")), "ticker_id", "left")
    landings = materialize(
        fresh.where("_newest IS NULL OR landed_at > _newest").select("ticker_id", "landed_at").unionByName(known.select("ticker_id", "landed_at"))
    )
    alarmed = known.where("alarmed").select("ticker_id", F.col("landed_at").alias("last_landed_at"), "alarmed")
    found = materialize(silences(landings, clock, calendar, max_silence).join(alarmed, ["ticker_id", "last_landed_at"], "left"))
    alarms = found.where("alarmed IS NULL").selectExpr("ticker_id", "'alarm' AS event", "silent_at AS at", "last_landed_at")
    clears = found.where("back_at IS NOT NULL").selectExpr("ticker_id", "'all_clear' AS event", "back_at AS at", "last_landed_at")
    publish(alarms.unionByName(clears), f"{work_dir}/events/epoch={epoch}")
    silent = found.where("back_at IS NULL").select("ticker_id", F.lit(True).alias("alarmed"))
    newest = landings.groupBy("ticker_id").agg(F.max("landed_at").alias("landed_at")).join(silent, "ticker_id", "left")
    clock_row = clock.selectExpr("CAST(NULL AS BIGINT) AS ticker_id", "now AS landed_at", "false AS alarmed")
    publish(newest.select("ticker_id", "landed_at", F.coalesce("alarmed", F.lit(False)).alias("alarmed")).unionByName(clock_row), state_dir)


def start_silence_stream(
    spark: SparkSession, source: str, dim: DataFrame, calendar: DataFrame, work_dir: str,
    max_silence: timedelta = timedelta(hours=3), max_files_per_trigger: int = 200, available_now: bool = True,
) -> StreamingQuery:
    """Watch the landed Parquet files matching ``source``, which must arrive in landing order."""
    stream = spark.readStream.schema(VENDOR_BARS).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = stream.select("symbol", "landed_at").writeStream.foreachBatch(
        lambda batch, epoch: process_batch(batch, epoch, dim, calendar, work_dir, max_silence)
    ).option("checkpointLocation", f"{work_dir}/checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def silences_so_far(spark: SparkSession, work_dir: str, dim: DataFrame) -> DataFrame:
    """One row per alarm raised, with the all-clear that followed it, if any."""
    events = logged(spark, f"{work_dir}/events", EVENTS)
    alarms = events.where("event = 'alarm'").select("ticker_id", "last_landed_at", F.col("at").alias("silent_at"))
    clears = events.where("event = 'all_clear'").select("ticker_id", "last_landed_at", F.col("at").alias("back_at"))
    return alarms.join(clears, ["ticker_id", "last_landed_at"], "left").join(dim.select("ticker_id", "symbol"), "ticker_id").select(
        "ticker_id", "symbol", "last_landed_at", "silent_at", "back_at"
    )
