"""Loading landed responses into the bar table: strict and upsert policies.

Responses apply in (landed_at, response_id) order. Under the **strict**
policy a response writes only its valid bars newer than its ticker's
watermark, the newest bar stored so far. That watermark is the stored
maximum or the newest valid bar of any earlier response of the ticker,
whichever is later, so it is a running maximum over responses
(``running_max_before``). No per-response loop is needed. It also follows
that a key is written by at most one response, and never one already stored.
The **upsert** policy writes every valid bar; per key the copy of the latest
response wins, then the highest seq.

Everything here is per response (a few hundred rows) or per bar key, so a
symbol fetched far more often than the others adds keys, not a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.operators.cleaning import PRICE_FIELDS, typed_bars
from candlewick.operators.sequence import day_bucket, running_max_before
from candlewick.operators.tickers import symbol_status, watermarks
from candlewick.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES


@dataclass
class LoadResult:
    """What one load writes and reports."""

    written: DataFrame   # bar rows to write, replacing rows of the same key
    summary: DataFrame   # one row per landed response
    rejected: DataFrame  # responses whose symbol is unknown or inactive


def landed_responses(parsed: DataFrame, dim: DataFrame) -> DataFrame:
    """One row per response: symbol, landed_at, row count, newest valid bar,
    resolved ticker_id (null if rejected) and resolution status."""
    # A response is one fetch of one symbol, so grouping by the symbol too
    # changes nothing and keeps the aggregation hash-based.
    per_response = parsed.groupBy("response_id", "symbol").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("bars"),
        F.max(F.when(F.col("reason").isNull(), F.col("fetched_at"))).alias("max_valid"),
        F.count_if(F.col("reason").isNull()).alias("valid_bars"),
    )
    statuses = symbol_status(per_response.select("symbol").distinct(), dim)
    return per_response.join(statuses, "symbol", "left")


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot load, with their size and why."""
    return responses.where(F.col("ticker_id").isNull()).select(
        "response_id", "symbol", "landed_at", "bars",
        F.when(F.col("status") == "inactive", F.lit("inactive"))
        .otherwise(F.lit("unknown"))
        .alias("reason"),
    )


def with_tickers(parsed: DataFrame, dim: DataFrame) -> DataFrame:
    """Parsed rows as loads need them: with ticker_id and the response's landing time, without the vendor's strings.

    For rows that :func:`parse_rows` left partitioned by response: no row moves, where
    a later join with a large table of responses would shuffle them all again.
    """
    own = Window.partitionBy("response_id", "symbol")
    known = symbol_status(dim.select("symbol").distinct(), dim).where("ticker_id IS NOT NULL").select("symbol", "ticker_id")
    timed = parsed.drop("datetime", *PRICE_FIELDS, "volume").withColumn("response_landed_at", F.min("landed_at").over(own))
    return timed.join(F.broadcast(known), "symbol", "left")


def resolved_bars(parsed: DataFrame, responses: DataFrame | None = None) -> DataFrame:
    """Valid bars of resolved responses, with ticker_id and the response's landing time.

    Rows from :func:`with_tickers` need no ``responses``.
    """
    if "ticker_id" in parsed.columns:
        return typed_bars(parsed, "ticker_id", "response_landed_at").where("ticker_id IS NOT NULL")
    resolved = responses.where(F.col("ticker_id").isNotNull()).select(
        "response_id", "ticker_id", F.col("landed_at").alias("response_landed_at")
    )
    return typed_bars(parsed).join(resolved, "response_id")


def response_watermarks(responses: DataFrame, marks: DataFrame) -> DataFrame:
    """Per resolved response, the watermark it is checked against (strict).

    ``marks`` holds (ticker_id, watermark): the newest stored bar per ticker.
    """
    resolved = responses.where(F.col("ticker_id").isNotNull())
    scanned = running_max_before(
        resolved,
        ["ticker_id"],
        ["landed_at", "response_id"],
        "max_valid",
        day_bucket("landed_at"),
        "prior_max",
    )
    return scanned.join(marks, "ticker_id", "left").select(
        "response_id", "ticker_id",
        F.greatest(F.col("watermark"), F.col("prior_max")).alias("watermark_was"),
    )


def bars_after_watermark(parsed: DataFrame, responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Valid bars of resolved responses newer than the stored watermark (one batch)."""
    # The watermark travels with the response, of which a ticker has far fewer than bars.
    marks = responses.join(watermarks(stored), "ticker_id", "left").select("response_id", "watermark")
    return (
        resolved_bars(parsed, responses).join(marks, "response_id")
        .where(F.col("watermark").isNull() | (F.col("fetched_at") > F.col("watermark")))
        .select("response_id", "seq", "ticker_id", "fetched_at", *BAR_VALUES)
    )


def _as_written(rows: DataFrame, now: datetime | None) -> DataFrame:
    stamp = F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
    return rows.withColumn("ingested_at", stamp).select(*BAR_COLUMNS)


def strict_load(
    parsed: DataFrame,
    dim: DataFrame,
    stored_marks: DataFrame,
    now: datetime | None = None,
    responses: DataFrame | None = None,
) -> LoadResult:
    """Plan a strict load of parsed landed rows.

    ``stored_marks`` holds (ticker_id, watermark) of the bar table, e.g.
    ``watermarks(stored)`` or the watermark table kept beside the bar table.
    ``responses`` may pass ``landed_responses`` already computed.
    """
    responses = landed_responses(parsed, dim) if responses is None else responses
    marks = response_watermarks(responses, stored_marks)
    bars = typed_bars(parsed)
    if "ticker_id" in parsed.columns:
        # Most bars are stored already; they need not move to meet their response's watermark.
        newer = F.col("watermark").isNull() | (F.col("fetched_at") > F.col("watermark"))
        bars = resolved_bars(parsed).join(F.broadcast(stored_marks), "ticker_id", "left").where(newer).drop("ticker_id", "watermark")
    # Read for the summary and for the writes.
    fresh = bars.join(marks, "response_id").where(
        F.col("watermark_was").isNull() | (F.col("fetched_at") > F.col("watermark_was"))
    ).checkpoint()
    counts = fresh.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("rows_upserted"),
        F.max("fetched_at").alias("new_high_ts"),
    )
    summary = (
        responses.select("response_id", "symbol", "ticker_id")
        .join(marks.select("response_id", "watermark_was"), "response_id", "left")
        .join(counts, "response_id", "left")
        .select(
            "response_id", "symbol", "ticker_id",
            F.coalesce(F.col("rows_upserted"), F.lit(0)).cast("long").alias("rows_upserted"),
            "watermark_was", "new_high_ts",
            F.when(F.col("ticker_id").isNotNull(), F.lit("success"))
            .otherwise(F.lit("rejected"))
            .alias("status"),
        )
    )
    # A bar time repeated inside one response keeps the row with the highest seq.
    written = _as_written(fresh.where(F.col("last_in_response")), now)
    return LoadResult(written, summary, rejected_responses(responses))


def last_write_wins(bars: DataFrame) -> DataFrame:
    """One row per bar key: the copy of the latest response (landed_at, then
    response_id), then the highest seq, with the response it came from.

    ``max_by`` is aggregated partially before the shuffle, so a bar landed
    many times moves once per input partition, not once per copy.
    """
    order = F.struct("response_landed_at", "response_id", "seq")
    return (
        bars.groupBy(*BAR_KEY)
        .agg(F.max_by(F.struct(*BAR_VALUES, "response_id"), order).alias("bar"))
        .select(*BAR_KEY, "bar.*")
    )


def changed_rows(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidate bars whose key is new or whose values differ from the stored row."""
    current = stored.select(*BAR_KEY, *[F.col(c).alias(f"_old_{c}") for c in BAR_VALUES])
    same = F.lit(True)
    for c in BAR_VALUES:
        same = same & F.col(c).eqNullSafe(F.col(f"_old_{c}"))
    return (
        candidates.join(current.withColumn("_stored", F.lit(True)), BAR_KEY, "left")
        .where(F.col("_stored").isNull() | ~same)
        .drop(*[f"_old_{c}" for c in BAR_VALUES], "_stored")
    )


def upserted_bars(landed: DataFrame, stored: DataFrame, now: datetime | None = None) -> DataFrame:
    """The rows that an upsert of the valid bars ``landed`` writes over ``stored``."""
    return _as_written(changed_rows(last_write_wins(landed).drop("response_id"), stored), now)


def upsert_load(
    parsed: DataFrame,
    dim: DataFrame,
    stored: DataFrame,
    now: datetime | None = None,
    responses: DataFrame | None = None,
) -> LoadResult:
    """Plan an upsert load: every valid bar of a resolved response, latest copy wins.

    Rows equal to what is stored are not rewritten, so replaying the same
    landings changes nothing.
    """
    responses = landed_responses(parsed, dim) if responses is None else responses
    written = upserted_bars(resolved_bars(parsed, responses), stored, now)
    resolved = F.col("ticker_id").isNotNull()
    summary = responses.select(
        "response_id", "symbol", "ticker_id",
        F.when(resolved, F.col("valid_bars")).otherwise(0).cast("long").alias("rows_upserted"),
        F.lit(None).cast("timestamp").alias("watermark_was"),
        F.when(resolved, F.col("max_valid")).alias("new_high_ts"),
        F.when(resolved, F.lit("success")).otherwise(F.lit("rejected")).alias("status"),
    )
    return LoadResult(written, summary, rejected_responses(responses))


def lost_corrections(stored: DataFrame, strict_written: DataFrame, upsert_latest: DataFrame) -> DataFrame:
    """Keys where the upsert result differs from the strict result.

    Only keys the upsert writes can differ, so the comparison joins those
    keys with the strict writes and the stored rows instead of comparing two
    whole bar tables.
    """
    strict_new = strict_written.select(
        *BAR_KEY, *[F.col(c).alias(f"_s_{c}") for c in BAR_VALUES]
    ).withColumn("_s_new", F.lit(True))
    old = stored.select(*BAR_KEY, *[F.col(c).alias(f"_o_{c}") for c in BAR_VALUES]).withColumn(
        "_o_present", F.lit(True)
    )
    joined = upsert_latest.join(strict_new, BAR_KEY, "left").join(old, BAR_KEY, "left")

    def strict_value(c: str):
        return F.when(F.col("_s_new").isNotNull(), F.col(f"_s_{c}")).otherwise(F.col(f"_o_{c}"))

    strict_present = F.col("_s_new").isNotNull() | F.col("_o_present").isNotNull()
    same = F.lit(True)
    for c in BAR_VALUES:
        same = same & F.col(c).eqNullSafe(strict_value(c))
    return joined.where(~strict_present | ~same).select(
        *BAR_KEY,
        strict_value("close").alias("strict_close"),
        F.col("close").alias("upsert_close"),
        strict_value("volume").alias("strict_volume"),
        F.col("volume").alias("upsert_volume"),
    )
