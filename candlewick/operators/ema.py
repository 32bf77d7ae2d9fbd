"""True exponential moving averages, and how far the mart's plain means stray.

ema_n starts at the first staged price and then follows
``ema = a * p + (1 - a) * previous ema`` with ``a = 2 / (n + 1)``. Long series
are cut into chunks. Each chunk is evaluated from its own rows alone, as if the
average before it were zero. The average that truly precedes it, carried from
chunk to chunk in a small table, then adds its decayed share. So every value
depends on the whole history, while no task holds more than one chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.indicators import positioned_chunks
from candlewick.operators.sequence import CHUNK, OWN, POSITION

EMA_CHUNK_ROWS = 4096


def true_ema(
    staged: DataFrame, spans: Sequence[int] = (12, 26), chunk_rows: int = EMA_CHUNK_ROWS
) -> DataFrame:
    """(ticker_id, fetched_at, ema_<n> for each span) for every staged bar."""
    spans = list(spans)
    prices = staged.select("ticker_id", "fetched_at", F.col("adj_close").cast("double").alias("p"))
    chunked = positioned_chunks(prices, 0, chunk_rows)
    names = [f"ema_{n}" for n in spans]
    averages = ", ".join(f"{c} double" for c in names)

    def recur(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf[pdf[OWN]].sort_values(POSITION)
        out = pdf[["ticker_id", CHUNK, "fetched_at"]].assign(step=range(1, len(pdf) + 1))
        first = pdf[CHUNK].iloc[0] == 0
        for n, name in zip(spans, names):
            before = pd.Series([pdf["p"].iloc[0] if first else 0.0])
            series = pd.concat([before, pdf["p"]])
            out[name] = series.ewm(alpha=2 / (n + 1), adjust=False).mean().to_numpy()[1:]
        return out

    def carry(ends: pd.DataFrame) -> pd.DataFrame:
        ends = ends.sort_values(CHUNK)
        for n, name in zip(spans, names):
            before, carried = 0.0, []
            for value, rows in zip(ends[name], ends["step"]):
                carried.append(before)
                before = value + (1 - 2 / (n + 1)) ** rows * before
            ends[name] = carried
        return ends[["ticker_id", CHUNK, *names]]

    alone = chunked.groupBy("ticker_id", CHUNK).applyInPandas(
        recur, f"ticker_id long, {CHUNK} long, fetched_at timestamp, step long, {averages}"
    ).checkpoint()
    ends = alone.groupBy("ticker_id", CHUNK).agg(F.max("step").alias("step"), *(F.max_by(c, "step").alias(c) for c in names))
    carried = ends.groupBy("ticker_id").applyInPandas(carry, f"ticker_id long, {CHUNK} long, {averages}")
    carried = carried.select("ticker_id", CHUNK, *(F.col(c).alias(f"{c}_before") for c in names))
    return alone.join(carried, ["ticker_id", CHUNK]).select(
        "ticker_id",
        "fetched_at",
        *(
            (F.col(c) + F.pow(F.lit(1 - 2 / (n + 1)), F.col("step")) * F.col(f"{c}_before")).alias(c)
            for n, c in zip(spans, names)
        ),
    )


def ema_gap_summary(approx: DataFrame, exact: DataFrame, tolerance: float = 0.02) -> DataFrame:
    """Per ticker: bars, bars whose plain-mean EMA is off by more than
    ``tolerance`` (relative) and the largest relative gaps, for spans 12 and 26."""
    joined = approx.select("ticker_id", "fetched_at", "ema_12", "ema_26").join(
        exact.withColumnRenamed("ema_12", "true_12").withColumnRenamed("ema_26", "true_26"),
        ["ticker_id", "fetched_at"],
    )
    gap12 = F.abs(F.col("ema_12").cast("double") - F.col("true_12")) / F.col("true_12")
    gap26 = F.abs(F.col("ema_26").cast("double") - F.col("true_26")) / F.col("true_26")
    return (
        joined.select("ticker_id", gap12.alias("g12"), gap26.alias("g26"))
        .groupBy("ticker_id")
        .agg(
            F.count(F.lit(1)).alias("bars"),
            F.count_if(F.col("g12") > tolerance).alias("over_12"),
            F.count_if(F.col("g26") > tolerance).alias("over_26"),
            F.max("g12").alias("max_gap_12"),
            F.max("g26").alias("max_gap_26"),
        )
    )
