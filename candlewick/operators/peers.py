"""Tickers whose daily returns move together."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Returns have three places and are compared as whole thousandths.
_UNITS = 1000


def _matrices(own: pd.DataFrame, other: pd.DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """For both sides, one row per ticker and one column per day: returns (0 where missing), and which are there."""
    sides = (own, other)
    dates, place = np.unique(np.concatenate([d for side in sides for d in side["dates"]]), return_inverse=True)
    values = np.concatenate([v for side in sides for v in side["returns"]])
    # Sums of products must stay exact: as floating point, or else as whole numbers of any size.
    kind = np.float64 if len(dates) * int(np.abs(values).max()) ** 2 < 1 << 53 else object
    out, start = [], 0
    for side in sides:
        sizes = side["dates"].map(len).to_numpy()
        row, cells = np.repeat(np.arange(len(side)), sizes), slice(start, start + sizes.sum())
        returns, known = np.zeros((len(side), len(dates)), kind), np.zeros((len(side), len(dates)), kind)
        returns[row, place[cells]], known[row, place[cells]] = values[cells], 1
        out.append((returns, known))
        start = cells.stop
    return out


def best_peers(own: pd.DataFrame, other: pd.DataFrame, n: int, min_days: int) -> pd.DataFrame:
    """The ``n`` tickers of ``other`` that correlate best with each of ``own``, by days that both have.

    Columns of both: ``ticker_id``, ``dates`` and ``returns`` (whole numbers).
    """
    (x, has_x), (y, has_y) = _matrices(own, other)
    days = (has_x @ has_y.T).astype(np.int64)
    ids, peers = own["ticker_id"].to_numpy(), other["ticker_id"].to_numpy()
    a, b = np.nonzero((days >= max(min_days, 1)) & (ids[:, None] != peers))

    def total(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.array([int(v) for v in (left @ right.T)[a, b]], object)

    count, sum_x, sum_y = days[a, b].astype(object), total(x, has_y), total(has_x, y)
    spread_x = count * total(x * x, has_y) - sum_x * sum_x
    spread_y = count * total(has_x, y * y) - sum_y * sum_y
    shared = (count * total(x, y) - sum_x * sum_y).astype(np.float64)
    moves = (spread_x > 0) & (spread_y > 0)
    a, b = a[moves], b[moves]
    scale = np.sqrt(spread_x[moves].astype(np.float64)) * np.sqrt(spread_y[moves].astype(np.float64))
    found = pd.DataFrame({"ticker_id": ids[a], "peer_id": peers[b], "correlation": np.round(shared[moves] / scale, 6), "days": days[a, b]})
    return found.sort_values(["correlation", "peer_id"], ascending=[False, True]).groupby("ticker_id").head(n)


def peer_tickers(daily: DataFrame, n: int = 5, min_days: int = 60, block_tickers: int = 256) -> DataFrame:
    """For each ticker, the ``n`` others whose ``day_return`` correlates best with its own.

    Only days on which both have a return count, and there must be ``min_days`` of
    them. Correlations have 6 places; equal ones go to the smaller id. A ticker whose
    returns are all equal on the shared days has no correlation with the other.

    Tickers are dealt into blocks, and two blocks are compared at a time by matrix
    products over their days. Each comparison returns ``n`` peers a ticker, so that the
    pairs of tickers are never written out. A ticker's days, about 250 a year, are one row.
    """
    series = (
        daily.where("day_return IS NOT NULL")
        .groupBy("ticker_id")
        .agg(F.collect_list(F.struct(F.unix_date("trade_date").alias("date"), (F.col("day_return") * _UNITS).cast("long").alias("units"))).alias("days"))
        .selectExpr("ticker_id", "days.date AS dates", "days.units AS returns")
        .checkpoint()
    )
    blocks = max(1, -(-series.count() // block_tickers))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def dealt(own: str, other: str) -> DataFrame:
        placed = series.withColumn(own, F.pmod(F.xxhash64("ticker_id"), F.lit(blocks)).cast("int"))
        return placed.withColumn(other, every).withColumn("is_own", F.lit(own == "block"))

    def compare(both: pd.DataFrame) -> pd.DataFrame:
        own, other = both[both["is_own"]], both[~both["is_own"]]
        if own.empty or other.empty:
            return pd.DataFrame({"ticker_id": [], "peer_id": [], "correlation": [], "days": []})
        return best_peers(own, other, n, min_days)

    # Both sides in one table: of two grouped together, a count of the result would read only the keys.
    sides = dealt("block", "against").unionByName(dealt("against", "block"))
    found = sides.groupBy("block", "against").applyInPandas(compare, "ticker_id long, peer_id long, correlation double, days long")
    order = Window.partitionBy("ticker_id").orderBy(F.desc("correlation"), "peer_id")
    ranked = found.withColumn("peer_rank", F.row_number().over(order)).where(F.col("peer_rank") <= n)
    return ranked.select("ticker_id", "peer_rank", "peer_id", "correlation", "days")
