"""The tickers that an unknown symbol most likely means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.operators.tickers import active_symbols


def plain_symbol(symbol: Column) -> Column:
    """The symbol without white space at its ends, a to z in upper case."""
    trimmed = F.regexp_replace(symbol, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.translate(trimmed, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def _shortened(word: str, times: int) -> Column:
    """The distinct strings left after deleting up to ``times`` characters of column ``word``."""
    cut = f"transform(sequence(1, length(w)), i -> concat(left(w, i - 1), substr(w, i + 1)))"
    kept = f"array({word})"
    for _ in range(times):
        kept = f"array_distinct(concat({kept}, flatten(transform({kept}, w -> CASE WHEN w = '' THEN array('') ELSE {cut} END))))"
    return F.expr(kept)


def suggest_symbols(symbols: DataFrame, dim: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each symbol that no ticker has, the active tickers nearest by edit distance.

    All tickers at the smallest distance are returned if it is at most
    ``max_distance``; a symbol without one has a row of nulls. Two strings within that
    distance have a string in common that is left after deleting as many characters
    from either, so that they are joined on those and no symbol is compared with
    every ticker. Symbols too long for any ticker are not taken apart.
    """
    unknown = symbols.select("symbol").distinct().join(dim.select("symbol"), "symbol", "left_anti").withColumn("_plain", plain_symbol(F.col("symbol")))
    known = active_symbols(dim).select("ticker_id", F.col("symbol").alias("suggestion")).withColumn("_own", plain_symbol(F.col("suggestion")))
    longest = known.agg(F.coalesce(F.max(F.length("_own")), F.lit(0))).first()[0] + max_distance
    typed = unknown.where(F.length("_plain") <= longest).select("symbol", "_plain", F.explode(_shortened("_plain", max_distance)).alias("_part"))
    held = known.select("*", F.explode(_shortened("_own", max_distance)).alias("_part"))
    pairs = typed.join(held, "_part").withColumn("distance", F.levenshtein("_plain", "_own")).where(F.col("distance") <= max_distance)
    nearest = pairs.groupBy("symbol").agg(F.min("distance").alias("distance"))
    best = pairs.join(nearest, ["symbol", "distance"]).select("symbol", "ticker_id", "suggestion", "distance").distinct()
    return unknown.select("symbol").join(best, "symbol", "left").select("symbol", "ticker_id", "suggestion", F.col("distance").cast("int").alias("distance"))
