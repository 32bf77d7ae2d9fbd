"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.ranks import ranked

ROWS_PER_PIECE = 20_000


def stratified_shards(
    rows: DataFrame, shards: int, id_column: str = "doc_id", source_column: str = "source", seed: int = 17
) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 within the shard) to every row.

    The rows of each source are shuffled by a seeded hash of the id and ranked.
    Sorting all rows by their fractional rank, ``(rank + 0.5) / rows of the
    source``, interleaves the sources in proportion, and cutting that order into
    equal runs gives shards whose row counts differ by at most one and whose
    sources follow the whole table's mixture.

    Rows without a source form a source of their own. Rows with equal ids are
    ordered by their other columns; equal rows may take each other's place.
    Columns named ``shard`` or ``slot`` are replaced.
    """
    given = [c for c in rows.columns if c not in ("shard", "slot")]
    total = rows.count()
    pieces = max(1, -(-total // ROWS_PER_PIECE))
    shuffled = rows.select(
        *given,
        F.coalesce(F.concat(F.lit("s"), F.col(source_column).cast("string")), F.lit("")).alias("source_"),
        F.xxhash64(F.lit(seed), id_column).alias("shuffle_"),
        F.xxhash64(*given).alias("tie_"),
    ).withColumn("piece_", F.floor((F.col("shuffle_") / F.lit(2.0**64) + 0.5) * pieces))
    sizes = shuffled.groupBy("source_").agg(F.count("*").alias("rows_"))
    placed = ranked(shuffled, "rank_", ["source_"], "piece_", ["shuffle_", "tie_"]).join(sizes, "source_")
    placed = placed.withColumn("fraction_", (F.col("rank_") + 0.5) / F.col("rows_"))
    placed = placed.withColumn("piece_", F.floor(F.col("fraction_") * pieces)).checkpoint()
    order = ["fraction_", "source_", "rank_"]
    cut = ranked(placed.withColumn("all_", F.lit(0)), "position_", ["all_"], "piece_", order)
    shard = F.expr(f"CAST((position_ * {shards}) div {max(total, 1)} AS INT)")
    first = F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    return cut.withColumn("shard", shard).select(*given, "shard", (F.col("position_") - first).alias("slot"))
