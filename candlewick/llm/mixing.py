"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MOST = 32.0
_TERMS = 120
_SPREAD = 16


def tempered_weights(docs: DataFrame, exponent: float, source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Target weights (``source``, ``weight``) proportional to each source's volume to a power.

    An exponent below 1 lifts small sources against large ones.
    """
    volume = F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + 1).cast("double")
    return docs.groupBy(F.col(source_column).alias("source")).agg(F.pow(volume, F.lit(exponent)).alias("weight"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float = 1.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    seed: int = 23,
) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its target share, in random order.

    ``weights`` has one row per source (``source``, ``weight``); they need not
    add up to one. The output holds about ``epochs`` times the input's volume,
    measured in UTF-8 bytes plus one a text. A document of a source appears a
    Poisson number of times whose mean is the source's target volume over its
    present volume. The number is found by inverting the distribution at a value
    hashed from the id, so a rerun gives the same mixture.

    Returns the columns of ``docs`` and ``copy``, which counts a document's
    appearances from 0 (a column of that name is replaced). A source that is
    missing from ``weights``, or whose weight is null or not positive, is left
    out; null is a source like any other. Repeated rows are repeated alike.
    """
    given = [c for c in docs.columns if c != "copy"]
    source = F.col(source_column)
    volume = F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + 1).cast("double")
    volumes = docs.groupBy(source.alias("at_")).agg(volume.alias("volume_"))
    wanted = weights.where("weight > 0").select(F.col("source").alias("source_"), "weight")
    known = volumes.join(wanted, volumes["at_"].eqNullSafe(wanted["source_"]))
    sums = known.agg(F.sum("weight").alias("weights_")).crossJoin(volumes.agg(F.sum("volume_").alias("total_")))
    mean = F.col("weight") / F.col("weights_") * F.col("total_") * F.lit(float(epochs)) / F.col("volume_")
    # A Poisson number is the sum of independent ones with smaller means, so a
    # large mean is drawn in parts and the table of probabilities stays short.
    rates = known.join(F.broadcast(sums)).select("at_", mean.alias("mean_")).withColumn("parts_", F.ceil(F.col("mean_") / _MOST))
    rates = rates.withColumn("part_mean_", F.col("mean_") / F.col("parts_"))
    steps = F.aggregate(
        F.sequence(F.lit(1), F.lit(_TERMS)),
        F.struct(F.exp(-F.col("part_mean_")).alias("p"), F.array(F.exp(-F.col("part_mean_"))).alias("below")),
        lambda s, k: F.struct(
            (s["p"] * F.col("part_mean_") / k).alias("p"),
            F.concat(s["below"], F.array(F.element_at(s["below"], -1) + s["p"] * F.col("part_mean_") / k)).alias("below"),
        ),
    )
    rates = rates.select("at_", "parts_", steps["below"].alias("below_"))
    rates = rates.withColumn("spread_", F.explode(F.sequence(F.lit(0), F.lit(_SPREAD - 1))))

    spread = docs.select(*given, source.alias("from_"), F.pmod(F.xxhash64(id_column), F.lit(_SPREAD)).cast("int").alias("spread_"))
    rated = spread.join(rates, spread["from_"].eqNullSafe(rates["at_"]) & (spread["spread_"] == rates["spread_"]))

    def drawn(part: Column) -> Column:
        uniform = F.xxhash64(F.lit(seed), F.col(id_column), part) / F.lit(2.0**64) + 0.5
        return F.size(F.filter("below_", lambda below: below <= uniform))

    counts = F.transform(F.sequence(F.lit(1), F.col("parts_")), drawn)
    number = F.aggregate(counts, F.lit(0), lambda total, n: total + n)
    repeated = rated.withColumn("number_", number).where("number_ > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("number_") - 1)))
    shuffled = repeated.select(*given, "copy", F.xxhash64(F.lit(seed), "copy", id_column).alias("shuffle_"))
    return shuffled.repartition("shuffle_").sortWithinPartitions("shuffle_").drop("shuffle_")
