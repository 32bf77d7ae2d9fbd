"""Global row ranks without a global sort in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked(rows: DataFrame, name: str, within: list[str], bucket: str, order: list[str]) -> DataFrame:
    """Add ``name``, the rank of a row from 0 within the groups ``within``.

    ``bucket`` is a column whose order agrees with ``order`` and that splits a
    group into pieces small enough for one task. Rows are ranked inside their
    piece; the sizes of the pieces before it, a small table, give the offset.
    """
    counts = rows.groupBy(*within, bucket).agg(F.count("*").alias("size_"))
    before = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*within, bucket, F.coalesce(F.sum("size_").over(before), F.lit(0)).alias("offset_"))
    inside = F.row_number().over(Window.partitionBy(*within, bucket).orderBy(*order)) - 1
    return rows.withColumn("inside_", inside).join(offsets, [*within, bucket]).withColumn(name, F.col("offset_") + F.col("inside_")).drop("inside_", "offset_")
