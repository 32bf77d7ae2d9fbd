"""Ordered work on long per-key series without sorting a whole key in one task.

Rolling indicators and running watermarks are defined over a ticker's bars
in time order. The plain plan, a window partitioned by ticker, sorts every
ticker in a single task, so a ticker holding a large share of the rows
would hold up the whole job. These helpers give every row its position in
its key's order using only bounded sorts, then cut each key into chunks
of a fixed number of rows that overlap by the rows the computation looks
back at. Each chunk is sorted and windowed independently.

1. ``with_positions``: count rows per key and coarse time bucket (a small
   table), turn the counts into bucket offsets with a window over that
   small table, then number rows inside each (key, bucket).
2. ``with_chunks``: chunk = position // size; a row is also copied into the
   following chunks when it lies within ``context`` rows of their start.
3. ``running_max_before``: a two-level prefix maximum (per bucket, then
   inside the bucket) for values that must see every earlier row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION = "_pos"
CHUNK = "_chunk"
OWN = "_own"
_BUCKET = "_bucket"


def month_bucket(col_name: str) -> Column:
    return F.date_trunc("month", F.col(col_name))


def day_bucket(col_name: str) -> Column:
    return F.date_trunc("day", F.col(col_name))


def with_positions(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    position: str = POSITION,
) -> DataFrame:
    """Add the 0-based position of each row within ``key`` in ``order`` order.

    ``bucket`` must be non-decreasing in ``order`` (a time bucket of the first
    order column). Only one (key, bucket) is ever sorted in a task.
    """
    key = list(key)
    bucketed = df.withColumn(_BUCKET, bucket)
    counts = bucketed.groupBy(*key, _BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*key).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *key, _BUCKET, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*key, _BUCKET).orderBy(*order)
    return (
        bucketed.join(offsets, [*key, _BUCKET])
        .withColumn(position, F.col("_offset") + F.row_number().over(inside) - 1)
        .drop(_BUCKET, "_offset")
    )


def with_chunks(
    df: DataFrame,
    size: int,
    context: int,
    position: str = POSITION,
    chunk: str = CHUNK,
    own: str = OWN,
) -> DataFrame:
    """Assign rows to fixed-size chunks of positions, overlapping by ``context``.

    ``own`` is true in the row's home chunk and false in the chunks that
    only read it as look-back context. Results must be kept from own rows only.
    """
    if size <= 0 or context < 0:
        raise ValueError("chunk size must be positive and context non-negative")
    home = F.floor(F.col(position) / F.lit(size))
    reach = F.floor((F.col(position) + F.lit(context)) / F.lit(size))
    return (
        df.withColumn("_home", home)
        .withColumn(chunk, F.explode(F.sequence(F.col("_home"), reach)))
        .withColumn(own, F.col(chunk) == F.col("_home"))
        .drop("_home")
    )


def running_max_before(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """Maximum of ``value`` over all rows of the same key that come earlier.

    Null when no earlier row has a value. Computed per (key, bucket) with a
    carry from earlier buckets, so no task sorts a whole key.
    """
    key = list(key)
    bucketed = df.withColumn(_BUCKET, bucket)
    per_bucket = bucketed.groupBy(*key, _BUCKET).agg(F.max(value).alias("_bucket_max"))
    earlier_buckets = Window.partitionBy(*key).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = per_bucket.select(
        *key, _BUCKET, F.max("_bucket_max").over(earlier_buckets).alias("_carry")
    )
    earlier_rows = Window.partitionBy(*key, _BUCKET).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        bucketed.join(carry, [*key, _BUCKET])
        .withColumn(out, F.greatest(F.col("_carry"), F.max(value).over(earlier_rows)))
        .drop(_BUCKET, "_carry")
    )


def running(
    df: DataFrame, key: Sequence[str], order: Sequence[str], value: str, bucket: Column, out: str, fold: str
) -> DataFrame:
    """The ``sum``, ``product``, ``min`` or ``max`` (``fold``) of ``value`` over the rows of a key up to and with each row.

    Computed per (key, bucket) with a carry from earlier buckets, like
    :func:`running_max_before`.
    """
    folds = {
        "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + b),
        "product": (F.product, lambda a, b: F.coalesce(a, F.lit(1.0)) * F.coalesce(b, F.lit(1.0))),
        "min": (F.min, F.least),
        "max": (F.max, F.greatest),
    }
    gather, join = folds[fold]
    key = list(key)
    bucketed = df.withColumn(_BUCKET, bucket)
    before = Window.partitionBy(*key).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = bucketed.groupBy(*key, _BUCKET).agg(gather(value).alias("_all"))
    carry = per_bucket.select(*key, _BUCKET, gather("_all").over(before).alias("_carry"))
    inside = Window.partitionBy(*key, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        bucketed.join(carry, [*key, _BUCKET])
        .withColumn(out, join(F.col("_carry"), gather(value).over(inside)))
        .drop(_BUCKET, "_carry")
    )
