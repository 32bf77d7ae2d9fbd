"""A keyed table laid out by calendar month of its time column.

The bar table (and the indicator mart kept incrementally) is stored as
Parquet partitioned by ``month`` = ``yyyy_MM`` of the UTC time column, with
half-open months. Range reads filter on the partition column as well as the
time, so other months are never listed or read. A merge rewrites only the
months its rows fall in: it stages the merged contents of those months
first and then swaps them in with dynamic partition overwrite, so a failed
write can simply be repeated. Within each month, files are sorted by key so
Parquet statistics let readers skip row groups.

A table may start from rows that lie elsewhere (``base``). Nothing is copied at
the start: a month is read from the base until a load first changes it, and only
then written below the table's own path.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.schemas import BAR_KEY, BAR_TABLE
from candlewick.sources.tables import committed, subfolders

MONTH = "month"


def month_label(ts: Column) -> Column:
    """'yyyy_MM' of a UTC instant (the session time zone is UTC)."""
    return F.date_format(ts, "yyyy_MM")


def month_of(instant: datetime) -> str:
    return instant.astimezone(timezone.utc).strftime("%Y_%m")


def months_overlapping(start: datetime, end: datetime) -> tuple[str, str]:
    """First and last month label touched by the half-open range [start, end)."""
    last = end - timedelta(microseconds=1)
    return month_of(start), month_of(last)


def month_start(label: str, months_later: int = 0) -> datetime:
    """First instant of a labelled month, or of one some months later."""
    year, month = (int(x) for x in label.split("_"))
    count = year * 12 + month - 1 + months_later
    return datetime(count // 12, count % 12 + 1, 1, tzinfo=timezone.utc)


def previous_month(label: str) -> str:
    return month_of(month_start(label, -1))


class LatestTimes:
    """Latest time per entity, kept beside a month table (one row per ticker).

    Loads need every ticker's newest bar time. Aggregating it from the bar
    table would scan the whole history on every load; this small table is
    advanced with each merge instead and rebuilt from the bars when missing.
    """

    def __init__(self, spark: SparkSession, path: str, entity: str, time_col: str):
        self.spark = spark
        self.path = path
        self.entity = entity
        self.time_col = time_col

    def _schema(self) -> T.StructType:
        return T.StructType([
            T.StructField(self.entity, T.LongType()),
            T.StructField("watermark", T.TimestampType()),
        ])

    def read(self) -> DataFrame | None:
        return committed(self.spark, self.path, self._schema())

    def _latest(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(self.entity).agg(F.max(self.time_col).alias("watermark"))

    def rebuild(self, rows: DataFrame) -> DataFrame:
        self._latest(rows).repartition(1).write.mode("overwrite").parquet(self.path)
        return self.read()

    def advance(self, written: DataFrame) -> None:
        """Fold the newest times of ``written`` into the table.

        A missing table stays missing, since ``written`` alone does not know every
        entity; the next reader rebuilds it from all bars.
        """
        current = self.read()
        if current is None:
            return
        fresh = current.unionByName(self._latest(written)).groupBy(self.entity).agg(
            F.max("watermark").alias("watermark")
        )
        # Checkpointed first, so the overwrite never reads the files it replaces.
        fresh.repartition(1).checkpoint(eager=True).write.mode("overwrite").parquet(self.path)


class MonthTable:
    """A month-partitioned Parquet table with a unique key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: T.StructType = BAR_TABLE,
        key: Sequence[str] = tuple(BAR_KEY),
        time_col: str = "fetched_at",
        track_latest: bool = True,
        base: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.key = list(key)
        self.time_col = time_col
        self.base = base
        self.latest_times = (
            LatestTimes(spark, f"{self.path}_watermarks", self.key[0], time_col)
            if track_latest else None
        )

    def watermarks(self) -> DataFrame:
        """(entity, watermark): the newest time per entity (first key column)."""
        if self.latest_times is None:
            raise ValueError("this table does not track its latest times")
        marks = self.latest_times.read()
        return marks if marks is not None else self.latest_times.rebuild(self.read())

    def read_months(self, months: Sequence[str]) -> DataFrame:
        """Rows of the given months only (partition pruning)."""
        rows = self.read().where(F.col(MONTH).isin(list(months)))
        return self._within(rows, month_start(min(months)), month_start(max(months), 1)) if months else rows

    def read_since(self, first_month: str) -> DataFrame:
        """Rows of ``first_month`` and later months."""
        return self._within(self.read().where(F.col(MONTH) >= first_month), start=month_start(first_month))

    def read_before(self, month: str) -> DataFrame:
        return self._within(self.read().where(F.col(MONTH) < month), end=month_start(month))

    def _within(self, rows: DataFrame, start: datetime | None = None, end: datetime | None = None) -> DataFrame:
        """Rows with ``start <= time < end``; this filter also reaches the files of a base without months."""
        if start is not None:
            rows = rows.where(F.col(self.time_col) >= F.lit(start).cast("timestamp"))
        if end is not None:
            rows = rows.where(F.col(self.time_col) < F.lit(end).cast("timestamp"))
        return rows

    def _reader(self, path: str) -> DataFrame:
        full = T.StructType([*self.schema.fields, T.StructField(MONTH, T.StringType())])
        return self.spark.read.schema(full).parquet(path)

    def written_months(self) -> list[str]:
        """Months that lie below the table's own path."""
        prefix = f"{MONTH}="
        return [f.removeprefix(prefix) for f in subfolders(self.spark, self.path) if f.startswith(prefix)]

    def exists(self) -> bool:
        return self.base is not None or bool(self.written_months())

    def read(self) -> DataFrame:
        """All rows, with the ``month`` column."""
        if self.base is None:
            return self._reader(self.path).select(*self.columns, MONTH)
        written = self.written_months()
        untouched = self.base.select(*self.columns, month_label(F.col(self.time_col)).alias(MONTH))
        if not written:
            return untouched
        own = self._reader(self.path).select(*self.columns, MONTH)
        return own.unionByName(untouched.where(~F.coalesce(MONTH, F.lit("")).isin(written)))

    def _take_over(self, months: Sequence[str]) -> None:
        """Write those of ``months`` that still lie in the base, so that they can be changed."""
        if self.base is None:
            return
        missing = sorted(set(months) - set(self.written_months()))
        if missing:
            self._overwrite_months(self._layout(self.read_months(missing)), self.path)

    def read_range(self, start: datetime, end: datetime) -> DataFrame:
        """Rows with ``start <= time < end``, reading only overlapping months."""
        first, last = months_overlapping(start, end)
        return self._within(self.read().where(F.col(MONTH).between(first, last)), start, end)

    def _layout(self, df: DataFrame) -> DataFrame:
        with_month = df.select(*self.columns).withColumn(MONTH, month_label(F.col(self.time_col)))
        return with_month.repartition(MONTH, self.key[0]).sortWithinPartitions(
            MONTH, *self.key
        )

    def _overwrite_months(self, df: DataFrame, path: str) -> None:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(MONTH)
            .parquet(path)
        )

    def write_all(self, df: DataFrame) -> None:
        """Write every month present in ``df``, replacing those months."""
        self._overwrite_months(self._layout(df), self.path)
        if self.latest_times is not None:
            self.latest_times.rebuild(df)

    def append_new(self, rows: DataFrame, staging_dir: str) -> list[str]:
        """Append rows whose keys the table does not hold yet.

        For loads that never replace a stored row (the strict policy only
        writes bars past the watermark), so nothing is rewritten: only the
        key columns of the touched months are read, to drop rows a replayed
        load already appended. Returns the months appended to.
        """
        months = self._months_of(rows)
        if not months:
            return []
        self._take_over(months)
        incoming = rows.select(*self.columns)
        if self.exists():
            held = self.read_months(months).select(*self.key)
            incoming = incoming.join(held, self.key, "left_anti")
        staged_path = f"{staging_dir.rstrip('/')}/append"
        staging = self._layout(incoming).write.mode("overwrite").option("partitionOverwriteMode", "static")
        staging.partitionBy(MONTH).parquet(staged_path)
        staged = self._reader(staged_path).select(*self.columns, MONTH)
        staged.write.mode("append").partitionBy(MONTH).parquet(self.path)
        if self.latest_times is not None:
            # From all rows: a load that stopped between the append and this
            # step finds nothing left to stage when it is repeated.
            self.latest_times.advance(rows)
        return months

    def _months_of(self, rows: DataFrame) -> list[str]:
        return sorted(
            r[0]
            for r in rows.select(month_label(F.col(self.time_col)).alias(MONTH)).distinct().collect()
        )

    def merge(self, updates: DataFrame, staging_dir: str) -> list[str]:
        """Replace rows by key with ``updates``, rewriting only touched months.

        ``updates`` must not read this table (stage it first). Returns the
        months rewritten; an empty batch rewrites nothing.
        """
        months = self._months_of(updates)
        if not months:
            return []
        self._take_over(months)
        incoming = updates.select(*self.columns)
        if self.exists():
            current = self.read_months(months).select(*self.columns)
            kept = current.join(incoming.select(*self.key), self.key, "left_anti")
            merged = kept.unionByName(incoming)
        else:
            merged = incoming
        staged_path = f"{staging_dir.rstrip('/')}/merge"
        self._overwrite_months(self._layout(merged), staged_path)
        staged = self._reader(staged_path).select(*self.columns, MONTH)
        self._overwrite_months(staged, self.path)
        if self.latest_times is not None:
            self.latest_times.advance(incoming)
        return months
