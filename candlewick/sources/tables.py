"""Read the landed and stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.schemas import TABLES


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.schema(TABLES[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the folders in ``path``; none where ``path`` is missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    return sorted(entry.getPath().getName() for entry in files.listStatus(folder) if entry.isDirectory())


def committed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The table at ``path``, or None where no finished write has left one.

    Spark marks a finished write with a ``_SUCCESS`` file; a folder without it
    is missing, empty or was left half written.
    """
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def logged(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """What a stream's micro-batches (those before ``before``, if given) left below ``folder``, each in ``epoch=<id>``."""
    if committed(spark, f"{folder}/epoch=0") is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, epoch long").parquet(folder)
    return (rows if before is None else rows.where(F.col("epoch") < before)).drop("epoch")
