"""Publishing marts and materialising intermediate results."""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from candlewick.sources.tables import committed, subfolders

#: Builds of a mart that stay: the current one and those that readers may still be in.
KEPT_BUILDS = 3
_MADE: dict[tuple[str, str], list[str]] = {}


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` in full with ``df`` and return the new table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def mart_table(root: str, name: str) -> str:
    """The fixed name under which any session reads the mart ``name`` below ``root``: database and view.

    The database is named after the folder.
    """
    database = re.sub(r"\W", "_", root.rstrip("/").rsplit("/", 1)[-1])
    return f"`{database}`.`{name}`"


def replace_mart(df: DataFrame, root: str, name: str) -> DataFrame:
    """Make ``df`` the mart ``name`` below ``root``, in place of the one before, and return it.

    Each build is a folder of its own, named by its time in UTC, and the newest
    finished one is the mart. The view :func:`mart_table` is then pointed at it in
    one step, so that a plain read gives a whole build, old or new, at any time. A
    build that fails leaves the last mart in force. Of the builds that this process
    made, the last ``KEPT_BUILDS`` stay for those who still read them.
    """
    spark, root = df.sparkSession, root.rstrip("/")
    built = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    path = f"{root}/{name}/{built}"
    mart = publish(df, path)
    view = mart_table(root, name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {view.partition('.')[0]} LOCATION '{root}'")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{path}`")
    made = _MADE.setdefault((root, name), [])
    made.append(path)
    while len(made) > KEPT_BUILDS:
        old = spark._jvm.org.apache.hadoop.fs.Path(made.pop(0))
        old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
    return mart


def current_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The mart ``name`` below ``root`` as its newest finished build left it."""
    folder = f"{root.rstrip('/')}/{name}"
    for build in reversed(subfolders(spark, folder)):
        mart = committed(spark, f"{folder}/{build}")
        if mart is not None:
            return mart
    raise FileNotFoundError(f"no finished build of the mart in {folder}")


def publish_model(df: DataFrame, name: str, kind: str, root: str | None = None) -> DataFrame:
    """Publish a model as a session view (``kind='view'``) or as a table
    replaced in full under ``root`` (``kind='table'``)."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if root is None:
            raise ValueError("a table model needs a root folder")
        return publish(df, f"{root.rstrip('/')}/{name}")
    raise ValueError(f"unknown model kind: {kind}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where several outputs derive from one expensive result, so the
    windows run once and a lost executor does not replay the whole plan.
    """
    return df.checkpoint(eager=True)
