"""Read landed vendor responses kept as JSON envelopes.

A landed response is one JSON object per line::

    {"response_id": 7, "symbol": "AAA", "landed_at": "2025-05-04T14:01:35Z",
     "values": [{"datetime": "...", "open": "187.45000", ...}, ...]}

``values`` lists the bars oldest first, all fields as sent (strings).
``read_landed_json`` flattens envelopes into the landed-row layout of the
``vendor_bars`` table: one row per bar, with ``seq`` its position in the
response. The schema is declared, so nothing is inferred from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BAR_VALUE = T.StructType([
    T.StructField(name, T.StringType())
    for name in ["datetime", "open", "high", "low", "close", "volume"]
])

ENVELOPE = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("values", T.ArrayType(BAR_VALUE)),
])


def flatten_envelopes(envelopes: DataFrame) -> DataFrame:
    """One landed row per bar of each envelope; an empty response gives none."""
    return envelopes.select(
        "response_id",
        "symbol",
        "landed_at",
        F.posexplode("values").alias("seq", "bar"),
    ).select(
        "response_id",
        F.col("seq").cast("int").alias("seq"),
        "symbol",
        "landed_at",
        "bar.datetime", "bar.open", "bar.high", "bar.low", "bar.close", "bar.volume",
    )


def read_landed_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON envelopes under ``path`` as landed vendor rows."""
    return flatten_envelopes(spark.read.schema(ENVELOPE).json(path))
