"""Parse the vendor's string fields into typed bar values.

All parsing is built-in Spark expressions (``try_to_timestamp``,
``try_cast``), so junk becomes null instead of failing the job and the
work stays inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def parse_bar_time(text: Column) -> Column:
    """UTC instant of a vendor time string, or null when it does not parse.

    Spark's timestamp cast reads ISO-8601 date-times with a space or ``T``,
    with an offset (``-04:00``) or ``Z``, converting them to UTC; a time
    without zone is read in the session time zone, which every job pins to
    UTC. A clock time without a date is null, not a time of today. Impossible dates such as ``0000-00-00 00:00:00`` give null. Unlike
    pattern parsing, a failed parse costs no exception.
    """
    return F.when(text.rlike(r"^\s*\d{4}-\d"), text.try_cast("timestamp"))


def parse_price(text: Column) -> Column:
    """A finite decimal rounded half away from zero to 4 places, else null.

    Strings are cast straight to ``decimal(12,4)``: NaN, infinities, junk and
    values that do not fit 12 digits with 4 decimals become null.
    """
    return text.try_cast("decimal(12,4)")


def parse_volume(text: Column) -> Column:
    """The number a volume string spells, truncated toward zero; otherwise 0.

    Negative volumes are kept. Digits past the 18th decimal place are dropped
    first, so that no cast can round a fraction up.
    """
    text = F.regexp_replace(text, r"(\.\d{18})\d+", "$1")
    return F.coalesce(text.try_cast("decimal(38,18)").try_cast("long"), F.lit(0).cast("long"))
