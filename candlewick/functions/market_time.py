"""New York market-time predicates on UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKET_ZONE = "America/New_York"
# Regular session, both ends included, seconds truncated.
OPEN_TIME = "09:30:00"
CLOSE_TIME = "16:00:00"


def local_time(ts: Column, zone: str = MARKET_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a UTC instant (daylight saving applied)."""
    return F.from_utc_timestamp(ts, zone)


def in_regular_hours(ts: Column, zone: str = MARKET_ZONE) -> Column:
    """Monday to Friday, 09:30:00 to 16:00:00 local, holidays ignored."""
    local = local_time(ts, zone)
    weekday = F.dayofweek(local)  # 1 = Sunday ... 7 = Saturday
    clock = F.date_format(local, "HH:mm:ss")
    return weekday.between(2, 6) & clock.between(OPEN_TIME, CLOSE_TIME)


def local_date(ts: Column, zone: str = MARKET_ZONE) -> Column:
    return F.to_date(local_time(ts, zone))
