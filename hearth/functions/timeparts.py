"""UTC calendar parts of timestamps, whatever the session time zone is."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def utc_hour_start(c: Column | str) -> Column:
    """The instant at which the UTC hour holding ``c`` starts."""
    wall = F.date_trunc("hour", F.to_utc_timestamp(_col(c), F.current_timezone()))
    return F.from_utc_timestamp(wall, F.current_timezone())
