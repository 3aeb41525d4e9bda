"""Calendar parts of an instant, computed in UTC whatever the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
             "Saturday", "Sunday"]

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def _ts(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(c) -> Column:
    return F.unix_micros(_ts(c))


def utc_date(c) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(
        F.floor(epoch_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour(c) -> Column:
    return F.pmod(F.floor(epoch_micros(c) / F.lit(_MICROS_PER_HOUR)),
                  F.lit(24)).cast("int")


def utc_weekday(c) -> Column:
    """Day of week in UTC, Monday 0 to Sunday 6."""
    return F.weekday(utc_date(c)).cast("int")


def calendar_parts(c, prefix: str = "txn_") -> list[Column]:
    """Hour, day of month, month, year and weekday (Monday 0), in UTC."""
    d = utc_date(c)
    return [
        utc_hour(c).alias(f"{prefix}hour"),
        F.dayofmonth(d).cast("int").alias(f"{prefix}day"),
        F.month(d).cast("int").alias(f"{prefix}month"),
        F.year(d).cast("int").alias(f"{prefix}year"),
        F.weekday(d).cast("int").alias(f"{prefix}day_of_week"),
    ]
