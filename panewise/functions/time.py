"""UTC time helpers that do not depend on the session time zone.

Event times are instants.  Windows, days and display text are computed from
epoch microseconds so a job gives the same answer in any session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def as_instant(col: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall-clock value as a UTC instant (TIMESTAMP)."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, col))


def epoch_micros(col: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP."""
    return F.unix_micros(col)


def from_epoch_micros(col: Column) -> Column:
    return F.timestamp_micros(col)


def epoch_floor(col: Column, step_seconds: int) -> Column:
    """Index of the epoch-aligned step of ``step_seconds`` that holds the instant."""
    return F.floor(F.unix_micros(col) / F.lit(step_seconds * MICROS_PER_SECOND)).cast("bigint")


def utc_day(col: Column) -> Column:
    """The UTC calendar day of an instant, as DATE."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int"))


def utc_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant in UTC (fraction dropped)."""
    secs = F.floor(F.unix_micros(col) / F.lit(MICROS_PER_SECOND)).cast("bigint")
    day = F.date_from_unix_date(F.floor(secs / F.lit(SECONDS_PER_DAY)).cast("int"))
    sod = F.pmod(secs, F.lit(SECONDS_PER_DAY))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(day.cast("string"), F.lit(" "),
                    two(F.floor(sod / 3600)), F.lit(":"),
                    two(F.floor(F.pmod(sod, F.lit(3600)) / 60)), F.lit(":"),
                    two(F.pmod(sod, F.lit(60))))
