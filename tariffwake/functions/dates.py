"""Run-instant expressions: epoch seconds to dates, days of month and log stamps.

Calendar fields are taken in an explicit time zone (the policy's, UTC by
default) from epoch seconds, so results do not depend on the session time
zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY = 86400


def instant(epoch: Column) -> Column:
    return F.timestamp_seconds(epoch)


def local_seconds(epoch: Column, tz: str = "UTC") -> Column:
    """Epoch seconds moved to the wall clock of ``tz`` (unchanged for UTC)."""
    if tz == "UTC":
        return epoch
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(epoch), tz))


def local_date(epoch: Column, tz: str = "UTC") -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.date_from_unix_date(F.floor(local_seconds(epoch, tz) / F.lit(DAY)).cast("int"))


def run_date(epoch: Column, tz: str = "UTC") -> Column:
    return local_date(epoch, tz)


def day_of_month(epoch: Column, tz: str = "UTC") -> Column:
    return F.dayofmonth(local_date(epoch, tz))


def local_stamp(epoch: Column, tz: str = "UTC") -> Column:
    """``dd-MM-yyyy HH:mm:ss`` of an instant in ``tz``."""
    seconds = F.pmod(local_seconds(epoch, tz), F.lit(DAY))
    clock = F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(F.pmod(seconds, F.lit(3600)) / 60), F.pmod(seconds, F.lit(60)))
    return F.concat(F.date_format(local_date(epoch, tz), "dd-MM-yyyy"), F.lit(" "), clock)
