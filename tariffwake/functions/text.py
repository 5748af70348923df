"""Text renderings of amounts, ids and run instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_amount(amount: Column) -> Column:
    """Round to two decimals half away from zero and drop trailing zeros.

    ``12.50 -> "12.5"``, ``7.00 -> "7"``, ``-2.345 -> "-2.35"``, ``0 -> "0"``.
    """
    text = F.round(amount, 2).cast("string")
    stripped = F.regexp_replace(F.regexp_replace(text, r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return F.when(stripped == "-0", F.lit("0")).otherwise(stripped)


def fixed_two_decimals(amount: Column) -> Column:
    """The stored value as text with exactly two decimals (``123.40``)."""
    return amount.cast("decimal(38,2)").cast("string")


def id_text(value: Column) -> Column:
    """Decimal digits of an id, the empty string for NULL."""
    return F.coalesce(value.cast("string"), F.lit(""))


def log_stamp(epoch: Column, tz: str = "UTC") -> Column:
    """``dd-MM-yyyy HH:mm:ss`` of an instant (epoch seconds) in ``tz``."""
    from tariffwake.functions.dates import local_stamp

    return local_stamp(epoch, tz)
