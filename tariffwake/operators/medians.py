"""Exact medians of groups that may be too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def exact_medians(rows: DataFrame, key: str, value: str, width: int = HOUR_MICROS) -> DataFrame:
    """Per ``key``, the exact median of the whole numbers in ``value`` as a double; NULLs don't count.

    Equal values are counted before they travel.  Ranges of ``width`` then show
    where the middle lies, and only the values of that range are put in order.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("v")).agg(F.count("*").alias("n"))
    counts = counts.withColumn("part", F.floor(F.col("v") / width))
    everything = Window.partitionBy(key)
    parts = counts.groupBy(key, "part").agg(F.sum("n").alias("held"))
    parts = parts.withColumn("below", F.sum("held").over(everything.orderBy("part")) - F.col("held")).withColumn("total", F.sum("held").over(everything))
    # The ranks of the two middle values, equal if the number of values is odd.
    parts = parts.withColumn("low", F.floor((F.col("total") + 1) / 2)).withColumn("high", F.floor(F.col("total") / 2) + 1)
    middle = parts.filter("below < high and below + held >= low").select(key, "part", "below", "low", "high")
    upto = F.col("below") + F.sum("n").over(Window.partitionBy(key, "part").orderBy("v"))
    found = counts.join(middle, [key, "part"]).withColumn("upto", upto).filter("upto >= low and upto - n < high")
    return found.groupBy(key).agg(((F.min("v") + F.max("v")) / 2).alias("median"))
