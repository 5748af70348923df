"""Billing periods: the link's own period, time left, the flexible and the account period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwake.functions.dates import day_of_month
from tariffwake.operators.queue import live
from tariffwake.sources.tables import BillingTables


def link_periods(tables: BillingTables) -> DataFrame:
    """Live links with their period row; a NULL or missing period drops the link."""
    periods = tables.catalogue("discount_periods").withColumnRenamed("id", "discount_period_id")
    links = live(tables["account_tariff_link"]).select(F.col("id").alias("tariff_link_id"), "account_id", "discount_period_id")
    return links.join(periods, "discount_period_id").select(
        "tariff_link_id", "account_id", "discount_period_id", "static_id", "end_date", "is_expired", "next_discount_period_id"
    )


def enough_time(end_date: F.Column, as_of: F.Column, min_seconds_left: int) -> F.Column:
    """1 when the period ends strictly more than ``min_seconds_left`` after ``as_of``, else 0 (NULL too)."""
    return F.when(end_date > as_of + F.lit(min_seconds_left), F.lit(1)).otherwise(F.lit(0))


def period_time_left(tables: BillingTables, as_of: int) -> DataFrame:
    policy = tables.policy
    at = F.lit(as_of).cast("bigint")
    return link_periods(tables).select(
        "tariff_link_id",
        "discount_period_id",
        (F.col("end_date") - at).alias("seconds_left"),
        enough_time(F.col("end_date"), at, policy.min_seconds_left).alias("has_enough_time"),
        "is_expired",
    )


def flexible_periods(tables: BillingTables, runs: DataFrame) -> DataFrame:
    """Per run instant (column ``as_of``, epoch seconds): the flexible period.

    The lowest-id unexpired period without successor whose anchor day is the
    run's day of month; NULL when none qualifies, but the run keeps its row.
    """
    # Reduced first to the lowest qualifying id per anchor day: at most 31
    # rows whatever the size of the periods table, so the join always
    # broadcasts it (with a fixed run instant, Spark turns it into a
    # nested-loop join that broadcasts this side anyway).
    anchor = F.col("static_id")
    periods = (
        tables["discount_periods"]
        .filter((F.col("is_expired") == 0) & (F.col("next_discount_period_id") == 0) & anchor.between(1, 31))
        .groupBy(anchor.alias("day_of_month"))
        .agg(F.min("id").alias("discount_period_id"))
    )
    days = runs.select("as_of").distinct().withColumn("day_of_month", day_of_month(F.col("as_of"), tables.policy.timezone))
    return days.join(F.broadcast(periods), "day_of_month", "left").select("as_of", "day_of_month", "discount_period_id")


def flexible_period(tables: BillingTables, as_of: int) -> DataFrame:
    """Exactly one row: the run's day of month and its flexible period (NULL if none)."""
    runs = tables.spark.range(1).select(F.lit(as_of).cast("bigint").alias("as_of"))
    return flexible_periods(tables, runs).select("day_of_month", "discount_period_id")


def account_period(tables: BillingTables) -> DataFrame:
    """Per account: the period of its lowest-id live link (NULL kept, need not exist)."""
    links = live(tables["account_tariff_link"])
    return links.groupBy("account_id").agg(
        F.min("id").alias("link_id"),
        F.min_by("discount_period_id", "id").alias("discount_period_id"),
    )
