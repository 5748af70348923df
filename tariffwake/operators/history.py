"""Tariff history lookups: the tariff a domain or hosting link returns to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwake.sources.tables import BillingTables

HISTORY_COLUMNS = ("account_id", "history_id", "tariff_id", "link_date")


def latest_by_id(history: DataFrame) -> DataFrame:
    """Per account, the history row with the highest id (dates ignored).

    Three ``max_by`` aggregates keep fixed-width buffers, so the aggregation
    stays hash-based with a map-side partial step.
    """
    return history.groupBy("account_id").agg(
        F.max("id").alias("history_id"),
        F.max_by("tariff_id", "id").alias("tariff_id"),
        F.max_by("link_date", "id").alias("link_date"),
    )


def latest_domain_tariff(tables: BillingTables) -> DataFrame:
    """Highest-id history row among domain tariffs; the filter comes before the maximum."""
    policy = tables.policy
    return latest_by_id(tables["tariffs_history"].filter(F.col("tariff_id").isin(*policy.domain_tariffs)))


def latest_hosting_tariff(tables: BillingTables) -> DataFrame:
    """Highest-id history row among tariffs that are not domain, blocked or legacy.

    The deny-list lets internet tariffs through, blocked ones included.
    """
    policy = tables.policy
    return latest_by_id(tables["tariffs_history"].filter(~F.col("tariff_id").isin(*policy.non_hosting)))


def last_domain_tariff_by_date(tables: BillingTables) -> DataFrame:
    """Newest domain tariff by link date; NULL dates rank last, ties go to the higher id."""
    policy = tables.policy
    history = tables["tariffs_history"].filter(F.col("tariff_id").isin(*policy.domain_tariffs))
    newest = F.max(F.struct(F.col("link_date").isNotNull().alias("dated"), "link_date", "id", "tariff_id")).alias("newest")
    return history.groupBy("account_id").agg(newest).select(
        "account_id",
        F.col("newest.id").alias("history_id"),
        F.col("newest.tariff_id").alias("tariff_id"),
        F.col("newest.link_date").alias("link_date"),
    )


def history_order_conflicts(tables: BillingTables) -> DataFrame:
    """Accounts whose newest domain tariff by id is not the newest by date."""
    by_id = latest_domain_tariff(tables).select(
        "account_id", F.col("history_id").alias("by_id_history_id"), F.col("tariff_id").alias("by_id_tariff_id")
    )
    by_date = last_domain_tariff_by_date(tables).select(
        "account_id", F.col("history_id").alias("by_date_history_id"), F.col("tariff_id").alias("by_date_tariff_id")
    )
    return by_id.join(by_date, "account_id").filter(F.col("by_id_history_id") != F.col("by_date_history_id"))
