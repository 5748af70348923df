"""Tariff links: blocked links per lane, allowed targets, periods and fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwake.operators.queue import join_accounts, live
from tariffwake.policy import NEW
from tariffwake.sources.tables import BillingTables


def lane_of(tariff, policy) -> F.Column:
    return (
        F.when(tariff.isin(*policy.internet_blocked), F.lit("internet"))
        .when(tariff == policy.domain_blocked, F.lit("domain"))
        .when(tariff == policy.hosting_blocked, F.lit("hosting"))
    )


def target_status(next_tariff, policy) -> F.Column:
    """Why an internet target is or is not eligible."""
    return (
        F.when(next_tariff.isNull(), F.lit("null_target"))
        .when(next_tariff.isin(*policy.excluded_targets), F.lit("excluded"))
        .otherwise(F.lit("allowed"))
    )


def allowed_internet_targets(tables: BillingTables) -> DataFrame:
    policy = tables.policy
    links = live(tables["account_tariff_link"]).filter(F.col("tariff_id").isin(*policy.internet_blocked))
    return links.select(
        F.col("id").alias("tariff_link_id"),
        "account_id",
        "tariff_id",
        "next_tariff_id",
        target_status(F.col("next_tariff_id"), policy).alias("status"),
    )


def pending_payments(queue: DataFrame) -> DataFrame:
    """Distinct new payment ids per account (copies of a payment count once)."""
    return (
        queue.filter((F.col("is_locked") == NEW) & F.col("account_id").isNotNull())
        .select("account_id", "id")
        .distinct()
        .groupBy("account_id")
        .agg(F.count("*").alias("pending_payments"))
    )


def blocked_links_by_lane(tables: BillingTables, with_pending: bool = True) -> DataFrame:
    """Live links parked on a blocked tariff, with lane, target and pending payments."""
    policy = tables.policy
    links = live(tables["account_tariff_link"]).filter(F.col("tariff_id").isin(*policy.blocked_tariffs))
    lane = lane_of(F.col("tariff_id"), policy)
    allowed = F.when(lane == "internet", target_status(F.col("next_tariff_id"), policy) == "allowed")
    out = links.select(
        F.col("id").alias("tariff_link_id"),
        lane.alias("lane"),
        "account_id",
        "tariff_id",
        "next_tariff_id",
        "discount_period_id",
        allowed.alias("target_allowed"),
    )
    if not with_pending:
        return out
    pending = pending_payments(tables["temp_payments"])
    return out.join(pending, "account_id", "left").select(
        "tariff_link_id", "lane", "account_id", "tariff_id", "next_tariff_id", "discount_period_id", "target_allowed",
        F.coalesce("pending_payments", F.lit(0).cast("bigint")).alias("pending_payments"),
    )


def payment_subscriptions(tables: BillingTables) -> DataFrame:
    """Each payment fanned out to its account, live links and live users; orphans drop."""
    payments = tables["temp_payments"].select(F.col("id").alias("payment_id"), "is_locked", "account_id")
    accounts = tables["accounts"].select(F.col("id").alias("account_id"))
    links = live(tables["account_tariff_link"]).select(F.col("id").alias("tariff_link_id"), "account_id", "tariff_id", "next_tariff_id")
    users = live(tables["users_accounts"]).select(F.col("uid").alias("user_id"), "account_id")
    subscriptions = accounts.join(links, "account_id").join(users, "account_id")
    return join_accounts(payments, subscriptions, "payment_id").select(
        "payment_id", "is_locked", "account_id", "tariff_link_id", "tariff_id", "next_tariff_id", "user_id"
    )


def live_users(tables: BillingTables) -> DataFrame:
    """Distinct live (user, account) mappings; repeated rows would only repeat candidates."""
    return live(tables["users_accounts"]).select(F.col("uid").alias("user_id"), "account_id").distinct()
