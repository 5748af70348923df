"""Reactivation candidates of the three lanes and their outcomes.

Every lane starts from one row per paying account (its lowest payment id),
so repeated and hot-account payments are merged before any join.  The
account-sized inputs (accounts, links, users, history) are all joined on
``account_id``: each is dealt once by that key, to tasks whose number follows
the tables, and the sort-merge joins are chained without re-shuffling, while the price and period catalogues
are broadcast.  The final ``DISTINCT`` groups by keys that include
``account_id`` and so reuses the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwake.functions.money import BALANCE, COST, MONEY, affordable, available_balance, taxed
from tariffwake.operators.links import blocked_links_by_lane, live_users
from tariffwake.operators.periods import enough_time
from tariffwake.operators.pricing import target_traffic_prices, tariff_price_list
from tariffwake.operators.queue import live
from tariffwake.sources.tables import BillingTables

INTERNET_CANDIDATE_COLUMNS = (
    "user_id", "account_id", "tariff_link_id", "next_tariff_id", "balance", "cost",
    "once_service_id", "flexible_tariff", "has_enough_time", "first_payment_id",
)
LANE_CANDIDATE_COLUMNS = (
    "user_id", "account_id", "tariff_link_id", "next_tariff_id", "balance", "cost",
    "first_payment_id", "discount_period_id", "affordable",
)
RECORD_COLUMNS = (
    "kind", "user_id", "account_id", "discount_period_id", "tariff_link_id", "tariff_current",
    "first_payment_id", "balance", "cost",
)


def _balances(tables: BillingTables) -> DataFrame:
    balances = tables["accounts"].select(
        F.col("id").alias("account_id"),
        available_balance(F.col("balance"), F.col("credit")).alias("balance"),
        "vat_rate",
        "sale_tax_rate",
    )
    return tables.by_account(balances)


def internet_candidates(tables: BillingTables, first_payments: DataFrame) -> DataFrame:
    """Distinct internet candidates of the paying accounts.

    ``first_payments`` holds ``as_of, account_id, first_payment_id``: one row
    per run and account whose payments are in the internet lane.
    """
    policy = tables.policy
    links = blocked_links_by_lane(tables, with_pending=False).filter(
        (F.col("lane") == "internet") & F.col("target_allowed")
    ).select("tariff_link_id", "account_id", "next_tariff_id", "discount_period_id")
    periods = tables.catalogue("discount_periods").select(F.col("id").alias("discount_period_id"), "end_date")
    rows = (
        first_payments.join(_balances(tables), "account_id")
        .join(tables.by_account(links), "account_id")
        .join(periods, "discount_period_id")
        .join(target_traffic_prices(tables), "next_tariff_id")
        .join(tables.by_account(live_users(tables)), "account_id")
    )
    cost = taxed(F.col("base_cost"), F.col("vat_rate"), F.col("sale_tax_rate"))
    time_left = enough_time(F.col("end_date"), F.col("as_of"), policy.min_seconds_left)
    return rows.groupBy(
        "as_of", "user_id", "account_id", "tariff_link_id", "next_tariff_id", "balance",
        cost.alias("cost"), "once_service_id", "flexible_tariff", time_left.alias("has_enough_time"),
    ).agg(F.min("first_payment_id").alias("first_payment_id"))


def internet_outcome(balance: F.Column, cost: F.Column, flexible_tariff: F.Column, has_enough_time: F.Column) -> F.Column:
    """Outcome of one candidate, each tested alone against the full balance."""
    return (
        F.when(balance.isNull() | cost.isNull(), F.lit("invalid_amount"))
        .when(balance < cost, F.lit("insufficient_funds"))
        .when(flexible_tariff > 0, F.lit("flexible"))
        .when(has_enough_time == 1, F.lit("fixed"))
        .otherwise(F.lit("period_ending"))
    )


def classify_internet_candidates(candidates: DataFrame) -> DataFrame:
    outcome = internet_outcome(F.col("balance"), F.col("cost"), F.col("flexible_tariff"), F.col("has_enough_time"))
    return candidates.withColumn("outcome", outcome)


def history_lane_candidates(tables: BillingTables, first_payments: DataFrame, blocked_tariff: int, restore: DataFrame) -> DataFrame:
    """Candidates of the domain or hosting lane.

    Each live link on the lane's blocked tariff is offered the tariff from
    ``restore`` (one history row per account), priced by every live service
    of that tariff, untaxed.  The link keeps its own period.
    """
    links = live(tables["account_tariff_link"]).filter(F.col("tariff_id") == blocked_tariff).select(
        F.col("id").alias("tariff_link_id"), "account_id", "discount_period_id"
    )
    target = restore.select("account_id", F.col("tariff_id").alias("next_tariff_id"))
    prices = tariff_price_list(tables).select(F.col("tariff_id").alias("next_tariff_id"), "cost")
    if tables.all_small(["services_data", "periodic_services_data"]):
        prices = F.broadcast(prices)
    rows = (
        first_payments.join(_balances(tables), "account_id")
        .join(tables.by_account(links), "account_id")
        .join(tables.by_account(target), "account_id")
        .join(tables.by_account(live_users(tables)), "account_id")
        .join(prices, "next_tariff_id")
    )
    grouped = rows.groupBy(
        "as_of", "user_id", "account_id", "tariff_link_id", "next_tariff_id", "balance", "cost", "discount_period_id"
    ).agg(F.min("first_payment_id").alias("first_payment_id"))
    return grouped.withColumn("affordable", affordable(F.col("balance"), F.col("cost")))


def lane_outcome(balance: F.Column, cost: F.Column) -> F.Column:
    return (
        F.when(balance.isNull() | cost.isNull(), F.lit("invalid_amount"))
        .when(balance >= cost, F.lit("activated"))
        .otherwise(F.lit("insufficient_funds"))
    )


def internet_records(tables: BillingTables, classified: DataFrame, flexible: DataFrame, account_periods: DataFrame) -> DataFrame:
    """Fixed and flexible activation records of the classified internet candidates.

    A flexible record takes the run's flexible period; a fixed one keeps the
    period of the account's lowest-id live link.
    """
    chosen = classified.filter(F.col("outcome").isin("fixed", "flexible"))
    # One row per run instant, so broadcasting it is always safe.
    flex = F.broadcast(flexible.select("as_of", F.col("discount_period_id").alias("flexible_period_id")))
    acct = account_periods.select("account_id", F.col("discount_period_id").alias("account_period_id"))
    joined = chosen.join(flex, "as_of", "left").join(tables.by_account(acct), "account_id", "left")
    period = F.when(F.col("outcome") == "flexible", F.col("flexible_period_id")).otherwise(F.col("account_period_id"))
    return joined.select("as_of", F.col("outcome").alias("kind"), *_record_fields(period, "next_tariff_id"))


def lane_records(candidates: DataFrame, kind: str) -> DataFrame:
    chosen = candidates.filter(F.col("affordable"))
    return chosen.select("as_of", F.lit(kind).alias("kind"), *_record_fields(F.col("discount_period_id"), "next_tariff_id"))


def _record_fields(period: F.Column, target: str) -> list[F.Column]:
    return [
        F.col("user_id"),
        F.col("account_id"),
        period.cast("bigint").alias("discount_period_id"),
        F.col("tariff_link_id"),
        F.col(target).alias("tariff_current"),
        F.col("first_payment_id"),
        F.col("balance").cast(BALANCE).alias("balance"),
        F.col("cost").cast(COST).alias("cost"),
    ]


def untaxed(cost: F.Column) -> F.Column:
    return cost.cast(MONEY)
