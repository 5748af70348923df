"""Audit events of activations and the display form of amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwake.functions.dates import local_date
from tariffwake.functions.text import display_amount, fixed_two_decimals, id_text, log_stamp

AUDIT_COLUMNS = ("log_date", "kind", "account_id", "tariff_link_id", "user_id", "tariff_id", "discount_period_id", "message", "line")


def internet_message(kind, account_id, balance, cost, tariff, period) -> F.Column:
    return F.concat(
        F.lit("ЛС-"), kind, F.lit(" "), id_text(account_id),
        F.lit("\tбаланс "), display_amount(balance),
        F.lit("\tцена "), display_amount(cost),
        F.lit("\tid тарифа "), id_text(tariff),
        F.lit("\tрасчетный период "), id_text(period),
    )


def hosting_message(account_id, balance, cost, tariff) -> F.Column:
    return F.concat(
        F.lit("За хостинг.\tЛС="), id_text(account_id),
        F.lit("\tТП="), id_text(tariff),
        F.lit("\tбаланс+кредит="), fixed_two_decimals(balance),
        F.lit("\tАП="), fixed_two_decimals(cost),
    )


def audit_events(records: DataFrame, keys: tuple[str, ...] = (), tz: str = "UTC") -> DataFrame:
    """One log entry per fixed, flexible or hosting record; the domain lane logs nothing.

    Records carry their run instant in ``as_of``; the log date and stamp are
    taken in ``tz``.  No credentials are logged.
    """
    logged = records.filter(F.col("kind").isin("fixed", "flexible", "hosting"))
    at = F.col("as_of")
    message = (
        F.when(F.col("kind") == "hosting", hosting_message(F.col("account_id"), F.col("balance"), F.col("cost"), F.col("tariff_current")))
        .otherwise(internet_message(F.col("kind"), F.col("account_id"), F.col("balance"), F.col("cost"), F.col("tariff_current"), F.col("discount_period_id")))
    )
    return logged.select(
        *keys,
        local_date(at, tz).alias("log_date"),
        "kind",
        "account_id",
        "tariff_link_id",
        "user_id",
        F.col("tariff_current").alias("tariff_id"),
        "discount_period_id",
        message.alias("message"),
        F.concat(log_stamp(at, tz), F.lit(" "), message).alias("line"),
    )


def display_amounts(records: DataFrame) -> DataFrame:
    return records.select(
        "tariff_link_id",
        "user_id",
        F.col("cost").alias("cost_exact"),
        display_amount(F.col("balance")).alias("balance_text"),
        display_amount(F.col("cost")).alias("cost_text"),
    )
