"""Tariff prices, wholesale once-off prices, flexibility markers and quotes.

The price catalogue (services, periodic prices, wholesale and once-off
prices, flexible tariffs) is small and fixed, so it is joined with a
broadcast once its size is checked; the account-sized sides never move for
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwake.functions.money import MONEY, taxed
from tariffwake.operators.links import blocked_links_by_lane
from tariffwake.operators.queue import live
from tariffwake.sources.tables import BillingTables


def _maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df


def tariff_price_list(tables: BillingTables) -> DataFrame:
    """One row per live service with a live periodic price; prices are never summed."""
    services = live(tables["services_data"]).select(F.col("id").alias("service_id"), "tariff_id", "service_type", "link_by_default")
    prices = live(tables["periodic_services_data"]).select(F.col("id").alias("service_id"), F.col("cost").cast(MONEY).alias("cost"))
    small = tables.all_small(["services_data", "periodic_services_data"])
    return services.join(_maybe_broadcast(prices, small), "service_id").select("service_id", "tariff_id", "service_type", "link_by_default", "cost")


def wholesale_prices(tables: BillingTables) -> DataFrame:
    """Tariff → once-off service → its price; a missing second hop leaves NULL."""
    once = tables.catalogue("once_service_data").select(F.col("id").alias("once_service_id"), F.col("cost").alias("once_cost"))
    return tables["wholesale_tariffs"].join(once, "once_service_id", "left").select("tariff_id", "once_service_id", "once_cost")


def tariff_markers(tables: BillingTables) -> DataFrame:
    """Per tariff of the catalogue: resolved once-off service and cost, and flexibility.

    ``once_service_id`` is the wholesale once-off service when that service
    exists, else 0; ``flexible_tariff`` is the tariff id when it is flexible,
    else 0.
    """
    tariffs = tables["services_data"].select("tariff_id").distinct()
    once = tables.catalogue("once_service_data").select(F.col("id").alias("once_service_id"), F.col("cost").alias("once_cost"))
    wholesale = tables.catalogue("wholesale_tariffs").join(once, "once_service_id")
    flexible = tables.catalogue("tariffs_flexible").select("tariff_id", F.col("tariff_id").alias("flexible_tariff")).distinct()
    return (
        tariffs.join(wholesale, "tariff_id", "left")
        .join(flexible, "tariff_id", "left")
        .select(
            "tariff_id",
            F.coalesce("once_service_id", F.lit(0).cast("bigint")).alias("once_service_id"),
            "once_cost",
            F.coalesce("flexible_tariff", F.lit(0).cast("bigint")).alias("flexible_tariff"),
        )
    )


def target_traffic_prices(tables: BillingTables) -> DataFrame:
    """Per target tariff and live traffic service: the untaxed base price and markers.

    The base is the once-off wholesale cost when the tariff has one (even 0),
    else the periodic cost.  At most one row per catalogue service.
    """
    policy = tables.policy
    prices = tariff_price_list(tables).filter(F.col("service_type") == policy.traffic_service_type)
    priced = prices.join(tariff_markers(tables), "tariff_id", "left")
    base = F.when(F.col("once_service_id") != 0, F.col("once_cost")).otherwise(F.col("cost"))
    out = priced.select(
        F.col("tariff_id").alias("next_tariff_id"),
        "service_id",
        base.cast(MONEY).alias("base_cost"),
        "once_service_id",
        "flexible_tariff",
    )
    return _maybe_broadcast(out, tables.all_small(["services_data", "periodic_services_data"]))


def reactivation_quotes(tables: BillingTables) -> DataFrame:
    """Taxed price of every target traffic service of each live, allowed, blocked internet link."""
    links = blocked_links_by_lane(tables, with_pending=False).filter((F.col("lane") == "internet") & F.col("target_allowed"))
    accounts = tables["accounts"].select(F.col("id").alias("account_id"), "vat_rate", "sale_tax_rate")
    quoted = links.join(target_traffic_prices(tables), "next_tariff_id").join(accounts, "account_id")
    return quoted.select(
        "tariff_link_id",
        "service_id",
        "account_id",
        "next_tariff_id",
        "base_cost",
        taxed(F.col("base_cost"), F.col("vat_rate"), F.col("sale_tax_rate")).alias("cost"),
    )
