"""Lists for the support team: who pays late, who can be helped, who is about to be blocked, and how blocked subscribers return."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tariffwake.functions.dates import DAY, instant, local_date
from tariffwake.functions.money import available_balance, difference, taxed
from tariffwake.operators.links import live_users, target_status
from tariffwake.operators.medians import HOUR_MICROS, exact_medians
from tariffwake.operators.pricing import reactivation_quotes, target_traffic_prices
from tariffwake.operators.queue import live
from tariffwake.sources.tables import BillingTables


def late_payment_accounts(tables: BillingTables, late_hours: int = 48, min_late: int = 3) -> DataFrame:
    """Accounts with ``min_late`` or more late payments that make up at least half of all, with their usual delay and channel.

    A payment is late if its first delivery came ``late_hours`` or more after it was
    made.  Later deliveries of it change nothing, and one whose first delivery does
    not say when it was made is left out.
    """
    arrival = F.struct("delivered_at", "delivery_id", "paid_at", "channel")
    first = tables["payment_deliveries"].filter("entry_id is not null").groupBy("entry_id").agg(F.min(arrival).alias("first"))
    accounts = tables["accounts"].select(F.col("id").alias("account_id"))
    booked = tables["account_ledger"].filter(F.col("kind") == "payment").select("entry_id", "account_id").join(accounts, "account_id", "left_semi")
    delay = F.unix_micros("first.delivered_at") - F.unix_micros("first.paid_at")
    payments = booked.join(first, "entry_id").select("account_id", F.col("first.channel").alias("channel"), delay.alias("delay")).filter("delay is not null")

    late = F.col("delay") >= late_hours * HOUR_MICROS
    channels = payments.groupBy("account_id", "channel").agg(F.count("*").alias("payments"), F.count_if(late).alias("late"))
    # The lowest of (-number, name) is the most frequent channel, and on ties the first by name.
    usual = F.min(F.struct((-F.col("late")).alias("rank"), "channel"))["channel"]
    totals = channels.groupBy("account_id").agg(F.sum("payments").alias("payments"), F.sum("late").alias("late_payments"), usual.alias("late_channel"))
    totals = totals.filter((F.col("late_payments") >= min_late) & (2 * F.col("late_payments") >= F.col("payments")))
    delays = exact_medians(payments.filter(late), "account_id", "delay")
    return totals.join(delays, "account_id").select(
        "account_id", "payments", "late_payments", (F.col("median") / HOUR_MICROS).alias("typical_delay_hours"), "late_channel"
    )


def blocked_return_rates(tables: BillingTables, as_of: int, soon_days: int = 30) -> DataFrame:
    """Per month: internet subscribers blocked for lack of money, how many came back, how many of them soon, and the median time.

    Tariffs that are neither blocked nor working internet tariffs, such as domains,
    don't end a blocking.  A step from one blocked tariff to another starts no new one.
    """
    policy = tables.policy
    services = live(tables["services_data"]).filter(F.col("service_type") == policy.traffic_service_type)
    working = services.filter(~F.col("tariff_id").isin(*policy.excluded_targets)).select("tariff_id", F.lit(False).alias("blocked")).distinct()
    if tables.is_small("services_data"):
        working = F.broadcast(working)
    history = tables["tariffs_history"].filter(F.col("link_date") < instant(F.lit(as_of))).join(working, "tariff_id", "left")
    blocked = F.when(F.col("tariff_id").isin(*policy.internet_blocked), F.lit(True)).otherwise(F.col("blocked"))
    states = history.select("account_id", "id", "link_date", blocked.alias("blocked")).filter("blocked is not null")

    order = Window.partitionBy("account_id").orderBy("link_date", "id")
    turns = states.withColumn("before", F.lag("blocked").over(order)).filter(~F.col("blocked").eqNullSafe(F.col("before")))
    # States alternate now, so what follows a blocking is the return.
    away = F.unix_micros(F.lead("link_date").over(order)) - F.unix_micros("link_date")
    month = F.trunc(local_date(F.unix_seconds("link_date"), policy.timezone), "month")
    blockings = turns.select("blocked", month.alias("month"), away.alias("away")).filter("blocked")
    soon = F.col("away") <= soon_days * 24 * HOUR_MICROS
    counts = blockings.groupBy("month").agg(F.count("*").alias("blockings"), F.count("away").alias("returned"), F.count_if(soon).alias(f"returned_{soon_days}_days"))
    medians = exact_medians(blockings, "month", "away").select("month", (F.col("median") / (24 * HOUR_MICROS)).alias("median_days"))
    return counts.join(medians, "month", "left")


def covering_accounts(tables: BillingTables) -> DataFrame:
    """Blocked accounts that lack money for their cheapest target, and the richest account of the same user that has enough.

    Of each user only the two richest accounts matter, as one of them may be the
    blocked account itself.  So a user with very many accounts makes no pairs.
    """
    accounts = tables["accounts"]
    balance = available_balance(F.col("balance"), F.col("credit")).alias("balance")
    cheapest = reactivation_quotes(tables).groupBy("account_id").agg(F.min("cost").alias("cost"))
    short = cheapest.join(accounts.select(F.col("id").alias("account_id"), balance), "account_id")
    short = short.withColumn("shortfall", difference(F.col("cost"), F.col("balance"))).filter("shortfall > 0")

    users = live_users(tables).withColumnRenamed("user_id", "uid")
    money = users.join(accounts.select(F.col("id").alias("account_id"), F.col("balance").alias("own_money")).filter("own_money is not null"), "account_id")
    place = F.row_number().over(Window.partitionBy("uid").orderBy(F.desc("own_money"), "account_id"))
    richest = money.withColumn("place", place).filter("place <= 2")

    def at(n: int) -> F.Column:
        return F.max(F.when(F.col("place") == n, F.struct("own_money", "account_id")))

    richest = richest.groupBy("uid").agg(at(1).alias("first"), at(2).alias("second"))
    other = F.when(F.col("first.account_id") == F.col("account_id"), F.col("second")).otherwise(F.col("first"))
    offers = short.join(users, "account_id").join(richest, "uid").withColumn("other", other).filter("other.own_money >= shortfall")
    best = F.min(F.struct((-F.col("other.own_money")).alias("rank"), F.col("other.account_id").alias("covering"), "uid", F.col("other.own_money").alias("own_money")))
    chosen = offers.groupBy("account_id", "balance", "cost", "shortfall").agg(best.alias("best"))
    return chosen.select(
        "account_id", "balance", "cost", "shortfall", F.col("best.covering").alias("covering_account_id"), "best.own_money", "best.uid"
    )


def upcoming_blocks(tables: BillingTables, as_of: int, days: int = 5) -> DataFrame:
    """Accounts whose money won't cover the next period of the working links that end their period within ``days``."""
    policy = tables.policy
    links = live(tables["account_tariff_link"]).filter(~F.col("tariff_id").isin(*policy.internet_blocked))
    links = links.filter(target_status(F.col("next_tariff_id"), policy) == "allowed").select("account_id", "next_tariff_id", "discount_period_id")
    ending = F.col("end_date").between(as_of + 1, as_of + days * DAY)
    periods = tables.catalogue("discount_periods").filter(ending).select(F.col("id").alias("discount_period_id"), "end_date")
    prices = target_traffic_prices(tables).groupBy("next_tariff_id").agg(F.min("base_cost").alias("base_cost"))
    if tables.all_small(["services_data", "periodic_services_data"]):
        prices = F.broadcast(prices)
    balance = available_balance(F.col("balance"), F.col("credit")).alias("balance")
    accounts = tables["accounts"].select(F.col("id").alias("account_id"), balance, "vat_rate", "sale_tax_rate")
    due = links.join(periods, "discount_period_id").join(prices, "next_tariff_id").join(accounts, "account_id")
    due = due.withColumn("cost", taxed(F.col("base_cost"), F.col("vat_rate"), F.col("sale_tax_rate"))).filter("cost is not null")
    totals = due.groupBy("account_id", "balance").agg(F.count("*").alias("links"), F.min("end_date").alias("end"), F.sum("cost").alias("due"))
    return totals.filter("balance < due").select(
        "account_id", "links", instant(F.col("end")).alias("first_end"), "balance", "due", difference(F.col("due"), F.col("balance")).alias("shortfall")
    )
