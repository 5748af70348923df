"""Whom to remind to pay: the daily list, and a check of such rankings on past months.

The daily list ranks blocked internet subscribers by how likely they are to
pay enough.  The check goes back to the first of several months, ranks the
subscribers blocked then by a model that knows only earlier bookings, and
counts who of the highest tenth did pay enough within the month.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tariffwake.functions.money import COST, available_balance, difference, taxed
from tariffwake.operators.pricing import reactivation_quotes, target_traffic_prices
from tariffwake.plans.propensity import DAY, positive_probability, propensity_pipeline, reactivation_propensity
from tariffwake.policy import epoch_seconds
from tariffwake.sources.tables import BillingTables
from tariffwake.sources.workspace import settle

CUT_OFFS = tuple(date(2026, month, 1) for month in (7, 8, 9, 10))
HOUR = 3600
LOOK_BACK = 30 * DAY
# Bookings that one task sorts and sums.
TASK_BOOKINGS = 500_000
FEATURES = ("gap", "gap_share", "price", "funds", "paid", "payments", "paid_over_gap", "log_days_since_payment", "log_days_blocked")


def numbered(df: DataFrame, name: str, *order: Column) -> DataFrame:
    """Rows numbered from 1 in ``order``, which must not have ties; each task numbers one range of it."""
    ranged = settle(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    starts = ranged.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(F.broadcast(starts), "_range").select((F.col("_start") + place).cast("bigint").alias(name), *df.columns)


def reminder_priorities(tables: BillingTables, as_of: int) -> DataFrame:
    """Blocked accounts with a priced target, the likeliest payers first, and what each lacks for its cheapest target."""
    offer = F.min(F.when(F.col("cost").isNotNull(), F.struct("cost", "tariff_link_id", "next_tariff_id")))
    offers = reactivation_quotes(tables).groupBy("account_id").agg(offer.alias("offer"))
    balances = tables["accounts"].select(F.col("id").alias("account_id"), available_balance(F.col("balance"), F.col("credit")).alias("balance"))
    scores = reactivation_propensity(tables, as_of).select("account_id", "score")
    lacking = difference(F.col("offer.cost"), F.col("balance"))
    rows = offers.join(balances, "account_id").join(scores, "account_id").select(
        "account_id",
        "offer.tariff_link_id",
        "offer.next_tariff_id",
        "balance",
        "offer.cost",
        F.when(lacking < 0, F.lit(0)).otherwise(lacking).cast(COST).alias("shortfall"),
        "score",
    )
    return numbered(rows, "priority", F.desc("score"), F.asc("account_id"))


def next_month(day: date) -> date:
    return (day.replace(day=1) + timedelta(days=32)).replace(day=1)


def instant(day: date) -> int:
    return epoch_seconds(datetime(day.year, day.month, day.day, tzinfo=timezone.utc))


def booked_funds(ledger: DataFrame, months: list[date]) -> DataFrame:
    """Per account and month: the sum booked before it, the highest sum reached in it, and payments in the days before it.

    Running sums are taken within each hour first and then over the hours, so
    an account with very many bookings is not summed in one task.  The number of
    tasks follows the ledger, so that none needs more memory when it grows.
    """
    tasks = ledger.count() // TASK_BOOKINGS + 1
    amount, payment = F.col("amount"), F.col("kind") == "payment"
    rows = ledger.select("account_id", "posted_at", "amount", "kind", F.floor(F.unix_seconds("posted_at") / HOUR).alias("hour"))
    rows = rows.repartition(tasks, "account_id", "hour")
    running = F.sum("amount").over(Window.partitionBy("account_id", "hour").orderBy("posted_at"))
    hours = rows.withColumn("running", running).groupBy("account_id", "hour").agg(
        F.sum(amount).alias("net"), F.max("running").alias("top"), F.sum(F.when(payment, amount)).alias("paid"), F.count(F.when(payment, 1)).alias("payments")
    )
    hours = hours.repartition(tasks, "account_id")
    earlier = Window.partitionBy("account_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("top", F.coalesce(F.sum("net").over(earlier), F.lit(0)) + F.col("top")).withColumn("at", F.col("hour") * HOUR)

    def month(day: date) -> Column:
        start, end, at = instant(day), instant(next_month(day)), F.col("at")
        recent = (at < start) & (at >= start - LOOK_BACK)
        return F.struct(
            F.lit(day).alias("cut_off"),
            F.sum(F.when(at < start, F.col("net"))).alias("booked"),
            F.max(F.when((at >= start) & (at < end), F.col("top"))).alias("top"),
            F.sum(F.when(recent, F.col("paid"))).cast("double").alias("paid"),
            F.sum(F.when(recent, F.col("payments"))).cast("double").alias("payments"),
            F.max(F.when(recent & (F.col("payments") > 0), at)).alias("last_paid"),
        )

    return hours.groupBy("account_id").agg(F.array(*[month(m) for m in months]).alias("months")).select("account_id", F.inline("months"))


def blocked_targets(tables: BillingTables, months: list[date]) -> DataFrame:
    """Per month and account blocked at its start: since when, and the base price of the last allowed tariff before."""
    policy = tables.policy
    prices = target_traffic_prices(tables).groupBy(F.col("next_tariff_id").alias("tariff_id")).agg(F.min("base_cost").alias("base_cost"))
    prices = prices.filter(F.col("base_cost").isNotNull() & ~F.col("tariff_id").isin(*policy.excluded_targets))
    if tables.all_small(["services_data", "periodic_services_data"]):
        prices = F.broadcast(prices)
    history = tables["tariffs_history"].filter(F.col("link_date").isNotNull()).join(prices, "tariff_id", "left")

    def month(day: date) -> Column:
        before = F.col("link_date") < F.timestamp_seconds(F.lit(instant(day)))
        return F.struct(
            F.lit(day).alias("cut_off"),
            F.max(F.when(before, F.struct("link_date", "id", "tariff_id"))).alias("last"),
            F.max(F.when(before & F.col("base_cost").isNotNull(), F.struct("link_date", "id", "base_cost"))).alias("target"),
        )

    rows = history.groupBy("account_id").agg(F.array(*[month(m) for m in months]).alias("months")).select("account_id", F.inline("months"))
    return rows.filter(F.col("last.tariff_id").isin(*policy.internet_blocked)).select(
        "account_id", "cut_off", F.unix_seconds("last.link_date").alias("blocked_at"), "target.base_cost"
    )


def past_reminders(tables: BillingTables, months: list[date]) -> DataFrame:
    """Per month and account that was blocked and short of money at its start: features from before, and whether it paid enough."""
    accounts = tables["accounts"].select(F.col("id").alias("account_id"), "credit", "vat_rate", "sale_tax_rate")
    rows = blocked_targets(tables, months).join(accounts, "account_id").join(booked_funds(tables["account_ledger"], months), ["account_id", "cut_off"], "left")
    price = taxed(F.col("base_cost"), F.col("vat_rate"), F.col("sale_tax_rate"))
    funds = F.col("credit") + F.coalesce("booked", F.lit(0))
    start = F.unix_date("cut_off") * DAY
    gap, cost = (price - funds).cast("double"), price.cast("double")
    paid = F.coalesce("paid", F.lit(0.0))

    def log_days(since: Column) -> Column:
        return F.log1p(F.greatest(start - since, F.lit(0)) / DAY)

    return rows.filter(funds < price).select(
        "account_id",
        "cut_off",
        F.coalesce(F.col("credit") + F.col("top") >= price, F.lit(False)).cast("double").alias("label"),
        gap.alias("gap"),
        (gap / F.greatest(cost, F.lit(1.0))).alias("gap_share"),
        cost.alias("price"),
        funds.cast("double").alias("funds"),
        paid.alias("paid"),
        F.coalesce("payments", F.lit(0.0)).alias("payments"),
        (paid >= gap).cast("double").alias("paid_over_gap"),
        log_days(F.coalesce("last_paid", start - LOOK_BACK)).alias("log_days_since_payment"),
        log_days(F.col("blocked_at")).alias("log_days_blocked"),
    )


def reminder_backtest(tables: BillingTables, cut_offs: tuple[date, ...] = CUT_OFFS) -> DataFrame:
    """Per cut-off: blocked accounts short of money, those who then paid enough, and both for the highest-scored tenth.

    The model of a cut-off learns from the months before it, from the one before the first cut-off on.
    """
    first = (min(cut_offs) - timedelta(days=1)).replace(day=1)
    rows = settle(past_reminders(tables, [first, *sorted(cut_offs)]))
    months = {r["cut_off"] for r in rows.select("cut_off").distinct().collect()}
    scored = rows.filter(F.lit(False)).select("cut_off", "account_id", "label", F.lit(0.5).alias("score"))
    for day in sorted(months - {first}):
        asked = rows.filter(F.col("cut_off") == F.lit(day))
        if min(months) < day:
            asked = propensity_pipeline(0.05, features=FEATURES).fit(rows.filter(F.col("cut_off") < F.lit(day))).transform(asked)
            score = positive_probability(asked)
        else:
            score = F.lit(0.5)
        scored = scored.unionByName(asked.select("cut_off", "account_id", "label", score.alias("score")))
    ranked = settle(numbered(scored, "place", F.asc("cut_off"), F.desc("score"), F.asc("account_id")))
    totals = ranked.groupBy("cut_off").agg(F.count("*").alias("accounts"), F.sum("label").cast("bigint").alias("returned"), F.min("place").alias("start"))
    totals = totals.withColumn("top_accounts", F.ceil(F.col("accounts") / 10))
    top = ranked.join(F.broadcast(totals), "cut_off").filter(F.col("place") < F.col("start") + F.col("top_accounts"))
    top = top.groupBy("cut_off").agg(F.sum("label").cast("bigint").alias("top_returned"))
    days = tables.spark.createDataFrame([(day,) for day in cut_offs], "cut_off date")
    counts = ("accounts", "returned", "top_accounts", "top_returned")
    return days.join(totals, "cut_off", "left").join(top, "cut_off", "left").fillna(0, list(counts)).select("cut_off", *counts)
