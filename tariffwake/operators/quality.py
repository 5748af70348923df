"""Monitoring and data-quality reports over the billing tables and the queue."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwake.functions.dates import local_date
from tariffwake.functions.money import difference
from tariffwake.policy import KNOWN_STATES
from tariffwake.sources.tables import BILLING_SCHEMAS, TABLE_KEYS, BillingTables

# Distinct payments that one task remembers while it counts them.
TASK_PAYMENTS = 500_000

# Foreign references between the billing tables: (child table, column, parent table, column, excluded value).
REFERENCES = (
    ("temp_payments", "account_id", "accounts", "id", None),
    ("users_accounts", "account_id", "accounts", "id", None),
    ("account_tariff_link", "account_id", "accounts", "id", None),
    ("tariffs_history", "account_id", "accounts", "id", None),
    ("service_links", "account_id", "accounts", "id", None),
    ("account_tariff_link", "discount_period_id", "discount_periods", "id", None),
    ("discount_periods", "next_discount_period_id", "discount_periods", "id", 0),
    ("account_tariff_link", "next_tariff_id", "services_data", "tariff_id", None),
    ("tariffs_flexible", "tariff_id", "services_data", "tariff_id", None),
    ("periodic_services_data", "id", "services_data", "id", None),
    ("wholesale_tariffs", "once_service_id", "once_service_data", "id", None),
)


def reference_check(child: DataFrame, column: str, parent: DataFrame, parent_column: str, excluded=None) -> DataFrame:
    """Checked rows, orphan rows and orphan values of one reference.

    The child is first counted per value, so a value held by a large share
    of the rows is a single row before the join.
    """
    values = child.filter(F.col(column).isNotNull())
    if excluded is not None:
        values = values.filter(F.col(column) != F.lit(excluded))
    counted = values.groupBy(F.col(column).alias("v")).agg(F.count("*").alias("n"))
    keys = parent.select(F.col(parent_column).alias("v")).distinct().withColumn("found", F.lit(True))
    joined = counted.join(keys, "v", "left")
    orphan = F.col("found").isNull()
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, F.lit(1))).cast("bigint").alias("orphan_values"),
    )


def reference_integrity_report(tables: BillingTables) -> DataFrame:
    parts = [
        reference_check(tables[c], cc, tables[p], pc, ex).select(
            F.lit(f"{c}.{cc}").alias("child"), F.lit(f"{p}.{pc}").alias("parent"), "checked_rows", "orphan_rows", "orphan_values"
        )
        for c, cc, p, pc, ex in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, rows with a NULL key, repeated keys and identical rows of one table."""
    keys = TABLE_KEYS[name]
    complete = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    totals = df.agg(
        F.count("*").alias("rows"),
        F.count(F.when(~complete, F.lit(1))).alias("null_key_rows"),
    )
    distinct_keys = df.filter(complete).select(*keys).distinct().agg(F.count("*").alias("distinct_keys"))
    distinct_rows = df.distinct().agg(F.count("*").alias("distinct_rows"))
    return (
        totals.join(distinct_keys).join(distinct_rows)
        .select(
            F.lit(name).alias("table_name"),
            F.col("rows").cast("bigint"),
            F.col("null_key_rows").cast("bigint"),
            (F.col("rows") - F.col("null_key_rows") - F.col("distinct_keys")).cast("bigint").alias("repeated_key_rows"),
            (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("identical_rows"),
        )
    )


def table_profiles(tables: BillingTables, names=tuple(BILLING_SCHEMAS)) -> DataFrame:
    return reduce(DataFrame.unionByName, [table_profile(n, tables[n]) for n in names])


def known_state(state: F.Column) -> F.Column:
    return F.coalesce(state.isin(*KNOWN_STATES), F.lit(False))


def quarantine_bad_payments(tables: BillingTables) -> DataFrame:
    """Distinct queue rows with a problem: no account, unknown account, unknown state, repeated."""
    queue = tables["temp_payments"]
    copies = queue.groupBy("id", "account_id", "is_locked", "paid_at").agg(F.count("*").alias("copies"))
    accounts = tables["accounts"].select(F.col("id").alias("account_id")).withColumn("known", F.lit(True))
    joined = copies.join(accounts, "account_id", "left")
    problems = F.array(
        F.when(F.col("account_id").isNull(), F.lit("no_account")),
        F.when(F.col("account_id").isNotNull() & F.col("known").isNull(), F.lit("unknown_account")),
        F.when(~known_state(F.col("is_locked")), F.lit("unknown_state")),
        F.when(F.col("copies") > 1, F.lit("repeated")),
    )
    reasons = F.filter(problems, lambda r: r.isNotNull())
    return joined.select("id", "account_id", "is_locked", "paid_at", F.col("copies").cast("bigint"), reasons.alias("reasons")).filter(
        F.size("reasons") > 0
    )


def payment_queue_backlog(queue: DataFrame) -> DataFrame:
    """Per state: rows, distinct payments and accounts, and the oldest and newest payment.

    Payments are dealt by id to as many tasks as the queue needs, so that none has
    to remember more ids when it grows.  Accounts are counted apart from them.
    """
    tasks = queue.count() // TASK_PAYMENTS + 1
    ids = queue.select("is_locked", "id", "paid_at").repartition(tasks, "id").groupBy("is_locked", "id")
    payments = ids.agg(F.count("*").alias("rows"), F.min("paid_at").alias("paid_at")).groupBy("is_locked").agg(
        F.sum("rows").alias("rows"), F.count("id").alias("payments"), F.min("paid_at").alias("oldest_paid_at"), F.max("id").alias("newest_id")
    )
    accounts = queue.groupBy("is_locked").agg(F.countDistinct("account_id").alias("accounts"))
    return payments.join(accounts, payments["is_locked"].eqNullSafe(accounts["is_locked"])).select(
        payments["is_locked"], "rows", "payments", "accounts", "oldest_paid_at", "newest_id"
    )


def stranded_payments(next_queue: DataFrame) -> DataFrame:
    """Payments no lane will ever pick up from the queue a cycle leaves."""
    reason = F.when(F.col("is_locked") == 14, F.lit("domain_funded_no_hosting")).otherwise(F.lit("unknown_state"))
    return next_queue.select("id", "account_id", "is_locked", "paid_at").dropDuplicates(["id"]).select(
        "id", "account_id", "is_locked", "paid_at", reason.alias("reason")
    )


def approx_daily_paying_accounts(queue: DataFrame, rsd: float = 0.01, tz: str = "UTC") -> DataFrame:
    """Exact distinct payments and estimated distinct paying accounts per day in ``tz``."""
    days = queue.select(local_date(F.unix_seconds("paid_at"), tz).alias("pay_date"), "id", "account_id")
    # Apart from each other: with an exact distinct count beside it, Spark would keep one sketch per payment.
    payments = days.groupBy("pay_date").agg(F.countDistinct("id").alias("payments"))
    accounts = days.groupBy("pay_date").agg(F.approx_count_distinct("account_id", rsd).cast("double").alias("paying_accounts_est"))
    return payments.join(accounts, payments["pay_date"].eqNullSafe(accounts["pay_date"])).select(payments["pay_date"], "payments", "paying_accounts_est")


def approx_shortfall_quantiles(classified: DataFrame, accuracy: int = 10000) -> DataFrame:
    refused = classified.filter(F.col("outcome") == "insufficient_funds").withColumn("shortfall", (F.col("cost") - F.col("balance")).cast("double"))
    q = F.percentile_approx("shortfall", [0.5, 0.9], accuracy)
    return refused.groupBy("next_tariff_id").agg(F.count("*").alias("n"), q.alias("q")).select(
        "next_tariff_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def outcome_counts(candidates: DataFrame, lane: str, outcome: F.Column) -> DataFrame:
    return candidates.groupBy(F.lit(lane).alias("lane"), outcome.alias("outcome")).agg(
        F.count("*").alias("candidates"), F.countDistinct("account_id").alias("accounts")
    )


def multi_record_links(records: DataFrame) -> DataFrame:
    grouped = records.groupBy("account_id", "tariff_link_id").agg(
        F.count("*").alias("records"), F.countDistinct("user_id").alias("users"), F.countDistinct("cost").alias("prices")
    )
    return grouped.filter(F.col("records") >= 2).select("tariff_link_id", "account_id", "records", "users", "prices")


def overcommitted_accounts(records: DataFrame) -> DataFrame:
    """Accounts whose restored links together cost more than the balance that each was tested against."""
    order = F.struct("first_payment_id", "tariff_link_id", "user_id", "cost", "balance")
    links = records.groupBy("account_id", "tariff_link_id").agg(F.min(order).alias("first"))
    total = F.sum("first.cost").cast("decimal(38,10)")
    accounts = links.groupBy("account_id").agg(F.count("*").alias("links"), F.max("first.balance").alias("balance"), total.alias("total_cost"))
    excess = difference(F.col("total_cost"), F.col("balance")).alias("excess")
    return accounts.select("account_id", "links", F.col("balance").cast("decimal(19,2)").alias("balance"), "total_cost", excess).filter("excess > 0")
