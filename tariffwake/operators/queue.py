"""Payment queue transitions.

The queue (``temp_payments``) is never updated in place: every operator
returns the whole next queue, so a run reads one snapshot and writes the
next.  Per-account facts (does the account owe for a blocked domain or
hosting tariff, was its domain funded) are aggregated to one row per account
first and joined once to the payments.  One account can hold a large share of
all payments, so the join spreads the payments of such accounts over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tariffwake.policy import (
    DOMAIN_CLAIMED,
    DOMAIN_FUNDED,
    DOMAIN_WAITING,
    HOSTING_CLAIMED,
    HOSTING_WAITING,
    INTERNET_CLAIMED,
    NEW,
    Policy,
    lane_states,
)

QUEUE_COLUMNS = ("id", "account_id", "is_locked", "amount", "paid_at", "comment")
# One task can take so many payments of one account.
BUSY_PAYMENTS = 500_000
MOST_BUSY = 200
ACCOUNT_PARTS = 64


def live(df: DataFrame) -> DataFrame:
    """Rows not marked deleted (links, user mappings, services, prices)."""
    return df.filter(F.col("is_deleted") == 0)


def account_lane_flags(links: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Per account: does a live link return to the blocked domain or hosting tariff.

    The test is on ``next_tariff_id``: routing looks at what the account is
    due to return to.  One row per account having such a link.
    """
    return (
        live(links)
        .filter(F.col("next_tariff_id").isin(policy.domain_blocked, policy.hosting_blocked))
        .groupBy("account_id")
        .agg(
            F.bool_or(F.col("next_tariff_id") == policy.domain_blocked).alias("to_domain"),
            F.bool_or(F.col("next_tariff_id") == policy.hosting_blocked).alias("to_hosting"),
        )
    )


def busy_accounts(payments: DataFrame, least: int = BUSY_PAYMENTS) -> list[int]:
    """Accounts with over ``least`` payments and over one in ``MOST_BUSY`` of all, so at most ``MOST_BUSY`` accounts."""
    total = payments.count()
    if total <= least:
        return []
    counts = payments.filter("account_id is not null").groupBy("account_id").agg(F.count("*").alias("n"))
    busy = counts.filter(F.col("n") > max(least, total // MOST_BUSY))
    return [row["account_id"] for row in busy.collect()]


def join_accounts(payments: DataFrame, accounts: DataFrame, payment_id: str = "id", how: str = "inner", busy: list[int] | None = None) -> DataFrame:
    """Join payments with the few rows that each account has in ``accounts``.

    The payments of ``busy`` accounts (looked up if not given), and those without an
    account, are spread over ``ACCOUNT_PARTS`` tasks by payment id.  Only the rows of
    busy accounts are repeated for each of these tasks; those of others are sent once.
    """
    busy = busy_accounts(payments) if busy is None else busy
    spread = F.pmod(F.xxhash64(payment_id), F.lit(ACCOUNT_PARTS)).cast("int")
    is_busy = F.col("account_id").isin(busy) if busy else F.lit(False)
    part = F.when(F.col("account_id").isNull() | is_busy, spread).otherwise(0).alias("_part")
    if busy:
        every = F.array(*[F.lit(i) for i in range(ACCOUNT_PARTS)])
        accounts = accounts.select("*", F.explode(F.when(is_busy, every).otherwise(F.array(F.lit(0)))).alias("_part"))
    else:
        accounts = accounts.select("*", F.lit(0).alias("_part"))
    return payments.select("*", part).join(accounts, ["account_id", "_part"], how).drop("_part")


def _with_account_facts(queue: DataFrame, facts: DataFrame, names: tuple[str, ...], busy: list[int] | None) -> DataFrame:
    joined = join_accounts(queue, facts.select("account_id", *names), how="left", busy=busy)
    return joined.select(*queue.columns, *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in names])


def _set_state(queue: DataFrame, state: Column) -> DataFrame:
    return queue.select(*[state.alias("is_locked") if c == "is_locked" else F.col(c) for c in queue.columns])


def routed_state(state: Column, to_domain: Column, to_hosting: Column) -> Column:
    """New payments go to the domain lane, else the hosting lane; domain wins."""
    return (
        F.when((state == NEW) & to_domain, F.lit(DOMAIN_WAITING))
        .when((state == NEW) & to_hosting, F.lit(HOSTING_WAITING))
        .otherwise(state)
    )


def route_payments(queue: DataFrame, links: DataFrame, policy: Policy = Policy(), busy: list[int] | None = None) -> DataFrame:
    """0 → 12 for accounts owing a domain, else 0 → 22 for accounts owing hosting."""
    flagged = _with_account_facts(queue, account_lane_flags(links, policy), ("to_domain", "to_hosting"), busy)
    return _set_state(flagged, routed_state(F.col("is_locked"), F.col("to_domain"), F.col("to_hosting"))).select(*queue.columns)


def claim_payments(queue: DataFrame, lane: str) -> DataFrame:
    """Waiting → claimed for one lane: 0 → 3, 12 → 13 or 22 → 23."""
    waiting, claimed = lane_states(lane)
    state = F.col("is_locked")
    return _set_state(queue, F.when(state == waiting, F.lit(claimed)).otherwise(state))


def purge_processed(queue: DataFrame, lane: str) -> DataFrame:
    """Drop the lane's claimed payments; NULL states are kept."""
    _, claimed = lane_states(lane)
    return queue.filter(~F.col("is_locked").eqNullSafe(F.lit(claimed)))


def purge_except(queue: DataFrame, lane: str, accounts: DataFrame, busy: list[int] | None = None) -> DataFrame:
    """Drop the lane's claimed payments, but keep those of ``accounts`` for the next run."""
    _, claimed = lane_states(lane)
    flagged = _with_account_facts(queue, accounts.select("account_id").distinct().withColumn("kept", F.lit(True)), ("kept",), busy)
    return flagged.filter(~F.col("is_locked").eqNullSafe(F.lit(claimed)) | F.col("kept")).select(*queue.columns)


def mark_domain_funded(queue: DataFrame, funded_accounts: DataFrame, busy: list[int] | None = None) -> DataFrame:
    """13 → 14 for every payment of an account whose domain is affordable."""
    funded = funded_accounts.select("account_id").distinct().withColumn("funded", F.lit(True))
    flagged = _with_account_facts(queue, funded, ("funded",), busy)
    state = F.col("is_locked")
    return _set_state(flagged, F.when((state == DOMAIN_CLAIMED) & F.col("funded"), F.lit(DOMAIN_FUNDED)).otherwise(state)).select(*queue.columns)


def handoff_to_hosting(queue: DataFrame, links: DataFrame, policy: Policy = Policy(), busy: list[int] | None = None) -> DataFrame:
    """14 → 22 for accounts that also owe for a blocked hosting tariff."""
    flagged = _with_account_facts(queue, account_lane_flags(links, policy), ("to_hosting",), busy)
    state = F.col("is_locked")
    return _set_state(flagged, F.when((state == DOMAIN_FUNDED) & F.col("to_hosting"), F.lit(HOSTING_WAITING)).otherwise(state)).select(*queue.columns)


def cycle_final_state(state: Column, to_domain: Column, to_hosting: Column, funded: Column) -> Column:
    """State after a full cycle (internet, domain, hosting); NULL means deleted.

    Equivalent to routing, claiming and purging lane by lane: internet
    payments are deleted; domain payments become 14 when funded and are
    otherwise deleted; 14 is handed to hosting where the account owes for
    hosting; hosting payments are deleted; unknown states are untouched.
    """
    internet = (state == INTERNET_CLAIMED) | ((state == NEW) & ~to_domain & ~to_hosting)
    domain = state.isin(DOMAIN_WAITING, DOMAIN_CLAIMED) | ((state == NEW) & to_domain)
    hosting = state.isin(HOSTING_WAITING, HOSTING_CLAIMED) | ((state == NEW) & ~to_domain & to_hosting)
    funded_14 = (domain & funded) | (state == DOMAIN_FUNDED)
    return (
        F.when(internet | hosting, F.lit(None).cast("int"))
        .when(domain & ~funded, F.lit(None).cast("int"))
        .when(funded_14 & to_hosting, F.lit(None).cast("int"))
        .when(funded_14, F.lit(DOMAIN_FUNDED))
        .otherwise(state)
    )


def queue_after_cycle(queue: DataFrame, links: DataFrame, funded_accounts: DataFrame, policy: Policy = Policy(), busy: list[int] | None = None) -> DataFrame:
    """The queue a full cycle leaves, from one join of payments to account facts."""
    funded = funded_accounts.select("account_id").distinct().withColumn("funded", F.lit(True))
    facts = account_lane_flags(links, policy).join(funded, "account_id", "full")
    flagged = _with_account_facts(queue, facts, ("to_domain", "to_hosting", "funded"), busy)
    final = cycle_final_state(F.col("is_locked"), F.col("to_domain"), F.col("to_hosting"), F.col("funded"))
    kept = F.col("is_locked").isNull() | final.isNotNull()
    return flagged.filter(kept).select(*[F.coalesce(final, F.col("is_locked")).alias("is_locked") if c == "is_locked" else F.col(c) for c in queue.columns])


def state_summary(queue: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Lowest payment id per account and state, the input of the cycle's lanes."""
    return (
        queue.filter(F.col("account_id").isNotNull())
        .groupBy(*keys, "account_id", "is_locked")
        .agg(F.min("id").alias("first_payment_id"))
    )
