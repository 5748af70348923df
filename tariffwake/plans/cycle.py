"""The three lanes and the activation cycle over one snapshot.

A run is keyed by its instant ``as_of`` (epoch seconds), carried as a column
of the payments.  One run puts a literal there; a replay of many daily runs
puts each payment's run instant there, and the same plan then decides every
run at once, grouping by ``as_of`` wherever a run is a unit.

Payments are first reduced to the lowest id per run, account and state.
Which lane a state belongs to depends only on per-account facts, so the
lanes' paying accounts follow from that small summary.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwake.functions.money import available_balance
from tariffwake.operators.candidates import (
    classify_internet_candidates,
    history_lane_candidates,
    internet_candidates,
    internet_records,
    lane_records,
)
from tariffwake.operators.history import latest_domain_tariff, latest_hosting_tariff
from tariffwake.operators.links import live_users
from tariffwake.operators.periods import account_period, flexible_periods, link_periods
from tariffwake.operators.pricing import reactivation_quotes
from tariffwake.operators.queue import account_lane_flags, state_summary
from tariffwake.policy import (
    DOMAIN_CLAIMED,
    DOMAIN_FUNDED,
    DOMAIN_WAITING,
    HOSTING_CLAIMED,
    HOSTING_WAITING,
    INTERNET_CLAIMED,
    NEW,
    epoch_seconds,
)
from tariffwake.sources.tables import BillingTables


@dataclass
class LaneSummary:
    """Per run and account: lowest payment id in each state, and lane facts.

    A queue without its own ``as_of`` column is one run at ``as_of``: it is
    grouped by account alone and the instant added afterwards, so the
    per-account frames stay partitioned by account and the lane joins and
    aggregates that follow need no further exchange.
    """

    tables: BillingTables
    rows: DataFrame
    keys: tuple[str, ...] = ("as_of",)
    as_of: int | None = None

    @classmethod
    def of(cls, tables: BillingTables, queue: DataFrame, as_of=None) -> LaneSummary:
        keys = ("as_of",) if "as_of" in queue.columns else ()
        flags = account_lane_flags(tables["account_tariff_link"], tables.policy)
        rows = state_summary(queue, keys=keys).join(flags, "account_id", "left").select(
            *keys, "account_id", "is_locked", "first_payment_id",
            F.coalesce("to_domain", F.lit(False)).alias("to_domain"),
            F.coalesce("to_hosting", F.lit(False)).alias("to_hosting"),
        )
        return cls(tables, rows, keys, None if keys else epoch_seconds(as_of))

    def _firsts(self, rows: DataFrame) -> DataFrame:
        """``rows`` as a lane's paying accounts, dealt anew so that the lane's joins start in a stage of their own."""
        as_of = F.col("as_of") if self.keys else F.lit(self.as_of).cast("bigint").alias("as_of")
        return self.tables.by_account(rows.select(as_of, "account_id", "first_payment_id"))

    def first(self, condition: F.Column) -> DataFrame:
        return self._firsts(self.rows.filter(condition).groupBy(*self.keys, "account_id").agg(F.min("first_payment_id").alias("first_payment_id")))

    def first_hosting(self, funded: DataFrame) -> DataFrame:
        """Payments of the hosting lane, with those handed over from the domain lane for its ``funded`` accounts."""
        hosting, handed = hosting_before_handoff(), domain_routed() & F.col("to_hosting")
        lowest = self.rows.groupBy(*self.keys, "account_id").agg(
            *[F.coalesce(F.bool_or(own), F.lit(False)).alias(f"in_{lane}") for lane, own in (("hosting", hosting), ("handed", handed))],
            *[F.min(F.when(own, F.col("first_payment_id"))).alias(lane) for lane, own in (("hosting", hosting), ("handed", handed))],
        ).filter("in_hosting or in_handed")
        accounts = funded.select(*self.keys, "account_id").distinct().withColumn("funded", F.lit(True))
        joined = lowest.join(accounts, [*self.keys, "account_id"], "left").filter("in_hosting or (in_handed and funded)")
        return self._firsts(joined.withColumn("first_payment_id", F.least("hosting", F.when(F.col("funded"), F.col("handed")))))


def _facts() -> tuple[F.Column, F.Column, F.Column]:
    return F.col("is_locked"), F.col("to_domain"), F.col("to_hosting")


# Lane membership of a state, with routing of new payments (cycle) or without (lane run alone).
def internet_routed() -> F.Column:
    state, dom, host = _facts()
    return (state == INTERNET_CLAIMED) | ((state == NEW) & ~dom & ~host)


def domain_routed() -> F.Column:
    state, dom, _ = _facts()
    return state.isin(DOMAIN_WAITING, DOMAIN_CLAIMED) | ((state == NEW) & dom)


def domain_as_given() -> F.Column:
    return F.col("is_locked").isin(DOMAIN_WAITING, DOMAIN_CLAIMED)


def hosting_as_given() -> F.Column:
    return F.col("is_locked").isin(HOSTING_WAITING, HOSTING_CLAIMED)


def hosting_before_handoff() -> F.Column:
    """Hosting payments after the internet and domain runs, before funded domains are handed over."""
    state, dom, host = _facts()
    return hosting_as_given() | ((state == NEW) & ~dom & host) | ((state == DOMAIN_FUNDED) & host)


@dataclass
class CycleResult:
    records: DataFrame
    internet: DataFrame
    domain: DataFrame
    hosting: DataFrame
    funded: DataFrame


def run_instants(tables: BillingTables, queue: DataFrame, as_of=None) -> DataFrame:
    """The run instants (column ``as_of``) a queue is decided at.

    A queue without its own ``as_of`` column is decided at the one given
    instant, a one-row frame built from the parameter; otherwise the distinct
    instants its rows carry.
    """
    if "as_of" in queue.columns:
        return queue.select("as_of").distinct()
    return tables.spark.range(1).select(F.lit(epoch_seconds(as_of)).cast("bigint").alias("as_of"))


def internet_lane(tables: BillingTables, first_payments: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Classified internet candidates and the fixed and flexible records of the given run instants."""
    classified = classify_internet_candidates(internet_candidates(tables, first_payments))
    flexible = flexible_periods(tables, runs)
    records = internet_records(tables, classified, flexible, account_period(tables))
    return classified, records


def domain_lane(tables: BillingTables, first_payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    policy = tables.policy
    candidates = history_lane_candidates(tables, first_payments, policy.domain_blocked, latest_domain_tariff(tables))
    return candidates, lane_records(candidates, "domain")


def hosting_lane(tables: BillingTables, first_payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    policy = tables.policy
    candidates = history_lane_candidates(tables, first_payments, policy.hosting_blocked, latest_hosting_tariff(tables))
    return candidates, lane_records(candidates, "hosting")


def apart(tables: BillingTables, records: DataFrame) -> DataFrame:
    """A lane's records, shuffled by link so that its joins end in a stage of their own.

    All lanes are partitioned by account.  Without this, Spark runs the joins of every
    lane one after another within one task, which holds the memory of all their sorts.
    """
    return tables.by_account(records, "tariff_link_id")


def funded_accounts(domain_records: DataFrame) -> DataFrame:
    return domain_records.select("as_of", "account_id").distinct()


def activation_cycle(tables: BillingTables, as_of=None, queue: DataFrame | None = None, runs: DataFrame | None = None) -> CycleResult:
    """Internet with routing, then domain, then hosting, on one snapshot and balances.

    ``runs`` lists the run instants when the queue carries several (a replay);
    by default they come from ``as_of`` or the queue.
    """
    given = tables["temp_payments"] if queue is None else queue
    runs = run_instants(tables, given, as_of) if runs is None else runs
    lanes = LaneSummary.of(tables, given, as_of)
    classified, internet = internet_lane(tables, lanes.first(internet_routed()), runs)
    domain, domain_recs = domain_lane(tables, lanes.first(domain_routed()))
    domain_recs = apart(tables, domain_recs)
    funded = funded_accounts(domain_recs)
    hosting, hosting_recs = hosting_lane(tables, lanes.first_hosting(funded))
    records = apart(tables, internet).unionByName(domain_recs).unionByName(apart(tables, hosting_recs))
    return CycleResult(records, classified, domain, hosting, funded)


def internet_run(tables: BillingTables, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Route and claim the queue, decide each candidate; classified candidates and records."""
    given = tables["temp_payments"]
    return internet_lane(tables, LaneSummary.of(tables, given, as_of).first(internet_routed()), run_instants(tables, given, as_of))


def _single_run_firsts(queue: DataFrame, condition: F.Column, as_of) -> DataFrame:
    """Lowest payment id per account among the rows meeting ``condition``, at one run instant.

    Grouped by account alone and the instant added afterwards, so the result
    stays partitioned by account for the lane's joins.
    """
    firsts = queue.filter(condition & F.col("account_id").isNotNull()).groupBy("account_id").agg(F.min("id").alias("first_payment_id"))
    return firsts.select(F.lit(epoch_seconds(as_of)).cast("bigint").alias("as_of"), "account_id", "first_payment_id")


def domain_run(tables: BillingTables, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Domain lane on the queue as given: states 12 and 13."""
    return domain_lane(tables, tables.by_account(_single_run_firsts(tables["temp_payments"], domain_as_given(), as_of)))


def hosting_run(tables: BillingTables, as_of=None) -> tuple[DataFrame, DataFrame]:
    """Hosting lane on the queue as given: states 22 and 23."""
    return hosting_lane(tables, tables.by_account(_single_run_firsts(tables["temp_payments"], hosting_as_given(), as_of)))


def overlooked_internet_links(tables: BillingTables, as_of=None) -> DataFrame:
    """Blocked internet links whose account can pay for the target now but that the run leaves blocked, and why."""
    cheapest = reactivation_quotes(tables).groupBy("tariff_link_id", "account_id", "next_tariff_id").agg(F.min("cost").alias("cost"))
    balances = tables["accounts"].select(F.col("id").alias("account_id"), available_balance(F.col("balance"), F.col("credit")).alias("balance"))
    restored = internet_run(tables, as_of)[1].select("tariff_link_id").distinct()
    left = cheapest.join(balances, "account_id").filter("cost <= balance").join(restored, "tariff_link_id", "left_anti")

    in_lane = F.bool_or(F.coalesce(internet_routed(), F.lit(False)))
    payers = LaneSummary.of(tables, tables["temp_payments"], as_of).rows.groupBy("account_id").agg(in_lane.alias("in_lane"))
    users = live_users(tables).select("account_id").distinct().withColumn("has_user", F.lit(True))
    periods = link_periods(tables).select("tariff_link_id").distinct().withColumn("has_period", F.lit(True))
    reason = (
        F.when(F.col("in_lane").isNull(), F.lit("no_payment"))
        .when(~F.col("in_lane"), F.lit("not_in_lane"))
        .when(F.col("has_user").isNull(), F.lit("no_user"))
        .when(F.col("has_period").isNull(), F.lit("no_period"))
        .otherwise(F.lit("period_ending"))
    )
    facts = left.join(payers, "account_id", "left").join(users, "account_id", "left").join(periods, "tariff_link_id", "left")
    return facts.select("tariff_link_id", "account_id", "next_tariff_id", "balance", "cost", reason.alias("reason"))
