"""Plan shape: the jobs stay inside the JVM, never pair rows blindly, and prune columns at the scan."""

from __future__ import annotations

import re
from collections import Counter
from itertools import takewhile

import pytest

from tariffwake import jobs
from tariffwake.operators import quality
from tariffwake.plans import reminders
from tariffwake.plans.runs import lane_records
from tariffwake.sources import tables
from tariffwake.sources.tables import BillingTables

# One job per module family, plus the composed runs.
JOBS = (
    "route_payments_to_lanes",
    "queue_after_cycle",
    "reactivation_quotes",
    "flexible_period",
    "account_period",
    "blocked_links_by_lane",
    "latest_hosting_tariff",
    "last_domain_tariff_by_date",
    "internet_activation_run",
    "activation_cycle",
    "activation_batch_arrays",
    "overlooked_internet_links",
    "merge_confirmed_changes",
    "audit_activation_events",
    "activation_change_set",
    "merge_router_resets",
    "reference_integrity_report",
    "quarantine_bad_payments",
    "approx_shortfall_quantiles",
    "replay_daily_runs",
    "reactivation_propensity",
)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas", "PythonMapInArrow")


# These return records that they have written; the plan of interest is that of the decision.
WRITTEN = {"internet_activation_run": "internet", "activation_cycle": "cycle"}


def result(spark, folder, name):
    if name in WRITTEN:
        return lane_records(BillingTables.load(spark, folder), WRITTEN[name], jobs.AS_OF)
    return getattr(jobs, name)(spark, folder)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_cartesian_or_global_window(spark, sf0001, name, monkeypatch):
    monkeypatch.setattr(jobs, "_written", lambda df, label: df)
    plan = physical_plan(result(spark, sf0001, name))
    for node in PYTHON_NODES:
        assert node not in plan, node
    assert "CartesianProduct" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            assert "], [], [" not in line, line


def test_flagship_reads_only_the_payment_columns_it_needs(spark, sf0001):
    plan = physical_plan(result(spark, sf0001, "internet_activation_run"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "temp_payments" in line]
    assert scans
    for scan in scans:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
        assert "comment" not in schema and "paid_at" not in schema and "amount" not in schema, schema


def test_lane_filters_reach_the_link_scan(spark, sf0001):
    plan = physical_plan(jobs.blocked_links_by_lane(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "account_tariff_link" in line]
    assert any("PushedFilters: [" in s and "is_deleted" in s and "tariff_id" in s for s in scans), scans


def _ancestors(lines: list[str], index: int):
    """Operators above line ``index`` in an indented plan tree, nearest first."""
    def depth(line: str) -> int:
        return len(line) - len(line.lstrip(" :+-"))

    level = depth(lines[index])
    for line in reversed(lines[:index]):
        if depth(line) < level:
            level = depth(line)
            yield line.lstrip(" :+-")


@pytest.mark.parametrize("name", ["internet_activation_run", "activation_cycle", "replay_daily_runs"])
def test_payments_are_aggregated_per_account_before_any_join(spark, sf0001, name):
    """A hot account's payments shrink to one row per map task before they meet links and balances."""
    lines = physical_plan(result(spark, sf0001, name)).splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "temp_payments" in line]
    assert scans
    for i in scans:
        first = next(op for op in _ancestors(lines, i) if "Join" in op or "Aggregate" in op)
        assert "Aggregate" in first, first


def test_joins_of_each_lane_end_in_a_stage_of_their_own(spark, sf0001):
    """One task must not hold the sorts of all lanes."""
    lines = physical_plan(result(spark, sf0001, "activation_cycle")).splitlines()
    joins = [i for i, line in enumerate(lines) if "SortMergeJoin" in line]
    assert joins
    for i in joins:
        above = list(takewhile(lambda op: not op.startswith("Union"), _ancestors(lines, i)))
        assert any(op.startswith("Exchange") for op in above), lines[i]


def shuffled_parts(df) -> list[int]:
    """Numbers of partitions that the plan itself asks for, which don't depend on settings."""
    return [int(n) for n in re.findall(r"hashpartitioning\([^\n]*, (\d+)\), REPARTITION_BY_NUM", physical_plan(df))]


def test_backlog_spreads_payments_over_more_tasks_as_the_queue_grows(spark, monkeypatch):
    payments = spark.range(1000).selectExpr("id", "id % 7 account_id", "if(id % 3 = 0, null, 14) is_locked", "timestamp_seconds(id) paid_at")
    expected = quality.payment_queue_backlog(payments).orderBy("is_locked").collect()
    monkeypatch.setattr(quality, "TASK_PAYMENTS", 100)
    backlog = quality.payment_queue_backlog(payments)
    assert shuffled_parts(backlog) == [11]
    assert backlog.orderBy("is_locked").collect() == expected
    assert [(r["is_locked"], r["rows"], r["payments"], r["accounts"], r["newest_id"]) for r in expected] == [(None, 334, 334, 7, 999), (14, 666, 666, 7, 998)]


def test_past_bookings_are_spread_over_more_tasks_as_the_ledger_grows(spark, monkeypatch):
    ledger = spark.range(1000).selectExpr("id % 7 account_id", "timestamp_seconds(1782000000 + id * 600) posted_at", "cast(id % 5 - 2 as decimal(18, 2)) amount", "'payment' kind")
    months = list(reminders.CUT_OFFS)
    expected = reminders.booked_funds(ledger, months).orderBy("account_id", "cut_off").collect()
    monkeypatch.setattr(reminders, "TASK_BOOKINGS", 100)
    funds = reminders.booked_funds(ledger, months)
    assert shuffled_parts(funds) == [11, 11]
    assert funds.orderBy("account_id", "cut_off").collect() == expected


def test_shuffle_sizing_grows_with_the_input_within_bounds():
    from tariffwake.session import scale_conf

    def partitions(size: int) -> int:
        return int(scale_conf(size)["spark.sql.shuffle.partitions"])

    assert partitions(10**6) == 200
    assert partitions(10 * 2**40) == 10 * 1024
    assert partitions(100 * 2**40) == 100_000


@pytest.mark.parametrize("name", ["activation_cycle", "replay_daily_runs"])
def test_accounts_are_spread_over_more_tasks_as_the_tables_grow(spark, sf0001, monkeypatch, name):
    """No task of a cycle's joins needs more memory when there are more accounts."""
    expected = sorted(map(str, result(spark, sf0001, name).collect()))
    monkeypatch.setattr(tables, "TASK_ROWS", 200)
    spread = result(spark, sf0001, name)
    rows = sum(tables.read_billing_table(spark, sf0001, t).count() for t in tables.ACCOUNT_TABLES)
    assert set(shuffled_parts(spread)) == {rows // 200 + 1}
    assert sorted(map(str, spread.collect())) == expected


def test_a_stage_of_a_cycle_holds_few_sorts_and_aggregates(spark, sf0001, monkeypatch):
    """Each takes a page of memory at least until the task ends, however few rows it has."""
    monkeypatch.setattr(tables, "TASK_ROWS", 200)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = physical_plan(result(spark, sf0001, "activation_cycle")).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    held = [i for i, line in enumerate(lines) if re.search(r"[-)] (Sort|HashAggregate)\b", line)]
    stages = Counter(next((op for op in _ancestors(lines, i) if "Exchange" in op), "last") for i in held)
    assert held and max(stages.values()) <= 10, stages
