"""Lists for the support team and the plan of covered restorations, on cases worked out by hand and row by row."""

from __future__ import annotations

import random
import statistics
from decimal import Decimal

from tariffwake import jobs
from tariffwake.functions.money import difference
from tariffwake.operators.candidates import RECORD_COLUMNS
from tariffwake.operators.medians import exact_medians
from tariffwake.operators.support import covering_accounts
from tariffwake.plans.funding import funded_activation_plan
from tariffwake.plans.published import PublishedTables
from tests.cases import D, snapshot, with_rows

RECORD = "kind string, user_id bigint, account_id bigint, discount_period_id bigint, tariff_link_id bigint, tariff_current bigint, first_payment_id bigint, balance decimal(19,2), cost decimal(38,10)"


def planned(rows):
    """The plan by a plain loop over the accounts' links."""
    firsts = {}
    for r in sorted(rows, key=lambda r: (r["first_payment_id"], r["tariff_link_id"], r["user_id"], r["cost"])):
        firsts.setdefault(r["tariff_link_id"], r)
    lanes = {"domain": 1, "hosting": 2}
    left, turns, no_hosting, plan = {}, {}, set(), {}
    for r in sorted(firsts.values(), key=lambda r: (lanes.get(r["kind"], 0), r["first_payment_id"], r["tariff_link_id"])):
        account = r["account_id"]
        money = left.setdefault(account, r["balance"])
        turns[account] = turns.get(account, 0) + 1
        funded = money >= r["cost"] and not (r["kind"] == "hosting" and account in no_hosting)
        if funded:
            left[account] = money - r["cost"]
        elif r["kind"] == "domain":
            no_hosting.add(account)
        plan[r["tariff_link_id"]] = (r["kind"], r["user_id"], turns[account], money, r["cost"], funded)
    return plan


def as_planned(df):
    return {r["tariff_link_id"]: (r["kind"], r["user_id"], r["turn"], r["money_left"], r["cost"], r["funded"]) for r in df.collect()}


def test_hosting_is_refused_after_a_refused_domain_and_cheaper_links_are_still_tried(spark):
    rows = [
        ("hosting", 10, 1, 1, 103, 2040, 1, D(100), D(5)),
        ("domain", 10, 1, 1, 102, 188, 1, D(100), D(50)),
        ("fixed", 10, 1, 1, 101, 2001, 2, D(100), D("60.0000000001")),
        ("fixed", 11, 1, 1, 101, 2001, 2, D(100), D("60.0000000001")),
        ("flexible", 10, 1, 1, 104, 2002, 3, D(100), D(70)),
        ("fixed", 10, 1, 1, 105, 2001, 4, D(100), D("39.9999999999")),
        ("domain", 20, 2, 1, 201, 188, 1, D(50), D(50)),
    ]
    records = spark.createDataFrame(rows, RECORD)
    got = as_planned(funded_activation_plan(records))
    assert got == planned(records.collect())
    assert {link: turn[-1] for link, turn in got.items()} == {101: True, 104: False, 105: True, 102: False, 103: False, 201: True}


def test_plan_of_a_cycle_and_its_documents(spark, sf001, tmp_path):
    got = jobs.funded_activation_plan(spark, sf001, out_dir=str(tmp_path))
    records = jobs.cycle.activation_cycle(jobs._tables(spark, sf001), jobs.AS_OF).records.select(*RECORD_COLUMNS).collect()
    plan = as_planned(got)
    assert plan == planned(records) and not all(turn[-1] for turn in plan.values())
    documents = PublishedTables(str(tmp_path)).read(spark, "documents")
    assert documents.agg({"n_records": "sum"}).first()[0] == sum(turn[-1] for turn in plan.values())


def test_medians_of_large_and_small_groups(spark):
    values = random.Random(1)
    rows = [("many", values.choice([values.randrange(-50, 50), 7])) for _ in range(2001)] + [("two", 1), ("two", 100), ("one", 5), ("none", None)]
    got = {r["k"]: r["median"] for r in exact_medians(spark.createDataFrame(rows, "k string, v bigint"), "k", "v", width=10).collect()}
    assert got == {k: statistics.median(v for key, v in rows if key == k) for k in ("many", "two", "one")}


def test_richest_other_account_covers(spark):
    accounts = [(1, D(40), D(0), D(0), D(0)), (2, D(60), D(0), D(0), D(0)), (3, D(60), D(0), D(0), D(0)), (4, D(0), D(900), D(0), D(0)), (5, D(900), D(0), D(0), D(0))]
    users = [(10, 1, 0), (10, 1, 0), (10, 3, 0), (11, 1, 0), (11, 2, 0), (12, 1, 0), (12, 2, 0), (12, 4, 0), (13, 1, 1), (13, 5, 0)]
    got = covering_accounts(snapshot(spark, with_rows(accounts=accounts, users_accounts=users))).collect()
    assert [(r["account_id"], r["shortfall"], r["covering_account_id"], r["own_money"], r["uid"]) for r in got] == [(1, D(60), 2, D(60), 11)]


def test_differences_keep_ten_decimals(spark):
    row = spark.range(1).select(difference(*[jobs.F.lit(x).cast("decimal(38,10)") for x in ("1.0000000001", "1")]).alias("d")).first()
    assert row["d"] == Decimal("0.0000000001")
