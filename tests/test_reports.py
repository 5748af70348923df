"""Jobs without an exact SQL statement: estimates within their error bounds,
the one-plan daily replay against a loop of dependent cycles, and the merged
link snapshot against the change set it applies."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tariffwake import jobs
from tariffwake.operators import queue as queue_ops
from tariffwake.operators.candidates import RECORD_COLUMNS
from tariffwake.plans import cycle, replay
from tariffwake.sources.tables import BillingTables
from tests.compare import duckdb_rows, rows_of


def test_daily_paying_accounts_within_five_percent(spark, sf001, odd):
    for folder in (sf001, odd):
        got = {r["pay_date"]: r for r in jobs.approx_daily_paying_accounts(spark, folder).collect()}
        exact = duckdb_rows(
            folder,
            """SELECT CAST(paid_at AS DATE), count(DISTINCT id), count(DISTINCT account_id)
               FROM temp_payments GROUP BY 1""",
        )
        assert set(got) == {d for d, _, _ in exact}
        for day, payments, accounts in exact:
            assert got[day]["payments"] == payments
            assert abs(got[day]["paying_accounts_est"] - accounts) <= 0.05 * accounts


def test_shortfall_quantiles_within_rank_bounds(spark, sf001):
    classified = jobs.classify_internet_candidates(spark, sf001)
    refused = classified.filter(F.col("outcome") == "insufficient_funds")
    shortfalls: dict[int, list[float]] = {}
    for r in refused.select("next_tariff_id", (F.col("cost") - F.col("balance")).cast("double").alias("s")).collect():
        shortfalls.setdefault(r["next_tariff_id"], []).append(r["s"])
    got = {r["next_tariff_id"]: r for r in jobs.approx_shortfall_quantiles(spark, sf001).collect()}
    assert set(got) == set(shortfalls)
    for tariff, values in shortfalls.items():
        values.sort()
        n = len(values)
        assert got[tariff]["n"] == n
        assert values[0] > 0
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            low = values[max(1, math.floor((q - 0.01) * n)) - 1]
            high = values[min(n, math.ceil((q + 0.01) * n)) - 1]
            assert low <= got[tariff][name] <= high, (tariff, name)


def _dependent_replay(tables: BillingTables, runs: list[int]) -> list[tuple]:
    """One cycle per run, each fed the queue the previous cycle left plus the day's payments."""
    payments = tables["temp_payments"]
    paid = F.unix_seconds("paid_at")
    carried, previous, rows = None, None, []
    for run in runs:
        arrived = payments.filter(paid < run) if previous is None else payments.filter((paid >= previous) & (paid < run))
        current = arrived if carried is None else carried.unionByName(arrived)
        result = cycle.activation_cycle(tables, as_of=run, queue=current)
        day = datetime.fromtimestamp(run, tz=timezone.utc).date()
        rows.extend(rows_of(result.records.select(F.lit(day).alias("run_date"), *RECORD_COLUMNS)))
        after = queue_ops.queue_after_cycle(current, tables["account_tariff_link"], result.funded, tables.policy)
        carried, previous = after.select(*queue_ops.QUEUE_COLUMNS).checkpoint(), run
    return rows


def test_replay_equals_a_loop_of_dependent_cycles(spark, sf001):
    tables = BillingTables.load(spark, sf001)
    first, last = datetime(2026, 11, 27, tzinfo=timezone.utc), datetime(2026, 11, 30, tzinfo=timezone.utc)
    got = rows_of(replay.replay_daily_runs(tables, first, last))
    want = _dependent_replay(tables, replay.daily_runs(first, last))
    assert Counter(got) == Counter(want)
    assert len({r[0] for r in got}) >= 2


def test_merged_links_apply_exactly_the_change_set(spark, sf001):
    links = {r["id"]: r.asDict() for r in BillingTables.load(spark, sf001)["account_tariff_link"].collect()}
    merged = jobs.merge_link_changes(spark, sf001).collect()
    updates = {r["tariff_link_id"]: r for r in jobs.fixed_link_changes(spark, sf001).collect()}
    unlinks = {r["tariff_link_id"] for r in jobs.flexible_unlinks(spark, sf001).collect()}
    relinks = Counter((r["replaces_link_id"], r["tariff_id"], r["discount_period_id"]) for r in jobs.flexible_relinks(spark, sf001).collect())
    assert updates and unlinks

    assert Counter(r["id"] for r in merged) == Counter(r["id"] for r in links.values())
    for r in merged:
        before = links[r["id"]]
        if r["id"] in updates:
            u = updates[r["id"]]
            assert r["change"] == "update"
            assert (r["tariff_id"], r["next_tariff_id"], r["discount_period_id"]) == (u["tariff_id"], u["tariff_id"], u["discount_period_id"])
        elif r["id"] in unlinks:
            assert r["change"] == "unlink" and r["is_deleted"] == 1
            assert (r["tariff_id"], r["next_tariff_id"]) == (before["tariff_id"], before["next_tariff_id"])
        else:
            assert r["change"] is None
            assert {k: r[k] for k in before} == before
    inserted = Counter((r["id"], r["relink_tariff_id"], r["relink_period_id"]) for r in merged if r["relink_tariff_id"] is not None)
    assert inserted == relinks
