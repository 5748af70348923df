"""Reactivation propensity: features against a plain-Python computation, and held-out accuracy."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from tariffwake import jobs
from tariffwake.plans import propensity
from tariffwake.policy import Policy
from tests.cases import D, T, snapshot, with_rows

DAY = 86400


def at(seconds: int) -> datetime:
    return datetime.fromtimestamp(seconds, tz=timezone.utc).replace(tzinfo=None)


def odd_rows():
    # Made-up accounts: 1 blocked internet with a repeated payment and a refund,
    # 2 blocked on domain and hosting with no payments, 3 not blocked, 4 blocked
    # but its link deleted, 5 blocked with payments lacking a time or amount,
    # 6 restored three days ago.  2 was blocked two days ago.
    return with_rows(
        accounts=[
            (1, D(20), D(5), D("0.2"), D(0)),
            (2, D(40), D(0), None, D(0)),
            (3, D(10), D(0), D(0), D(0)),
            (4, D(10), D(0), D(0), D(0)),
            (5, D(0), D(0), D(0), D(0)),
            (6, D(-1), D(0), D(0), D(0)),
        ],
        account_tariff_link=[
            (100, 1, 497, 2001, 1, 0),
            (101, 2, 940, None, 1, 0),
            (102, 2, 941, None, 1, 0),
            (103, 3, 2001, None, 1, 0),
            (104, 4, 497, 2001, 1, 1),
            (105, 5, 1171, 2001, 1, 0),
            (106, 6, 2001, None, 1, 0),
        ],
        temp_payments=[
            (1, 1, 0, D(30), at(T - 10 * DAY), None),
            (1, 1, 3, D(30), at(T - 10 * DAY), None),
            (2, 1, 0, D(-5), at(T - 9 * DAY), "refund"),
            (3, 1, 0, D(15), at(T - 3 * DAY), None),
            (4, 1, 0, D(8), at(T + DAY), "after the run"),
            (5, 3, 0, D(50), at(T - 2 * DAY), None),
            (6, 5, 0, D(12), None, None),
            (7, 5, 0, None, at(T - DAY), None),
            (8, 5, 0, D(-1), at(T - 20 * DAY), None),
            (9, 6, 0, D(90), at(T - 4 * DAY), None),
            (10, 1, 0, D(700), at(T - 38 * DAY), "too long ago for both cut-offs"),
        ],
        tariffs_history=[
            (1, 1, 2001, at(T - 40 * DAY)),
            (2, 1, 497, at(T - 8 * DAY)),
            (3, 2, 188, at(T - 30 * DAY)),
            (4, 2, 940, at(T - 2 * DAY)),
            (5, 6, 497, at(T - 20 * DAY)),
            (6, 6, 2001, at(T - 3 * DAY)),
        ],
    )


def expected_features(rows, as_of: int, horizon_days: int):
    """Both feature sets and the label, computed row by row."""
    policy = Policy()
    blocked = {}
    for _, account, tariff, _, _, deleted in rows["account_tariff_link"]:
        if deleted == 0 and tariff in policy.blocked_tariffs:
            b = blocked.setdefault(account, {"links": 0, "internet": 0.0, "domain": 0.0, "hosting": 0.0})
            b["links"] += 1
            b["internet"] = max(b["internet"], float(tariff in policy.internet_blocked))
            b["domain"] = max(b["domain"], float(tariff == policy.domain_blocked))
            b["hosting"] = max(b["hosting"], float(tariff == policy.hosting_blocked))
    accounts = {a[0]: a for a in rows["accounts"]}
    payments = {}
    for pid, account, _, amount, paid_at, _ in rows["temp_payments"]:
        if account is None or amount is None or paid_at is None:
            continue
        secs = int(paid_at.replace(tzinfo=timezone.utc).timestamp())
        key = (account, pid)
        old = payments.get(key)
        payments[key] = (max(float(amount), old[0]) if old else float(amount), min(secs, old[1]) if old else secs)

    def log_days(cut, last):
        return math.log1p(max(cut - last, 0) / DAY) if last is not None else 0.0

    out = {}
    horizon = horizon_days * DAY
    for account in accounts:
        _, balance, credit, vat, _ = accounts[account]
        now = float(balance) + float(credit)
        mine = [v for (a, _), v in payments.items() if a == account]
        hist = [(h[2], int(h[3].replace(tzinfo=timezone.utc).timestamp())) for h in rows["tariffs_history"] if h[1] == account]
        sets = {}
        now_blocked = then_blocked = blocked.get(account)
        if any(as_of - horizon <= c < as_of for _, c in hist):
            last = max(((c, t) for t, c in hist if c < as_of - horizon), default=(0, None))[1]
            lanes = {"internet": float(last in policy.internet_blocked), "domain": float(last == policy.domain_blocked), "hosting": float(last == policy.hosting_blocked)}
            then_blocked = {"links": 1, **lanes} if any(lanes.values()) else None
        for tag, cut, b in (("t", as_of - horizon, then_blocked), ("s", as_of, now_blocked)):
            if b is None:
                continue
            before = [(amt, p) for amt, p in mine if cut - 30 * DAY <= p < cut]
            since = [(amt, p) for amt, p in mine if cut <= p < as_of]
            week = [(amt, p) for amt, p in before if p >= cut - 7 * DAY]
            hb = [(t, c) for t, c in hist if cut - 365 * DAY <= c < cut]
            available = now - sum(a for a, _ in since)
            sets[tag] = {
                "available_at_cutoff": available,
                "in_debt": float(available < 0),
                "payments_before": float(len(before)),
                "paid_before": sum(a for a, _ in before),
                "refunds_before": float(sum(1 for a, _ in before if a < 0)),
                "largest_payment": max((a for a, _ in before), default=0.0),
                "has_paid": float(bool(before)),
                "log_days_since_payment": log_days(cut, max((p for _, p in before), default=None)),
                "payments_last_week": float(len(week)),
                "paid_last_week": sum(a for a, _ in week),
                "tariff_changes": float(len(hb)),
                "distinct_tariffs": float(len({t for t, _ in hb})),
                "log_days_since_change": log_days(cut, max((c for _, c in hb), default=None)),
                "blocked_links": float(b["links"]),
                "internet": b["internet"],
                "domain": b["domain"],
                "hosting": b["hosting"],
                "vat_rate": float(vat) if vat is not None else 0.0,
            }
            if tag == "t":
                sets[tag]["label"] = float(any(a > 0 for a, _ in since) and (now >= 0 or now_blocked is None))
        out[account] = sets
    return out


def test_features_match_a_row_by_row_computation(spark):
    rows = odd_rows()
    frames = propensity.propensity_frames(snapshot(spark, rows), T, horizon_days=7)
    expected = expected_features(rows, T, 7)
    training = {r["account_id"]: r.asDict() for r in frames.training.collect()}
    scoring = {r["account_id"]: r.asDict() for r in frames.scoring.collect()}
    assert set(training) == {a for a, sets in expected.items() if "t" in sets} == {1, 5, 6}
    assert set(scoring) == {a for a, sets in expected.items() if "s" in sets} == {1, 2, 5}
    for account, sets in expected.items():
        for tag, values in sets.items():
            got = (training if tag == "t" else scoring)[account]
            for name, value in values.items():
                assert got[name] == pytest.approx(value), (account, tag, name)
    assert training[1]["label"] == 1.0
    assert training[6]["label"] == 1.0
    assert training[5]["label"] == 0.0


def test_every_blocked_account_is_scored(spark, sf001):
    out = jobs.reactivation_propensity(spark, sf001)
    assert tuple(out.columns) == propensity.SCORE_COLUMNS
    got = out.agg(F.count("*"), F.count_distinct("account_id"), F.min("score"), F.max("score")).first()
    policy = Policy()
    blocked = ",".join(str(t) for t in policy.blocked_tariffs)
    want = duckdb.sql(
        f"""SELECT count(DISTINCT l.account_id)
            FROM '{sf001}/account_tariff_link.parquet' l JOIN '{sf001}/accounts.parquet' a ON a.id = l.account_id
            WHERE l.is_deleted = 0 AND l.tariff_id IN ({blocked})"""
    ).fetchall()[0][0]
    assert got[0] == got[1] == want
    assert 0.0 <= got[2] <= got[3] <= 1.0


def test_held_out_accounts_are_ranked_better_than_chance(spark, sf001):
    from tariffwake.sources.tables import BillingTables

    frames = propensity.propensity_frames(BillingTables.load(spark, sf001), jobs.AS_OF)
    rows = frames.training.cache()
    held = F.pmod(F.xxhash64("account_id"), F.lit(5)) == 0
    auc = propensity.holdout_auc(rows.filter(~held), rows.filter(held))
    rows.unpersist()
    assert auc > 0.65


def test_accounts_are_scored_alike_where_nothing_can_be_learnt(spark):
    from tariffwake.plans.reminders import reminder_priorities

    nobody = snapshot(spark, with_rows(account_tariff_link=[]))
    assert propensity.reactivation_propensity(nobody, T).isEmpty() and reminder_priorities(nobody, T).isEmpty()
    # The link was moved to its blocked tariff only days ago.
    history = [(1, 1, 2001, at(T - 100 * DAY)), (2, 1, 497, at(T - 2 * DAY))]
    new = snapshot(spark, with_rows(tariffs_history=history))
    assert [row.score for row in propensity.reactivation_propensity(new, T).collect()] == [0.5]
