"""What the billing client applied, what has to be asked for again, and who is left blocked."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from tariffwake.operators import confirmations
from tariffwake.plans import cycle
from tariffwake.plans.published import PublishedTables
from tariffwake.plans.runs import internet_requests, write_retries
from tariffwake.sources.tables import FURTHER_SCHEMAS, BillingTables
from tariffwake.sources.workspace import fresh_dir
from tests.cases import D, PAID, T, snapshot, with_rows

RUN, DAY_BEFORE = (datetime.fromtimestamp(s, tz=timezone.utc) for s in (T, T - 86400))


@pytest.fixture(scope="module")
def tables(spark) -> BillingTables:
    # Made-up accounts 1 to 5 with one link each: 100, 102 and 104 change in place, 101 and 103 are relinked.
    people = range(1, 6)
    rows = with_rows(
        accounts=[(a, D(100), D(0), D(0), D(0)) for a in people],
        users_accounts=[(10 * a, a, 0) for a in people],
        account_tariff_link=[(99 + a, a, 497, 2002 if a in (2, 4) else 2001, 1, 0) for a in people],
        temp_payments=[(a, a, 0, D(10), PAID, None) for a in people] + [(1, 1, 0, D(10), PAID, None), (6, 1, 3, D(5), PAID, None)],
    )
    results = [
        (1, RUN, 100, 2001, 1, None, None),
        (2, RUN, 100, 2001, 44, None, None),
        (3, RUN, 100, 2003, 0, None, None),  # another target than requested
        (4, RUN, 101, 2002, 0, 9001, None),
        (5, RUN, 101, 2002, 0, 9002, None),
        (6, RUN, 101, 2002, 1, None, None),
        (7, DAY_BEFORE, 102, 2001, 0, None, None),  # another run
        (8, RUN, 103, 2002, 0, None, None),  # applied, but without the new link's id
        (9, RUN, 104, 2001, 55, None, None),
        (10, RUN, 104, 2001, 0, None, None),
        (11, RUN, 555, 2001, 0, None, None),  # never requested
    ]
    return snapshot(spark, rows).replace(client_results=spark.createDataFrame(results, FURTHER_SCHEMAS["client_results"]))


def test_changes_that_no_attempt_applied_are_asked_for_again(spark, tables):
    out = fresh_dir(spark, "retries")
    got = {r["tariff_link_id"]: (r["kind"], r["tariff_id"], r["attempts"], r["reason"], r["payments"]) for r in write_retries(spark, tables, out, T).collect()}
    assert got == {100: ("fixed", 2001, 2, "timeout", 2), 102: ("fixed", 2001, 0, "no_answer", 1)}
    kept = PublishedTables(out).read(spark, "next_queue").collect()
    assert sorted((r["id"], r["is_locked"]) for r in kept) == [(1, 3), (1, 3), (3, 3), (6, 3)]
    documents = {r["kind"]: r["n_records"] for r in PublishedTables(out).read(spark, "documents").collect()}
    assert documents == {"fixed": 2, "flexible": 0}


def test_only_confirmed_changes_reach_the_links(tables):
    links = tables["account_tariff_link"]
    merged = confirmations.merge_confirmed_changes(links, internet_requests(tables, T), tables["client_results"], T)
    assert merged.columns == links.columns
    got = {tuple(r) for r in merged.collect()}
    before = {tuple(r) for r in links.collect()}
    assert got - before == {(101, 2, 497, 2002, 1, 1), (9001, 2, 2002, 2002, 5, 0), (104, 5, 2001, 2001, 1, 0)}
    assert before - got == {(101, 2, 497, 2002, 1, 0), (104, 5, 497, 2001, 1, 0)}


def test_links_left_blocked_although_affordable_have_a_reason(spark):
    # Made-up accounts, each with one flaw; 1 is restored, 7 can't pay.
    rows = with_rows(
        accounts=[(a, D(99 if a == 7 else 100), D(0), D(0), D(0)) for a in range(1, 9)],
        users_accounts=[(10 * a, a, int(a == 4)) for a in range(1, 9)],
        account_tariff_link=[(99 + a, a, 497, 2001, {5: None, 6: 2, 8: 77}.get(a, 1), 0) for a in range(1, 9)],
        temp_payments=[(a, a, 14 if a == 3 else 0, D(10), PAID, None) for a in range(1, 9) if a != 2],
    )
    got = {r["account_id"]: r["reason"] for r in cycle.overlooked_internet_links(snapshot(spark, rows), T).collect()}
    assert got == {2: "no_payment", 3: "not_in_lane", 4: "no_user", 5: "no_period", 6: "period_ending", 8: "no_period"}
