"""The reminder list against a plain ranking, and the check on past months against a row-by-row count."""

from __future__ import annotations

import math
from datetime import datetime, timezone
from decimal import Decimal

from tariffwake import jobs
from tariffwake.plans.published import PublishedTables
from tariffwake.plans.reminders import CUT_OFFS, next_month
from tariffwake.policy import Policy
from tariffwake.sources.tables import BillingTables
from tests.compare import duckdb_rows

LOWEST_PRICES = """SELECT sd.tariff_id, min(CASE WHEN osd.id IS NOT NULL THEN osd.cost ELSE psd.cost END)
FROM services_data sd JOIN periodic_services_data psd ON psd.id = sd.id AND psd.is_deleted = 0
LEFT JOIN wholesale_tariffs wt ON wt.tariff_id = sd.tariff_id LEFT JOIN once_service_data osd ON osd.id = wt.once_service_id
WHERE sd.service_type = 3 AND sd.is_deleted = 0 GROUP BY 1"""


def test_list_ranks_every_quoted_account_once(spark, sf0001, tmp_path):
    quotes = {}
    for q in jobs.reactivation_quotes(spark, sf0001).collect():
        quotes.setdefault(q["account_id"], []).append((q["cost"], q["tariff_link_id"], q["next_tariff_id"]))
    balances = {r["account_id"]: r["balance"] for r in jobs.available_balances(spark, sf0001).collect()}
    for _ in range(2):  # the second list of the day replaces the first
        jobs.reminder_priority_report(spark, sf0001, out_dir=str(tmp_path))
    rows = sorted(PublishedTables(str(tmp_path)).read(spark, "reminders").collect(), key=lambda r: r["priority"])
    assert [r["priority"] for r in rows] == list(range(1, len(quotes) + 1))
    assert [r["account_id"] for r in rows] == [r["account_id"] for r in sorted(rows, key=lambda r: (-r["score"], r["account_id"]))]
    for r in rows:
        cost, link, target = min((q for q in quotes[r["account_id"]] if q[0] is not None), default=(None, None, None))
        balance = balances[r["account_id"]]
        lacking = None if cost is None or balance is None else max(cost - balance, Decimal(0))
        assert (r["cost"], r["tariff_link_id"], r["next_tariff_id"], r["balance"], r["shortfall"]) == (cost, link, target, balance, lacking)


def test_past_months_count_who_paid_enough(spark, sf001):
    policy, tables = Policy(), BillingTables.load(spark, sf001)
    prices = {t: p for t, p in duckdb_rows(sf001, LOWEST_PRICES) if p is not None and t not in policy.excluded_targets}
    history, ledger = {}, {}
    for r in tables["tariffs_history"].filter("link_date is not null").selectExpr("account_id", "unix_micros(link_date) at", "id", "tariff_id").collect():
        history.setdefault(r["account_id"], []).append((r["at"], r["id"], r["tariff_id"]))
    for r in tables["account_ledger"].selectExpr("account_id", "unix_micros(posted_at) at", "amount").collect():
        ledger.setdefault(r["account_id"], {}).setdefault(r["at"], []).append(r["amount"])
    accounts = tables["accounts"].collect()
    got = {r["cut_off"]: r for r in jobs.reminder_backtest(spark, sf001).collect()}
    assert sorted(got) == list(CUT_OFFS)
    for day in CUT_OFFS:
        start, end = (int(datetime(d.year, d.month, d.day, tzinfo=timezone.utc).timestamp()) * 10**6 for d in (day, next_month(day)))
        asked = returned = 0
        for a in accounts:
            past = sorted(h for h in history.get(a["id"], []) if h[0] < start)
            targets = [prices[t] for _, _, t in past if t in prices]
            if not past or past[-1][2] not in policy.internet_blocked or not targets or a["vat_rate"] is None:
                continue
            price = targets[-1] * (1 + a["vat_rate"]) * (1 + a["sale_tax_rate"])
            booked = sorted(ledger.get(a["id"], {}).items())
            funds = a["credit"] + sum(sum(v) for at, v in booked if at < start)
            if funds >= price:
                continue
            asked += 1
            reached = False
            for _, amounts in ((at, v) for at, v in booked if start <= at < end):
                funds += sum(amounts)
                reached |= funds >= price
            returned += reached
        assert (got[day]["accounts"], got[day]["returned"], got[day]["top_accounts"]) == (asked, returned, math.ceil(asked / 10))
    top, chosen, all_returned, everyone = (sum(r[c] for r in got.values()) for c in ("top_returned", "top_accounts", "returned", "accounts"))
    assert top / chosen > all_returned / everyone
