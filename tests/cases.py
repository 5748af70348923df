"""Small billing snapshots built row by row for hand-worked cases.

Run instant T is 2024-01-15 00:00:00 UTC.  Default snapshot: account 1 with
balance 100, no credit or tax, one live user 10, one new payment 1, and one
live link 100 from blocked tariff 497 to working tariff 2001 on period 1.
All ids, names and addresses are made up for the tests.
"""

from __future__ import annotations

import copy
from datetime import datetime, timezone
from decimal import Decimal

from tariffwake.sources.tables import BILLING_SCHEMAS, BillingTables

T = 1705276800
PAID = datetime(2024, 1, 14, 12, 0, 0)
BLOCKED = "Недостаточно средств [0][1]"


def D(x) -> Decimal:
    return Decimal(str(x))


def defaults() -> dict[str, list[tuple]]:
    return {
        "discount_periods": [
            (1, 1, T + 432001, 0, 0),
            (2, 2, T + 432000, 0, 0),
            (3, 15, T - 1, 1, 0),
            (4, 15, T + 1, 0, 5),
            (5, 15, T + 2678400, 0, 0),
        ],
        "services_data": [
            (1, 2001, 3, 0, 1, "traffic 2001"),
            (2, 2002, 3, 0, 1, "traffic 2002"),
            (3, 2003, 3, 0, 1, "traffic 2003"),
            (4, 2004, 3, 0, 1, "traffic 2004 a"),
            (5, 2004, 3, 0, 1, "traffic 2004 b"),
            (6, 1161, 3, 0, 1, "traffic 1161"),
            (7, 188, 2, 0, 1, "domain 188"),
            (8, 189, 2, 0, 1, "domain 189"),
            (9, 2040, 2, 0, 1, "hosting 2040"),
        ],
        "periodic_services_data": [
            (1, D(100), 0), (2, D(100), 0), (3, D(100), 0), (4, D(60), 0), (5, D(70), 0),
            (6, D(100), 0), (7, D(50), 0), (8, D(80), 0), (9, D(30), 0),
        ],
        "wholesale_tariffs": [(2003, 900)],
        "once_service_data": [(900, D(500))],
        "tariffs_flexible": [(2002,)],
        "accounts": [(1, D(100), D(0), D("0"), D("0"))],
        "users_accounts": [(10, 1, 0)],
        "account_tariff_link": [(100, 1, 497, 2001, 1, 0)],
        "temp_payments": [(1, 1, 0, D(10), PAID, None)],
        "tariffs_history": [],
        "service_links": [],
    }


def snapshot(spark, rows: dict[str, list[tuple]] | None = None) -> BillingTables:
    rows = rows if rows is not None else defaults()
    frames = {name: spark.createDataFrame(rows.get(name, []), BILLING_SCHEMAS[name]) for name in BILLING_SCHEMAS}
    return BillingTables(spark, frames=frames)


def with_rows(**changes) -> dict[str, list[tuple]]:
    rows = copy.deepcopy(defaults())
    rows.update(changes)
    return rows


def ip_group(ip, cid, fw, router, login, password):
    return (ip, cid, fw, router, login, password)
