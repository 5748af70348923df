"""Dates, days of month and log stamps follow the policy's zone, not the session's."""

from __future__ import annotations

import pytest

from tariffwake import jobs
from tests.compare import rows_of

JOBS = ("audit_activation_events", "approx_daily_paying_accounts", "flexible_period", "activation_cycle")


@pytest.mark.parametrize("name", JOBS)
def test_session_time_zone_changes_nothing(spark, sf0001, name):
    want = rows_of(getattr(jobs, name)(spark, sf0001))
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        got = rows_of(getattr(jobs, name)(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == want
