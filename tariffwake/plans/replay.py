"""Replay of daily activation cycles over a payment window.

Each day's cycle sees the queue the previous cycle left plus the payments of
that day.  What a cycle leaves behind can never produce a record later:
survivors are payments at 14 whose account owes no hosting (nothing moves
them while the links are fixed) and payments in states no lane reads.  So
every payment is decided by the first run after it arrives, and all runs are
decided at once by giving each payment its run instant as ``as_of``: one
plan, grouped by run, instead of a loop of dependent jobs.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tariffwake.operators.candidates import RECORD_COLUMNS
from tariffwake.plans.cycle import activation_cycle
from tariffwake.functions.dates import run_date
from tariffwake.policy import epoch_seconds
from tariffwake.sources.tables import BillingTables

DAY = 86400


def daily_runs(first: datetime, last: datetime) -> list[int]:
    """Run instants at each midnight from ``first`` to ``last`` inclusive."""
    runs, at = [], first
    while at <= last:
        runs.append(epoch_seconds(at))
        at += timedelta(days=1)
    return runs


def assign_runs(queue: DataFrame, first_run: int, last_run: int) -> DataFrame:
    """Each payment's run: the first midnight after it was paid; payments after the last run wait."""
    paid = F.unix_seconds(F.col("paid_at"))
    next_midnight = (F.floor(paid / DAY) + 1) * DAY
    run = F.greatest(next_midnight, F.lit(first_run)).cast("bigint")
    return queue.filter(F.col("paid_at") < F.timestamp_seconds(F.lit(last_run))).withColumn("as_of", run)


def replay_daily_runs(
    tables: BillingTables,
    first: datetime = datetime(2026, 11, 2, tzinfo=timezone.utc),
    last: datetime = datetime(2026, 12, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Every record of every daily cycle, with ``run_date`` the run's date."""
    runs = daily_runs(first, last)
    queue = assign_runs(tables["temp_payments"], runs[0], runs[-1])
    instants = tables.spark.createDataFrame([(r,) for r in runs], "as_of bigint")
    records = activation_cycle(tables, queue=queue, runs=instants).records
    return records.select(run_date(F.col("as_of"), tables.policy.timezone).alias("run_date"), *RECORD_COLUMNS)
