"""Run jobs that write every output of a run, the next queue last.

A rerun replaces its own outputs as a whole, even when it has nothing to write,
and only once all are complete; other runs are left alone (see ``published``).
The records are written first and read back, which cuts the lineage that every
later output would otherwise recompute.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwake.operators import audit, batches, changes, confirmations, queue
from tariffwake.operators.candidates import RECORD_COLUMNS
from tariffwake.plans import cycle
from tariffwake.plans.published import Attempt, PublishedTables
from tariffwake.policy import KINDS, epoch_seconds
from tariffwake.sources.tables import BillingTables

STEPS = ("records", "documents", "audit", "change_set", "next_queue", "publish")
LANE_KINDS = {"cycle": KINDS, "internet": ("fixed", "flexible"), "domain": ("domain",), "hosting": ("hosting",)}
# Tables whose rows are counted per run, and the names of the counts.
COUNTED = {"records": "records", "documents": "documents", "audit_log": "audit_events", "change_set": "change_rows", "next_queue": "queue_rows"}


def log_day(epoch: int, timezone: str) -> str:
    """The calendar day of a run instant, which names its partition of the audit log."""
    return datetime.fromtimestamp(epoch, ZoneInfo(timezone)).date().isoformat()


def lane_records(tables: BillingTables, lane: str, as_of: int) -> DataFrame:
    """Records of a lane run, or of the whole cycle."""
    if lane == "cycle":
        return cycle.activation_cycle(tables, as_of).records
    if lane == "internet":
        return cycle.internet_run(tables, as_of)[1]
    if lane == "domain":
        return cycle.domain_run(tables, as_of)[1]
    if lane == "hosting":
        return cycle.hosting_run(tables, as_of)[1]
    raise ValueError(f"unknown lane {lane!r}")


def next_queue(tables: BillingTables, lane: str, records: DataFrame) -> DataFrame:
    q, atl, policy = tables["temp_payments"], tables["account_tariff_link"], tables.policy
    funded = records.filter(F.col("kind") == "domain").select("account_id")
    if lane == "hosting":
        return queue.purge_processed(queue.claim_payments(q, "hosting"), "hosting")
    busy = queue.busy_accounts(q)
    if lane == "cycle":
        return queue.queue_after_cycle(q, atl, funded, policy, busy)
    if lane == "internet":
        return queue.purge_processed(queue.claim_payments(queue.route_payments(q, atl, policy, busy), "internet"), "internet")
    marked = queue.mark_domain_funded(queue.claim_payments(q, "domain"), funded, busy)
    return queue.handoff_to_hosting(queue.purge_processed(marked, "domain"), atl, policy, busy)


def write_documents(attempt: Attempt, records: DataFrame, kinds: tuple[str, ...], batch_span: int) -> DataFrame:
    """Write the batch documents of ``records`` as a table, and as one text file per kind and batch for the billing client."""
    docs = batches.export_documents(attempt.spark, batches.batch_arrays(records, batch_span), kinds)
    stored = attempt.write("documents", docs.select("kind", "batch_id", "n_records", "xml"))
    texts = stored.select("kind", F.coalesce(F.col("batch_id").cast("string"), F.lit("empty")).alias("batch"), "xml")
    texts.write.partitionBy("kind", "batch").text(attempt.path("documents_xml"))
    return stored


def write_audit_log(attempt: Attempt, records: DataFrame, epoch: int, timezone: str) -> DataFrame:
    """Write the run's events into the log's partition of its day."""
    day = log_day(epoch, timezone)
    events = audit.audit_events(records, tz=timezone).select(*audit.AUDIT_COLUMNS).drop("log_date")
    return attempt.write(f"audit_log/log_date={day}", events).withColumn("log_date", F.lit(day).cast("date")).select(*audit.AUDIT_COLUMNS)


def write_change_set(attempt: Attempt, cs: changes.ChangeSet, rows: DataFrame | None = None) -> DataFrame:
    """Write change requests, and apart from them the requests that hold credentials."""
    attempt.write("service_requests", cs.service_requests())
    return attempt.write("change_set", cs.rows() if rows is None else rows)


def write_run(
    spark: SparkSession,
    tables: BillingTables,
    out_dir: str,
    as_of,
    lane: str = "cycle",
    run_id: str | None = None,
    stop_after: str | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> str:
    """Decide one run and write its records, documents, audit events, change set and next queue.

    The queue comes last; only then does the run count as completed, and its outputs
    take the place of an earlier attempt's.  Settings that relinked services carry
    over hold credentials; they go to ``service_requests`` alone, a table to be kept
    from general readers.  ``keep`` picks the records to write, while the queue follows
    from all of them.  Returns the run id.  ``stop_after`` ends the job after the named
    step, as an interrupted run would; running again completes it.
    """
    epoch = epoch_seconds(as_of)
    attempt = Attempt(spark, out_dir, run_id or f"{lane}-{epoch}")

    records = lane_records(tables, lane, epoch)
    saved = attempt.write("records", (keep(records) if keep else records).select(*RECORD_COLUMNS, "as_of"))
    if stop_after == "records":
        return attempt.run_id

    write_documents(attempt, saved, LANE_KINDS[lane], tables.policy.batch_span)
    if stop_after == "documents":
        return attempt.run_id

    if lane != "domain":
        write_audit_log(attempt, saved, epoch, tables.policy.timezone)
    if stop_after == "audit":
        return attempt.run_id

    if lane in ("cycle", "internet"):
        small = tables.is_small("services_data")
        write_change_set(attempt, changes.ChangeSet(saved, tables["service_links"], tables["services_data"], tables.policy, broadcast_services=small))
    if stop_after == "change_set":
        return attempt.run_id

    attempt.write("next_queue", next_queue(tables, lane, records if keep else saved))
    if stop_after == "next_queue":
        return attempt.run_id

    attempt.publish(lane, epoch)
    return attempt.run_id


def internet_requests(tables: BillingTables, as_of: int) -> DataFrame:
    """The tariff changes that the internet run at ``as_of`` asks the billing client for."""
    return confirmations.requested_changes(changes.first_per_link(cycle.internet_run(tables, as_of)[1]))


def write_retries(spark: SparkSession, tables: BillingTables, out_dir: str, as_of) -> DataFrame:
    """Ask again for the changes of a run that the billing client did not apply.

    Writes the open requests, new documents for them, and a next queue that
    keeps the payments of their accounts.  Returns the requests.
    """
    epoch = epoch_seconds(as_of)
    attempt, busy = Attempt(spark, out_dir, f"retry-{epoch}"), queue.busy_accounts(tables["temp_payments"])
    claimed = queue.claim_payments(queue.route_payments(tables["temp_payments"], tables["account_tariff_link"], tables.policy, busy), "internet")
    payments = claimed.filter(F.col("is_locked") == queue.INTERNET_CLAIMED).groupBy("account_id").agg(F.countDistinct("id").alias("payments"))
    unapplied = confirmations.unapplied_requests(internet_requests(tables, epoch), tables["client_results"], epoch)
    saved = attempt.write("retries", unapplied.join(payments, "account_id", "left").fillna(0, ["payments"]))
    write_documents(attempt, saved.withColumnRenamed("tariff_id", "tariff_current"), LANE_KINDS["internet"], tables.policy.batch_span)
    attempt.write("next_queue", queue.purge_except(claimed, "internet", saved, busy))
    attempt.publish("retry", epoch)
    return saved.select("kind", "user_id", "account_id", "discount_period_id", "tariff_link_id", "tariff_id", "attempts", "reason", "payments")


def outputs_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per finished run of the whole cycle, how many rows of each output are stored."""
    outputs = PublishedTables(out_dir)
    runs = outputs.runs(spark).filter("lane = 'cycle'").select("run_id", F.timestamp_seconds("as_of").alias("as_of"))
    for name, count in COUNTED.items():
        runs = runs.join(outputs.read(spark, name).groupBy("run_id").agg(F.count("*").alias(count)), "run_id", "left")
    return runs.fillna(0, list(COUNTED.values())).select("run_id", "as_of", *COUNTED.values())
