"""Named jobs: each reads the billing tables from a folder and returns one result.

Every function takes ``(spark, folder)`` where ``folder`` holds the tables as
``<name>.parquet``; run-instant parameters default to 2026-12-01 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwake.operators import audit, batches, changes, confirmations, history, links, periods, pricing, quality, queue, support
from tariffwake.operators.candidates import INTERNET_CANDIDATE_COLUMNS, RECORD_COLUMNS
from tariffwake.plans import cycle
from tariffwake.policy import DEFAULT_AS_OF, KINDS, epoch_seconds
from tariffwake.sources.tables import BillingTables
from tariffwake.sources.workspace import settle

AS_OF = epoch_seconds(DEFAULT_AS_OF)


def _tables(spark: SparkSession, folder: str) -> BillingTables:
    return BillingTables.load(spark, folder)


def _queue(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder)["temp_payments"]


def _written(df: DataFrame, label: str) -> DataFrame:
    """Write a job's result as a table in a new shared folder, and read it back."""
    from tariffwake.sources.workspace import fresh_dir

    target = fresh_dir(df.sparkSession, label)
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)


def _attempt(spark: SparkSession, out_dir: str | None, label: str, lane: str, as_of):
    """An attempt at writing outputs of the run at ``as_of``, in a new shared folder unless one is named."""
    from tariffwake.plans.published import Attempt
    from tariffwake.sources.workspace import fresh_dir

    return Attempt(spark, out_dir or fresh_dir(spark, label), f"{lane}-{epoch_seconds(as_of)}")


# Queue transitions ---------------------------------------------------------


def route_payments_to_lanes(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return queue.route_payments(t["temp_payments"], t["account_tariff_link"], t.policy)


def claim_lane_payments(spark: SparkSession, folder: str, lane: str = "internet") -> DataFrame:
    return queue.claim_payments(_queue(spark, folder), lane)


def purge_processed_payments(spark: SparkSession, folder: str, lane: str = "internet") -> DataFrame:
    return queue.purge_processed(_queue(spark, folder), lane)


def mark_domain_funded(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    candidates, _ = cycle.domain_run(t, AS_OF)
    return queue.mark_domain_funded(t["temp_payments"], candidates.filter(F.col("affordable")))


def handoff_to_hosting(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return queue.handoff_to_hosting(t["temp_payments"], t["account_tariff_link"], t.policy)


def queue_after_cycle(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = _tables(spark, folder)
    result = cycle.activation_cycle(t, as_of)
    return queue.queue_after_cycle(t["temp_payments"], t["account_tariff_link"], result.funded, t.policy)


# Prices, periods, links, history ------------------------------------------


def tariff_price_list(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.tariff_price_list(_tables(spark, folder))


def wholesale_prices(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.wholesale_prices(_tables(spark, folder))


def tariff_markers(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.tariff_markers(_tables(spark, folder))


def reactivation_quotes(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.reactivation_quotes(_tables(spark, folder))


def available_balances(spark: SparkSession, folder: str) -> DataFrame:
    from tariffwake.functions.money import available_balance

    accounts = _tables(spark, folder)["accounts"]
    return accounts.select(F.col("id").alias("account_id"), available_balance(F.col("balance"), F.col("credit")).alias("balance"))


def period_time_left(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return periods.period_time_left(_tables(spark, folder), epoch_seconds(as_of))


def flexible_period(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return periods.flexible_period(_tables(spark, folder), epoch_seconds(as_of))


def account_period(spark: SparkSession, folder: str) -> DataFrame:
    return periods.account_period(_tables(spark, folder))


def link_periods(spark: SparkSession, folder: str) -> DataFrame:
    return periods.link_periods(_tables(spark, folder))


def allowed_internet_targets(spark: SparkSession, folder: str) -> DataFrame:
    return links.allowed_internet_targets(_tables(spark, folder))


def blocked_links_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    return links.blocked_links_by_lane(_tables(spark, folder))


def payment_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return links.payment_subscriptions(_tables(spark, folder))


def latest_domain_tariff(spark: SparkSession, folder: str) -> DataFrame:
    return history.latest_domain_tariff(_tables(spark, folder)).select(*history.HISTORY_COLUMNS)


def latest_hosting_tariff(spark: SparkSession, folder: str) -> DataFrame:
    return history.latest_hosting_tariff(_tables(spark, folder)).select(*history.HISTORY_COLUMNS)


def last_domain_tariff_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return history.last_domain_tariff_by_date(_tables(spark, folder)).select(*history.HISTORY_COLUMNS)


def history_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return history.history_order_conflicts(_tables(spark, folder))


# Lanes and the cycle -------------------------------------------------------


def internet_candidates(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    classified, _ = cycle.internet_run(_tables(spark, folder), as_of)
    return classified.select(*INTERNET_CANDIDATE_COLUMNS)


def classify_internet_candidates(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    classified, _ = cycle.internet_run(_tables(spark, folder), as_of)
    return classified.select(*INTERNET_CANDIDATE_COLUMNS, "outcome")


def _written_run(spark: SparkSession, folder: str, lane: str, as_of, out_dir: str | None) -> DataFrame:
    """Write every output of a lane's run, to a new shared folder unless one is named, and return its records."""
    from tariffwake.plans.published import PublishedTables
    from tariffwake.plans.runs import write_run
    from tariffwake.sources.workspace import fresh_dir

    out_dir = out_dir or fresh_dir(spark, f"{lane}-run")
    run_id = write_run(spark, _tables(spark, folder), out_dir, as_of, lane)
    return PublishedTables(out_dir).read(spark, "records", run_id).select(*RECORD_COLUMNS)


def internet_activation_run(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    return _written_run(spark, folder, "internet", as_of, out_dir)


def domain_candidates(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    from tariffwake.operators.candidates import LANE_CANDIDATE_COLUMNS

    candidates, _ = cycle.domain_run(_tables(spark, folder), as_of)
    return candidates.select(*LANE_CANDIDATE_COLUMNS)


def hosting_candidates(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    from tariffwake.operators.candidates import LANE_CANDIDATE_COLUMNS

    candidates, _ = cycle.hosting_run(_tables(spark, folder), as_of)
    return candidates.select(*LANE_CANDIDATE_COLUMNS)


def domain_activation_run(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    return _written_run(spark, folder, "domain", as_of, out_dir)


def hosting_activation_run(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    return _written_run(spark, folder, "hosting", as_of, out_dir)


def activation_cycle(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    return _written_run(spark, folder, "cycle", as_of, out_dir)


def overlooked_internet_links(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return cycle.overlooked_internet_links(_tables(spark, folder), as_of)


def overcommitted_accounts(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return quality.overcommitted_accounts(cycle.activation_cycle(_tables(spark, folder), as_of).records)


def funded_activation_plan(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """What each account's money covers of a cycle, link by link, written with batch documents for the covered links only."""
    from tariffwake.plans import funding
    from tariffwake.plans.runs import write_documents

    t, records = _cycle_records(spark, folder, as_of)
    attempt = _attempt(spark, out_dir, "funded-plan", "cycle", as_of)
    plan = attempt.write("plan", funding.funded_activation_plan(records))
    write_documents(attempt, plan.filter("funded"), KINDS, t.policy.batch_span)
    attempt.publish("cycle", epoch_seconds(as_of))
    return plan.select(*funding.PLAN_COLUMNS)


# Batches, documents and audit ----------------------------------------------


def _cycle_records(spark: SparkSession, folder: str, as_of=AS_OF) -> tuple[BillingTables, DataFrame]:
    t = _tables(spark, folder)
    return t, cycle.activation_cycle(t, as_of).records


def activation_batch_arrays(spark: SparkSession, folder: str, as_of=AS_OF, batch_span: int | None = None) -> DataFrame:
    t, records = _cycle_records(spark, folder, as_of)
    return batches.batch_arrays(records, batch_span or t.policy.batch_span)


def export_activation_batches(spark: SparkSession, folder: str, as_of=AS_OF, batch_span: int | None = None, out_dir: str | None = None) -> DataFrame:
    """The documents of a cycle, written as a table and as text files; the same run's documents are replaced."""
    from tariffwake.plans.runs import write_documents

    t, records = _cycle_records(spark, folder, as_of)
    attempt = _attempt(spark, out_dir, "documents", "cycle", as_of)
    # Saved once: the documents and the list of kinds present both read the records.
    stored = write_documents(attempt, settle(records), KINDS, batch_span or t.policy.batch_span)
    attempt.publish("cycle", epoch_seconds(as_of))
    return stored


def import_activation_batches(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return batches.import_documents(export_activation_batches(spark, folder, as_of).select("kind", "batch_id", "xml"))


def audit_activation_events(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """The events of a cycle, added to the log under ``out_dir``; the same run's events are replaced."""
    from tariffwake.plans.runs import write_audit_log

    t, records = _cycle_records(spark, folder, as_of)
    attempt, epoch = _attempt(spark, out_dir, "audit", "cycle", as_of), epoch_seconds(as_of)
    stored = write_audit_log(attempt, records, epoch, t.policy.timezone)
    attempt.publish("cycle", epoch)
    return stored


def display_amounts(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    _, records = cycle.internet_run(_tables(spark, folder), as_of)
    return audit.display_amounts(records)


# Change sets ----------------------------------------------------------------


def _change_set(spark: SparkSession, folder: str, as_of=AS_OF) -> tuple[BillingTables, changes.ChangeSet]:
    """Change requests of the internet run; its records are computed once and saved, since every part reads them."""
    t = _tables(spark, folder)
    _, records = cycle.internet_run(t, as_of)
    records = settle(records)
    return t, changes.ChangeSet(records, t["service_links"], t["services_data"], t.policy, broadcast_services=t.is_small("services_data"))


def fixed_link_changes(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return _change_set(spark, folder, as_of)[1].updates


def router_resets(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return _change_set(spark, folder, as_of)[1].resets


def flexible_unlinks(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return _change_set(spark, folder, as_of)[1].unlinks


def flexible_relinks(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return _change_set(spark, folder, as_of)[1].relinks.drop("rank_key")


def default_service_links(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return _change_set(spark, folder, as_of)[1].new_services.drop("rank_key")


def first_blocked_service_link(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return changes.first_blocked_service_link(t["service_links"], t.policy)


def carry_ip_groups(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return _change_set(spark, folder, as_of)[1].groups.drop("account_id")


def carry_quotas(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return _change_set(spark, folder, as_of)[1].quotas.drop("account_id")


def activation_change_set(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """The change requests of the internet run, written under ``out_dir``; the same run's requests are replaced."""
    attempt = _attempt(spark, out_dir, "change-set", "internet", as_of)
    stored = attempt.write("change_set", _change_set(spark, folder, as_of)[1].rows())
    attempt.publish("internet", epoch_seconds(as_of))
    return stored


def provision_relinked_services(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Requests to attach the services of relinked subscribers, with credentials; the same run's requests are replaced.

    Give them an ``out_dir`` of their own, which general readers can't open.  Replaced
    requests stay in it until somebody deletes them.
    """
    attempt = _attempt(spark, out_dir, "service-requests", "internet", as_of)
    stored = attempt.write("service_requests", _change_set(spark, folder, as_of)[1].service_requests())
    attempt.publish("internet", epoch_seconds(as_of))
    return stored


def account_service_links(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = _tables(spark, folder)
    _, records = cycle.internet_run(t, as_of)
    return t["service_links"].join(records.select("account_id").distinct(), "account_id", "left_semi").select(*t["service_links"].columns)


def merge_router_resets(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t, cs = _change_set(spark, folder, as_of)
    return _written(changes.merge_router_resets(t["service_links"], cs.resets), "service-links")


def merge_link_changes(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t, cs = _change_set(spark, folder, as_of)
    return _written(changes.merge_link_changes(t["account_tariff_link"], cs.updates, cs.unlinks, cs.relinks), "merged-links")


def retry_unapplied_activations(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Requested changes that the billing client did not apply; asks for them again and keeps their payments queued."""
    from tariffwake.plans.runs import write_retries
    from tariffwake.sources.workspace import fresh_dir

    return write_retries(spark, _tables(spark, folder), out_dir or fresh_dir(spark, "retries"), as_of)


def merge_confirmed_changes(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    from tariffwake.plans.runs import internet_requests

    t, epoch = _tables(spark, folder), epoch_seconds(as_of)
    merged = confirmations.merge_confirmed_changes(t["account_tariff_link"], internet_requests(t, epoch), t["client_results"], epoch)
    return _written(merged, "account-tariff-link")


def _applied(spark: SparkSession, folder: str, kind: str, as_of=AS_OF) -> tuple[BillingTables, changes.ChangeSet]:
    """Change requests of the exported documents of one kind, read back and validated."""
    t = _tables(spark, folder)
    arrays = settle(batches.batch_arrays(cycle.internet_run(t, as_of)[1].filter(F.col("kind") == kind), t.policy.batch_span))
    docs = batches.export_documents(spark, arrays, (kind,)).select("kind", "batch_id", "xml")
    records = settle(batches.import_documents(docs, validate=True).filter(F.col("tariff_link_id").isNotNull()))
    order = F.struct(F.col("batch_id"), F.col("pos"))
    return t, changes.ChangeSet(records, t["service_links"], t["services_data"], t.policy, order=order, broadcast_services=t.is_small("services_data"))


def fixed_tariff_apply(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return _applied(spark, folder, "fixed", as_of)[1].fixed_rows()


def flexible_tariff_apply(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """Changes asked for by flexible documents; the credentials they carry go to the table ``service_requests`` alone."""
    from tariffwake.plans.runs import write_change_set

    attempt = _attempt(spark, out_dir, "flexible-changes", "flexible", as_of)
    requested = _applied(spark, folder, "flexible", as_of)[1]
    stored = write_change_set(attempt, requested, requested.flexible_rows())
    attempt.publish("flexible", epoch_seconds(as_of))
    return stored


# Monitoring and data quality -----------------------------------------------


def reference_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reference_integrity_report(_tables(spark, folder))


def load_billing_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Validate every billing table, write typed copies to ``out_dir``, a folder the other jobs can read, and profile them."""
    from tariffwake.sources.loading import write_typed_copies
    from tariffwake.sources.workspace import fresh_dir

    target = out_dir or fresh_dir(spark, "typed-tables")
    write_typed_copies(spark, folder, target)
    return quality.table_profiles(BillingTables.load(spark, target))


def quarantine_bad_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _written(quality.quarantine_bad_payments(_tables(spark, folder)), "quarantined-payments")


def payment_queue_backlog(spark: SparkSession, folder: str) -> DataFrame:
    return quality.payment_queue_backlog(_queue(spark, folder))


def stranded_payments(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return quality.stranded_payments(queue_after_cycle(spark, folder, as_of))


def approx_daily_paying_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return quality.approx_daily_paying_accounts(t["temp_payments"], tz=t.policy.timezone)


def approx_shortfall_quantiles(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    classified, _ = cycle.internet_run(_tables(spark, folder), as_of)
    return quality.approx_shortfall_quantiles(classified)


def activation_outcome_counts(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    from tariffwake.operators.candidates import lane_outcome

    result = cycle.activation_cycle(_tables(spark, folder), as_of)
    lane = lane_outcome(F.col("balance"), F.col("cost"))
    return (
        quality.outcome_counts(result.internet, "internet", F.col("outcome"))
        .unionByName(quality.outcome_counts(result.domain, "domain", lane))
        .unionByName(quality.outcome_counts(result.hosting, "hosting", lane))
    )


def multi_record_links(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    _, records = cycle.internet_run(_tables(spark, folder), as_of)
    return quality.multi_record_links(records)


# Streams, restarts and replays ----------------------------------------------


def _stream_dirs(spark: SparkSession, label: str) -> tuple[str, str]:
    import os

    from tariffwake.sources.workspace import fresh_dir

    out = fresh_dir(spark, label)
    return out, os.path.join(out, "_checkpoint")


def stream_activations(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Records of all micro-batches of the payment stream, each stored once."""
    from tariffwake.plans.published import PublishedTables
    from tariffwake.sources.tables import table_path
    from tariffwake.streaming import payments

    out, ckpt = _stream_dirs(spark, "stream-activations")
    payments.stream_activations(spark, table_path(folder, "temp_payments"), lambda: _tables(spark, folder), out, ckpt, as_of)
    return PublishedTables(out).read(spark, "records").select(*payments.RECORD_IDENTITY)


def stream_payment_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Every streamed payment with its state after routing and the internet claim."""
    import os

    from tariffwake.sources.tables import table_path
    from tariffwake.streaming import payments

    out, ckpt = _stream_dirs(spark, "stream-routing")
    payments.stream_payment_routing(spark, table_path(folder, "temp_payments"), lambda: _tables(spark, folder), out, ckpt)
    return spark.read.parquet(os.path.join(out, "routed")).select(*queue.QUEUE_COLUMNS)


def stream_audit_events(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Distinct audit events appended over all micro-batches."""
    import os

    from tariffwake.sources.tables import table_path
    from tariffwake.streaming import payments

    out, ckpt = _stream_dirs(spark, "stream-audit")
    payments.stream_audit_events(spark, table_path(folder, "temp_payments"), lambda: _tables(spark, folder), out, ckpt, as_of)
    events = spark.read.parquet(os.path.join(out, "audit_log"))
    return events.select("log_date", "kind", "account_id", "tariff_link_id", "user_id", "tariff_id", "discount_period_id", "message").distinct()


def restart_interrupted_run(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Records of a cycle that stopped after writing its records and was run again."""
    from tariffwake.plans.published import PublishedTables
    from tariffwake.plans.runs import write_run
    from tariffwake.sources.workspace import fresh_dir

    out = fresh_dir(spark, "restart")
    t = _tables(spark, folder)
    write_run(spark, t, out, as_of, stop_after="records")
    run_id = write_run(spark, t, out, as_of)
    return PublishedTables(out).read(spark, "records", run_id).select(*RECORD_COLUMNS)


def replay_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    from tariffwake.plans import replay

    return replay.replay_daily_runs(_tables(spark, folder))


# Lists for the support team ----------------------------------------------------


def late_payment_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return support.late_payment_accounts(_tables(spark, folder))


def blocked_return_rates(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return support.blocked_return_rates(_tables(spark, folder), epoch_seconds(as_of))


def covering_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return support.covering_accounts(_tables(spark, folder))


def upcoming_blocks(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    return support.upcoming_blocks(_tables(spark, folder), epoch_seconds(as_of))


# Reminder priorities ----------------------------------------------------------


def reactivation_propensity(spark: SparkSession, folder: str, as_of=AS_OF, horizon_days: int = 7) -> DataFrame:
    """Every blocked account scored by how likely it pays its way back within the horizon."""
    from tariffwake.plans import propensity

    return propensity.reactivation_propensity(_tables(spark, folder), as_of, horizon_days)


def reminder_priority_report(spark: SparkSession, folder: str, as_of=AS_OF, out_dir: str | None = None) -> DataFrame:
    """The day's list of blocked accounts to remind; a rerun replaces the list of its day."""
    from tariffwake.plans.published import Attempt
    from tariffwake.plans.reminders import reminder_priorities
    from tariffwake.plans.runs import log_day
    from tariffwake.sources.workspace import fresh_dir

    t, epoch = _tables(spark, folder), epoch_seconds(as_of)
    attempt = Attempt(spark, out_dir or fresh_dir(spark, "reminders"), f"day-{log_day(epoch, t.policy.timezone)}")
    stored = attempt.write("reminders", reminder_priorities(t, epoch))
    attempt.publish(as_of=epoch)
    return stored


def reminder_backtest(spark: SparkSession, folder: str) -> DataFrame:
    from tariffwake.plans import reminders

    return reminders.reminder_backtest(_tables(spark, folder))
