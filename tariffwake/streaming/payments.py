"""Payments read as a stream, decided per micro-batch.

Each job reads new payment files with the file stream source and runs a
batch plan per micro-batch through ``foreachBatch``: the lanes need
aggregations over the micro-batch (lowest payment per account, distinct
candidates) and joins against tables that are read fresh each time, which a
single streaming query cannot express.  Exactly-once output comes from the
checkpoint (a restart skips finished micro-batches) plus one output folder
per micro-batch, which a retried micro-batch replaces as a whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwake.operators import audit, queue
from tariffwake.plans import cycle
from tariffwake.plans.published import PublishedTables
from tariffwake.plans.runs import log_day, write_run
from tariffwake.policy import epoch_seconds
from tariffwake.sources.tables import BILLING_SCHEMAS, BillingTables, conform
from tariffwake.sources.workspace import stream_source_path

# What makes two records the same activation, whichever payment or price led to them.
RECORD_IDENTITY = ("kind", "user_id", "account_id", "discount_period_id", "tariff_link_id", "tariff_current")

TableLoader = Callable[[], BillingTables]


def payment_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(BILLING_SCHEMAS["temp_payments"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(source))


def _drain(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop; the checkpoint remembers what is done."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_key(batch_id: int) -> str:
    return f"{batch_id:09d}"


def replace_folder(df: DataFrame, path: str) -> None:
    """Write ``df`` as the only content of the folder of a micro-batch, which a retry writes again."""
    df.write.mode("overwrite").parquet(path)


def unseen_records(records: DataFrame, out_dir: str, as_of: int, run_id: str) -> DataFrame:
    """One record per activation that no earlier micro-batch at ``as_of`` has stored.

    Of several prices or payments behind an activation, the first payment and lowest
    cost stay.  A retried micro-batch isn't compared with its own first attempt.
    """
    spark, identity = records.sparkSession, list(RECORD_IDENTITY)
    rest = [c for c in records.columns if c not in identity]
    first = records.groupBy(*identity).agg(F.min(F.struct("first_payment_id", "cost", *[c for c in rest if c not in ("first_payment_id", "cost")])).alias("first"))
    one_each = first.select(*identity, *[F.col(f"first.{c}").alias(c) for c in rest]).select(*records.columns)
    outputs = PublishedTables(out_dir)
    try:
        stored = outputs.read(spark, "records")
    except AnalysisException as missing:
        # The first micro-batch finds no table yet.
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return one_each
    earlier = stored.filter((F.col("as_of") == as_of) & (F.col("run_id") != run_id)).select(*identity)
    same = reduce(and_, [one_each[c].eqNullSafe(earlier[c]) for c in identity])
    return one_each.join(earlier, same, "left_anti")


def stream_activations(
    spark: SparkSession,
    source: str,
    load_tables: TableLoader,
    out_dir: str,
    checkpoint: str,
    as_of,
    max_files_per_trigger: int | None = None,
) -> None:
    """Run the activation cycle on each micro-batch of new payments.

    Every micro-batch writes records, documents, audit events, change set and
    its next queue under run id ``<as_of>-<batch>``.  A link that is still blocked
    is decided again on a later payment, but stored only the first time.
    """
    epoch = epoch_seconds(as_of)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = load_tables().replace(temp_payments=conform(batch, BILLING_SCHEMAS["temp_payments"], "temp_payments"))
        run_id = f"{epoch}-{_batch_key(batch_id)}"
        write_run(spark, tables, out_dir, epoch, run_id=run_id, keep=lambda records: unseen_records(records, out_dir, epoch, run_id))

    _drain(payment_stream(spark, source, max_files_per_trigger), handle, checkpoint)


def stream_payment_routing(
    spark: SparkSession,
    source: str,
    load_tables: TableLoader,
    out_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Route and claim each micro-batch against the current tariff links."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = load_tables()
        routed = queue.claim_payments(queue.route_payments(batch, tables["account_tariff_link"], tables.policy), "internet")
        replace_folder(routed, os.path.join(out_dir, "routed", f"batch={_batch_key(batch_id)}"))

    _drain(payment_stream(spark, source, max_files_per_trigger), handle, checkpoint)


def stream_audit_events(
    spark: SparkSession,
    source: str,
    load_tables: TableLoader,
    out_dir: str,
    checkpoint: str,
    as_of,
    max_files_per_trigger: int | None = None,
) -> None:
    """Append the audit events of each micro-batch to a log partitioned by day."""
    epoch = epoch_seconds(as_of)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables = load_tables().replace(temp_payments=conform(batch, BILLING_SCHEMAS["temp_payments"], "temp_payments"))
        events = audit.audit_events(cycle.activation_cycle(tables, epoch).records, tz=tables.policy.timezone)
        day = log_day(epoch, tables.policy.timezone)
        replace_folder(events.drop("log_date"), os.path.join(out_dir, "audit_log", f"log_date={day}", f"batch={_batch_key(batch_id)}"))

    _drain(payment_stream(spark, source, max_files_per_trigger), handle, checkpoint)
