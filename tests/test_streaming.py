"""Payment streams: several micro-batches decide as one batch run does, and a restart adds nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tariffwake import jobs
from tariffwake.plans import cycle
from tariffwake.plans.published import PublishedTables
from tariffwake.sources.tables import BillingTables
from tariffwake.streaming import payments

FIELDS = ("kind", "user_id", "account_id", "discount_period_id", "tariff_link_id", "tariff_current")


def _split_payments(spark, folder: str, target: str, parts: int = 3) -> str:
    """The payment table rewritten as ``parts`` files, one per range of payment ids."""
    source = BillingTables.load(spark, folder)["temp_payments"]
    bounds = source.agg(F.min("id"), F.max("id")).first()
    low, high = bounds[0], bounds[1] + 1
    step = (high - low) // parts + 1
    path = os.path.join(target, "payments")
    for i in range(parts):
        chunk = source.filter(F.col("id").between(low + i * step, low + (i + 1) * step - 1))
        chunk.coalesce(1).write.mode("append").parquet(path)
    remaining = source.filter(F.col("id").isNull())
    if remaining.count():
        remaining.coalesce(1).write.mode("append").parquet(path)
    return path


def test_stream_decides_as_one_batch_and_restarts_cleanly(spark, sf0001, tmp_path):
    source = _split_payments(spark, sf0001, str(tmp_path))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "checkpoint")

    def load():
        return BillingTables.load(spark, sf0001)

    payments.stream_activations(spark, source, load, out, ckpt, jobs.AS_OF, max_files_per_trigger=1)
    records = PublishedTables(out).read(spark, "records")
    runs = records.select("run_id").distinct().count()
    streamed = {tuple(r) for r in records.select(*FIELDS).distinct().collect()}

    queue = spark.read.schema(load()["temp_payments"].schema).parquet(source)
    batch = cycle.activation_cycle(load().replace(temp_payments=queue), jobs.AS_OF).records
    assert streamed == {tuple(r) for r in batch.select(*FIELDS).distinct().collect()}
    assert runs >= 3 and streamed

    assert records.count() == len(streamed), "each activation is stored once"

    before = sorted(tuple(r) for r in PublishedTables(out).read(spark, "records").collect())
    payments.stream_activations(spark, source, load, out, ckpt, jobs.AS_OF, max_files_per_trigger=1)
    after = sorted(tuple(r) for r in PublishedTables(out).read(spark, "records").collect())
    assert after == before
