"""Written runs: first runs without records, reruns with other input, and stops after every step."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tariffwake.operators import batches
from tariffwake.operators.queue import busy_accounts, join_accounts
from tariffwake.plans.published import PublishedTables
from tariffwake.plans.runs import COUNTED, STEPS, outputs_summary, write_run
from tariffwake.sources.tables import BillingTables, SchemaMismatch
from tests.cases import BLOCKED, PAID, D, T, ip_group, snapshot, with_rows

POOR = {"accounts": [(1, D(0), D(0), D(0), D(0))]}


def stored(spark, out):
    outputs = PublishedTables(out)
    return {name: sorted(str(r) for r in outputs.read(spark, name).collect()) for name in COUNTED}


def test_a_run_without_records_writes_and_reads_empty_outputs(spark, tmp_path):
    write_run(spark, snapshot(spark, with_rows(**POOR)), str(tmp_path), T)
    (row,) = outputs_summary(spark, str(tmp_path)).collect()
    assert (row.records, row.documents, row.audit_events, row.change_rows, row.queue_rows) == (0, 4, 0, 0, 0)


def test_a_rerun_with_fewer_records_leaves_nothing_behind(spark, tmp_path):
    again, alone = str(tmp_path / "again"), str(tmp_path / "alone")
    write_run(spark, snapshot(spark), again, T)
    write_run(spark, snapshot(spark), again, T - 86400)
    other = [r for r in stored(spark, again)["records"] if str(T - 86400) in r]
    write_run(spark, snapshot(spark, with_rows(**POOR)), again, T)
    write_run(spark, snapshot(spark, with_rows(**POOR)), alone, T)
    assert stored(spark, again)["records"] == other and len(other) == 1
    mine = {name: [r for r in rows if f"run_id='cycle-{T}'" in r] for name, rows in stored(spark, again).items()}
    assert mine == stored(spark, alone)
    texts = {os.path.basename(d) for d, _, files in os.walk(PublishedTables(again).path(spark, "documents_xml", f"cycle-{T}")) if any(f.endswith(".txt") for f in files)}
    assert texts == {"batch=empty"}


def test_a_stop_after_any_step_is_made_good_by_running_again(spark, tmp_path):
    whole = str(tmp_path / "whole")
    write_run(spark, snapshot(spark), whole, T)
    for step in STEPS[:-1]:
        out = str(tmp_path / step)
        write_run(spark, snapshot(spark), out, T, stop_after=step)
        write_run(spark, snapshot(spark), out, T)
        assert stored(spark, out) == stored(spark, whole), step


def test_a_failed_rerun_leaves_the_last_complete_outputs(spark, tmp_path):
    out = str(tmp_path)
    write_run(spark, snapshot(spark), out, T)
    before, summary = stored(spark, out), outputs_summary(spark, out).collect()
    for step in STEPS[:-1]:
        write_run(spark, snapshot(spark, with_rows(**POOR)), out, T, stop_after=step)
        assert stored(spark, out) == before and outputs_summary(spark, out).collect() == summary, step
    write_run(spark, snapshot(spark, with_rows(**POOR)), out, T)
    assert stored(spark, out)["records"] == []


def test_credentials_go_to_the_service_requests_alone(spark, tmp_path):
    # Made-up address and credentials.
    links = [(11, 1, BLOCKED, 3, [ip_group("10.0.0.1", None, 0, 7, "login-a", "secret-a")], [5, 5])]
    rows = with_rows(account_tariff_link=[(100, 1, 498, 2002, 2, 0)], service_links=links)
    write_run(spark, snapshot(spark, rows), str(tmp_path), T)
    (request,) = PublishedTables(str(tmp_path)).read(spark, "service_requests").collect()
    assert [tuple(g) for g in request.ip_groups] == [("10.0.0.1", None, 0, "login-a", "secret-a", 0, 1)]
    assert (request.tariff_id, request.discount_period_id, request.quotas) == (2002, 5, [5, 5])
    assert "secret" not in str(stored(spark, str(tmp_path)))


def document(spark, change):
    arrays = spark.createDataFrame([("fixed", 3, [1, 2], [1, 2], [1, 2], [1, 2], [1, 2])], "kind string, batch_id long, " + ", ".join(f"{c} array<long>" for c in batches.ARRAY_COLUMNS))
    docs = arrays.select("kind", "batch_id", batches.document_xml(*[F.col(c) for c in batches.ARRAY_COLUMNS]).alias("xml"))
    return docs.withColumn("xml", change(F.col("xml")))


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (lambda xml: F.substring(xml, 1, 60), "is not readable"),
        (lambda xml: F.regexp_replace(xml, '<array name="account_id_array".*?</array>', ""), "lacks an array"),
        (lambda xml: F.regexp_replace(xml, "<dim>2</dim></array></urfa>", "</array></urfa>"), "differ in length"),
    ],
)
def test_documents_with_faults_fail_with_their_batch_named(spark, change, message):
    assert batches.import_documents(document(spark, lambda xml: xml)).count() == 2
    with pytest.raises(PySparkException, match=f'"batch_id":3.*{message}'):
        batches.import_documents(document(spark, change)).collect()


def test_only_busy_accounts_are_spread_over_many_tasks(spark):
    account = F.when(F.col("id") % 2 == 0, 1).when(F.col("id") % 4 == 1, 2 + F.col("id") % 1000)
    payments = spark.range(40_000).select("id", account.cast("long").alias("account_id"))
    accounts = spark.createDataFrame([(1, "a"), (1, "b"), (3, "c")], "account_id long, name string")
    busy = busy_accounts(payments, least=1000)
    assert busy == [1] and busy_accounts(payments) == []
    expected = sorted(map(str, payments.join(accounts, "account_id", "left").collect()))
    for known in (busy, []):
        assert sorted(map(str, join_accounts(payments, accounts, how="left", busy=known).collect())) == expected
    inner = join_accounts(payments, accounts, busy=busy)
    assert inner.count() == 20_000 * 2 + 40

    # Without adaptive execution, every task keeps the partition that the join's keys give it.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = join_accounts(payments, accounts.hint("merge"), how="left", busy=busy).filter("account_id = 1 or account_id is null")
        sizes = [row["count"] for row in joined.groupBy("account_id", F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(sizes) == 16 and max(sizes) < 2 * sum(sizes) / 8


def test_a_missing_column_fails_the_read(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "accounts.parquet"))
    with pytest.raises(SchemaMismatch, match="balance"):
        BillingTables.load(spark, str(tmp_path))["accounts"]


def test_links_together_can_cost_more_than_the_balance(spark):
    from tariffwake.operators.quality import overcommitted_accounts
    from tariffwake.plans import cycle

    links = [(100, 1, 497, 2001, 1, 0), (101, 1, 497, 2001, 1, 0)]
    rows = with_rows(account_tariff_link=links, users_accounts=[(10, 1, 0), (11, 1, 0)], temp_payments=[(1, 1, 0, D(10), PAID, None)])
    (row,) = overcommitted_accounts(cycle.activation_cycle(snapshot(spark, rows), T).records).collect()
    assert (row.account_id, row.links, row.balance, row.total_cost, row.excess) == (1, 2, D(100), D(200), D(100))
    assert overcommitted_accounts(cycle.activation_cycle(snapshot(spark), T).records).count() == 0
