"""Properties that hold for any input: generated snapshots, few examples each (every example runs Spark jobs)."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tariffwake.operators import batches, queue
from tariffwake.operators.candidates import RECORD_COLUMNS
from tariffwake.plans import cycle
from tariffwake.sources.tables import BILLING_SCHEMAS
from tests.cases import PAID, D, T, snapshot, with_rows

SLOW = settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
FAST = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

STATES = st.sampled_from([0, 3, 7, 12, 13, 14, 22, 23, None])
ACCOUNTS = st.sampled_from([1, 2, 3, 4, None])
TARGETS = st.sampled_from([940, 941, 2001, None])


@st.composite
def queues(draw):
    n = draw(st.integers(min_value=0, max_value=12))
    rows = []
    for i in range(n):
        pid = draw(st.integers(min_value=1, max_value=6))
        rows.append((pid, draw(ACCOUNTS), draw(STATES), D(draw(st.integers(-50, 500))), PAID + timedelta(minutes=i), None))
    return rows


@st.composite
def link_sets(draw):
    n = draw(st.integers(min_value=0, max_value=6))
    return [(100 + i, draw(st.sampled_from([1, 2, 3, 4])), 497, draw(TARGETS), 1, draw(st.sampled_from([0, 0, 1]))) for i in range(n)]


def _records(spark, rows):
    df = cycle.activation_cycle(snapshot(spark, rows), T).records.select(*RECORD_COLUMNS)
    return Counter(tuple(r) for r in df.collect())


@FAST
@given(payments=queues(), links=link_sets())
def test_routing_keeps_every_payment_once(spark, payments, links):
    q = spark.createDataFrame(payments, BILLING_SCHEMAS["temp_payments"])
    atl = spark.createDataFrame(links, BILLING_SCHEMAS["account_tariff_link"])
    routed = queue.route_payments(q, atl)
    keep = ("id", "account_id", "amount", "paid_at")
    assert Counter(tuple(r) for r in routed.select(*keep).collect()) == Counter(tuple(r) for r in q.select(*keep).collect())
    moved = {r["id"]: r["is_locked"] for r in routed.filter(F.col("is_locked").isin(12, 22)).collect()}
    assert all(state in (12, 22) for state in moved.values())


@SLOW
@given(balance=st.integers(0, 300), copies=st.integers(1, 3))
def test_repeating_a_payment_changes_no_record(spark, balance, copies):
    accounts = [(1, D(balance), D(0), D(0), D(0))]
    once = with_rows(accounts=accounts)
    repeated = with_rows(accounts=accounts, temp_payments=[(1, 1, 0, D(10), PAID, None)] * copies + [(2, 1, 0, D(5), PAID, None)])
    assert _records(spark, once) == _records(spark, repeated)


@SLOW
@given(balance=st.integers(0, 250), extra=st.integers(1, 200), period=st.sampled_from([1, 2, 3, 4, 5]))
def test_more_money_never_removes_an_activation(spark, balance, extra, period):
    def rows(amount):
        return with_rows(
            accounts=[(1, D(amount), D(0), D("0.1"), D(0))],
            account_tariff_link=[(100, 1, 497, 2001, period, 0), (101, 1, 497, 2002, 1, 0), (102, 1, 497, 2003, 1, 0)],
        )

    def links(amount):
        return {(k, link, user, target) for k, user, _, _, link, target, *_ in _records(spark, rows(amount))}

    assert links(balance) <= links(balance + extra)


record_rows = st.lists(
    st.tuples(
        st.sampled_from(["fixed", "flexible", "domain", "hosting"]),
        st.one_of(st.none(), st.integers(1, 50)),
        st.integers(1, 9),
        st.one_of(st.none(), st.integers(1, 5)),
        st.integers(100, 120),
        st.one_of(st.none(), st.integers(1000, 1010)),
        st.integers(1, 30),
    ),
    max_size=10,
)


@FAST
@given(rows=record_rows)
def test_import_undoes_export(spark, rows):
    schema = "kind string, user_id bigint, account_id bigint, discount_period_id bigint, tariff_link_id bigint, tariff_current bigint, first_payment_id bigint"
    records = spark.createDataFrame(rows, schema).withColumn("cost", F.lit(1).cast("decimal(38,10)"))
    docs = batches.export_documents(spark, batches.batch_arrays(records, batch_span=10))
    back = batches.import_documents(docs.select("kind", "batch_id", "xml"))
    fields = ("kind", "user_id", "account_id", "discount_period_id", "tariff_link_id", "tariff_current")
    assert Counter(tuple(r) for r in back.select(*fields).collect()) == Counter(tuple(r[:6]) for r in rows)
    assert docs.filter(F.col("batch_id").isNull()).count() == 4 - len({r[0] for r in rows})


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from tariffwake import jobs

    def run(partitions: int) -> Counter:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            return Counter(tuple(r) for r in jobs.activation_cycle(spark, sf0001).collect())
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)

    assert run(1) == run(13)
