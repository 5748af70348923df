"""JDBC source: tables written to an in-memory Derby database inside the JVM read back as the Parquet ones."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from tariffwake.operators.candidates import RECORD_COLUMNS
from tariffwake.plans import cycle
from tariffwake.sources import jdbc
from tariffwake.sources.tables import BILLING_SCHEMAS, BillingTables
from tests.compare import rows_of

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


@pytest.fixture(scope="module")
def derby(spark, sf0001):
    """The sf0.001 tables in a fresh in-memory database, IP groups and quotas as child tables."""
    url = f"jdbc:derby:memory:billing{uuid.uuid4().hex[:8]};create=true"
    parquet = BillingTables.load(spark, sf0001)
    for name in BILLING_SCHEMAS:
        df = parquet[name]
        if name == "service_links":
            df.select(*jdbc.SERVICE_LINK_COLUMNS).write.jdbc(url, name, mode="overwrite", properties=DRIVER)
            groups = df.select("slink_id", F.posexplode("ip_groups").alias("pos", "g")).select("slink_id", "pos", "g.*")
            groups.write.jdbc(url, "ip_groups", mode="overwrite", properties=DRIVER)
            quotas = df.select("slink_id", F.posexplode("quota_tclass_ids").alias("pos", "tclass_id"))
            quotas.write.jdbc(url, "quotas", mode="overwrite", properties=DRIVER)
        else:
            df.write.jdbc(url, name, mode="overwrite", properties=DRIVER)
    return url, parquet


def test_tables_read_back_with_declared_types(spark, derby):
    url, parquet = derby
    tables = jdbc.load_tables(spark, jdbc.JdbcSource(url, DRIVER))
    assert tables["temp_payments"].rdd.getNumPartitions() == 16
    for name, schema in BILLING_SCHEMAS.items():
        assert [f.name for f in tables[name].schema] == schema.fieldNames()
        if name != "service_links":
            assert rows_of(tables[name]) == rows_of(parquet[name]), name


def test_nested_settings_match_where_the_arrays_are_well_formed(spark, derby):
    url, parquet = derby
    tables = jdbc.load_tables(spark, jdbc.JdbcSource(url, DRIVER))
    # Traffic links stored with an array, other links stored without: the
    # shapes a pair of child tables can represent.
    well_formed = (F.col("service_type") == 3) & F.col("ip_groups").isNotNull() & F.col("quota_tclass_ids").isNotNull() | (
        (F.col("service_type") != 3) & F.col("ip_groups").isNull() & F.col("quota_tclass_ids").isNull()
    )
    expected = parquet["service_links"].filter(well_formed)
    got = tables["service_links"].join(expected.select("slink_id"), "slink_id", "left_semi")
    assert expected.count() > 0
    assert rows_of(got) == rows_of(expected)


def test_ranged_reads_give_the_same_decisions(spark, derby):
    url, parquet = derby
    splits = {
        "temp_payments": jdbc.RangeSplit("id", 4),
        "account_tariff_link": jdbc.RangeSplit("id", 3),
        "accounts": jdbc.RangeSplit("id", 2, lower=0, upper=10**12),
    }
    tables = jdbc.load_tables(spark, jdbc.JdbcSource(url, DRIVER, splits=splits))
    assert tables["temp_payments"].rdd.getNumPartitions() == 4
    got = rows_of(cycle.internet_run(tables, 1796083200)[1].select(*RECORD_COLUMNS))
    want = rows_of(cycle.internet_run(parquet, 1796083200)[1].select(*RECORD_COLUMNS))
    assert got == want and len(want) > 0


def test_database_tables_copied_to_parquet_decide_the_same(spark, derby, tmp_path):
    from tariffwake.sources.loading import write_tables

    url, parquet = derby
    tables = jdbc.load_tables(spark, jdbc.JdbcSource(url, DRIVER))
    target = str(tmp_path / "copies")
    write_tables({name: tables[name] for name in BILLING_SCHEMAS}, target)
    copies = BillingTables.load(spark, target, validate=True)
    got = rows_of(cycle.internet_run(copies, 1796083200)[1].select(*RECORD_COLUMNS))
    want = rows_of(cycle.internet_run(parquet, 1796083200)[1].select(*RECORD_COLUMNS))
    assert got == want


def test_ranges_hold_equal_shares_of_clustered_keys(spark, derby):
    url, _ = derby
    # Old ids lie close together, some new ones far away; one id is repeated, and some are missing.
    ids = spark.range(3000).select(
        F.when(F.col("id") < 2000, F.col("id"))
        .when(F.col("id") < 2900, 10**15 + F.col("id") * 7)
        .when(F.col("id") < 2990, 5 * 10**14)
        .alias("id"),
        F.col("id").alias("value"),
    )
    ids.coalesce(1).write.jdbc(url, "clustered", mode="overwrite", properties=DRIVER)
    source = jdbc.JdbcSource(url, DRIVER)
    read = jdbc.read_table(spark, source, "clustered", jdbc.RangeSplit("id", 10))
    assert rows_of(read) == rows_of(ids)
    sizes = [row["count"] for row in read.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) >= 8 and max(sizes) <= 2 * 3000 / 10

    ids.filter("id is null").coalesce(1).write.jdbc(url, "without_ids", mode="overwrite", properties=DRIVER)
    assert jdbc.read_table(spark, source, "without_ids", jdbc.RangeSplit("id", 10)).count() == 10
