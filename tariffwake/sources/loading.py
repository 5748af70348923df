"""Load job: validate the stored billing tables and write typed copies."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tariffwake.sources.buckets import read_bucketed, write_bucketed
from tariffwake.sources.tables import BILLING_SCHEMAS, BillingTables, conform, read_billing_table

# Tables that runs join by account, and the account's column in each.
ACCOUNT_KEYS = {"accounts": "id", "users_accounts": "account_id", "account_tariff_link": "account_id", "tariffs_history": "account_id", "service_links": "account_id"}
LAYOUT = "name string, key string, buckets int"


def write_typed_copies(spark: SparkSession, source: str, target: str, names=tuple(BILLING_SCHEMAS)) -> dict[str, str]:
    """Read each table with schema validation and write it with the declared types.

    A missing column or an incompatible stored type fails before anything is
    written.  Copies go to ``<target>/<name>.parquet`` (a folder of files),
    where the other jobs read them without re-validating.
    """
    frames = {name: read_billing_table(spark, source, name, validate=True) for name in names}
    return write_tables(frames, target)


def write_tables(frames: Mapping[str, DataFrame], target: str) -> dict[str, str]:
    """Write already typed tables (from Parquet, JDBC or a stream) as ``<target>/<name>.parquet``."""
    written = {}
    for name, df in frames.items():
        path = os.path.join(target, f"{name}.parquet")
        df.write.mode("errorifexists").parquet(path)
        written[name] = path
    return written


def write_account_layout(tables: BillingTables, target: str, buckets: int) -> BillingTables:
    """Write the tables with account data in buckets of the account, so that runs over them don't shuffle them again.

    Every run joins these tables by account.  Choose as many ``buckets`` as a run has
    shuffle partitions, or a multiple.  The layout is stored beside the tables, where
    ``open_account_layout`` finds it.  Other tables stay in the folder they came from.
    """
    for name, key in ACCOUNT_KEYS.items():
        write_bucketed(tables[name].repartition(buckets, key), os.path.join(target, name), key, buckets)
    layout = [(name, key, buckets) for name, key in ACCOUNT_KEYS.items()]
    tables.spark.createDataFrame(layout, LAYOUT).coalesce(1).write.parquet(os.path.join(target, "layout"))
    return open_account_layout(tables, target)


def open_account_layout(tables: BillingTables, target: str) -> BillingTables:
    """``tables`` with those that ``write_account_layout`` wrote to ``target`` taken from there."""
    layout = tables.spark.read.schema(LAYOUT).parquet(os.path.join(target, "layout")).collect()
    frames = {row["name"]: read_bucketed(tables.spark, os.path.join(target, row["name"]), row["key"], row["buckets"]) for row in layout}
    return tables.replace(**{name: conform(frame, BILLING_SCHEMAS[name], name) for name, frame in frames.items()})
