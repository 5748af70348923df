"""Billing tables read over JDBC from the billing database.

Each table is read in parallel by ranges of a numeric key, by its first key
column unless told otherwise; only the small catalogue tables come through one
connection.  The ranges hold about equally many rows, by counts that the
database answers.  Column names are lower-cased and the types
conformed to the declared schemas, so the jobs see the same frames as from
Parquet.

A relational database keeps the IP groups and quota classes of a service
link in child tables keyed by ``(slink_id, pos)``.  Each child table is
nested per link first (one array per ``slink_id``, in ``pos`` order) and
then joined to the links, so a link with several groups and several quotas
stays one row; joining both child tables flat would multiply them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tariffwake.policy import Policy
from tariffwake.sources.tables import BILLING_SCHEMAS, CATALOGUE_TABLES, IP_GROUP, TABLE_KEYS, BillingTables, conform

# Child tables of service_links in the database, and their value columns.
IP_GROUP_COLUMNS = tuple(IP_GROUP.fieldNames())
QUOTA_COLUMNS = ("tclass_id",)
CELLS_PER_RANGE = 16
SERVICE_LINK_COLUMNS = ("slink_id", "account_id", "tariff_name", "service_type")


@dataclass(frozen=True)
class RangeSplit:
    """Read a table as ``partitions`` ranges of a numeric column: of equal width if both bounds are given, else of equal size."""

    column: str
    partitions: int
    lower: int | None = None
    upper: int | None = None


@dataclass(frozen=True)
class JdbcSource:
    url: str
    properties: Mapping[str, str]
    # Database table per billing table, where the names differ.
    table_names: Mapping[str, str] | None = None
    splits: Mapping[str, RangeSplit] | None = None
    # Quote for column names in the bounds query: standard SQL double quotes
    # keep the case a column was created with.
    identifier_quote: str = '"'
    # Ranges of a table without a split of its own.
    partitions: int = 16

    def table(self, name: str) -> str:
        return (self.table_names or {}).get(name, name)

    def quoted(self, column: str) -> str:
        q = self.identifier_quote
        return f"{q}{column}{q}"


def _lower_names(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns])


def key_bounds(spark: SparkSession, source: JdbcSource, table: str, column: str) -> tuple[int, int] | None:
    """Lowest and highest value of a key column, computed by the database; None for an empty table."""
    key = source.quoted(column)
    query = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) bounds"
    row = _lower_names(spark.read.jdbc(source.url, query, properties=dict(source.properties))).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def key_counts(spark: SparkSession, source: JdbcSource, table: str, column: str, lower: int, upper: int, cells: int) -> list[tuple[int, int, int]]:
    """Rows per stretch of a key from ``lower`` to below ``upper``, counted by the database: start, end and rows of at most ``cells`` stretches."""
    key, width = source.quoted(column), max(1, -(-(upper - lower) // cells))
    cell = f"FLOOR(({key} - {lower}) / {width})"
    query = f"(SELECT cell, COUNT(*) AS n FROM (SELECT {cell} AS cell FROM {table} WHERE {key} >= {lower} AND {key} < {upper}) cells GROUP BY cell) counts"
    rows = _lower_names(spark.read.jdbc(source.url, query, properties=dict(source.properties))).collect()
    starts = sorted((lower + int(row["cell"]) * width, int(row["n"])) for row in rows)
    return [(start, min(start + width, upper), n) for start, n in starts]


def balanced_starts(spark: SparkSession, source: JdbcSource, table: str, column: str, partitions: int) -> list[int]:
    """Where ranges of a key begin that hold about equally many rows, however unevenly the keys lie.

    Stretches that hold more than half a range's rows are counted again in finer ones,
    until they don't or hold a single key.  No range gets over twice the mean, unless
    one key alone does.
    """
    bounds = key_bounds(spark, source, table, column)
    if bounds is None:
        return []
    cells = CELLS_PER_RANGE * partitions
    counted = key_counts(spark, source, table, column, bounds[0], bounds[1] + 1, cells)
    mean = sum(n for *_, n in counted) / partitions
    settled = []
    while counted:
        start, end, n = counted.pop()
        if n > mean / 2 and end - start > 1:
            counted += key_counts(spark, source, table, column, start, end, cells)
        else:
            settled.append((start, n))
    starts, before = {}, 0
    for start, n in sorted(settled):
        starts.setdefault(int(before / mean), start)
        before += n
    return list(starts.values())


def read_table(spark: SparkSession, source: JdbcSource, table: str, split: RangeSplit | None = None) -> DataFrame:
    """One database table, in ranges of ``split.column`` when given: of equal width between given bounds, else of equal size."""
    props = dict(source.properties)
    whole = spark.read.jdbc(source.url, table, properties=props)
    if split is None:
        return _lower_names(whole)
    # The database may have created the column in another case.
    column = next((c for c in whole.columns if c.lower() == split.column.lower()), split.column)
    if split.lower is not None and split.upper is not None:
        ranges = {"column": column, "lowerBound": split.lower, "upperBound": split.upper + 1, "numPartitions": split.partitions}
        return _lower_names(spark.read.jdbc(source.url, table, properties=props, **ranges))
    starts = balanced_starts(spark, source, table, column, split.partitions)[1:]
    if not starts:
        return _lower_names(whole)
    # The outer ranges are open, so that rows that come in meanwhile are read as well.
    key = source.quoted(column)
    inner = [f"{key} >= {a} AND {key} < {b}" for a, b in zip(starts[:-1], starts[1:], strict=True)]
    predicates = [f"{key} < {starts[0]} OR {key} IS NULL", *inner, f"{key} >= {starts[-1]}"]
    return _lower_names(spark.read.jdbc(source.url, table, predicates=predicates, properties=props))


def nest_by_link(children: DataFrame, columns: tuple[str, ...], name: str) -> DataFrame:
    """One row per ``slink_id`` with its child rows as an array in ``pos`` order."""
    entry = F.struct(F.col("pos").alias("_pos"), F.struct(*[F.col(c) for c in columns]).alias("v"))
    nested = children.groupBy("slink_id").agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    return nested.select("slink_id", F.transform("_entries", lambda e: e["v"]).alias(name))


def service_links_from_children(links: DataFrame, ip_groups: DataFrame, quotas: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Service links with their IP groups and quota classes nested as arrays.

    Traffic links without child rows get empty arrays; other links get NULL.
    """
    groups = nest_by_link(ip_groups, IP_GROUP_COLUMNS, "ip_groups")
    classes = nest_by_link(quotas, QUOTA_COLUMNS, "quota_structs").select(
        "slink_id", F.transform("quota_structs", lambda q: q["tclass_id"]).alias("quota_tclass_ids")
    )
    traffic = F.col("service_type") == policy.traffic_service_type
    joined = links.select(*SERVICE_LINK_COLUMNS).join(groups, "slink_id", "left").join(classes, "slink_id", "left")
    groups_type = BILLING_SCHEMAS["service_links"]["ip_groups"].dataType
    quotas_type = BILLING_SCHEMAS["service_links"]["quota_tclass_ids"].dataType
    return joined.select(
        *SERVICE_LINK_COLUMNS,
        F.when(traffic, F.coalesce("ip_groups", F.array().cast(groups_type))).otherwise(F.col("ip_groups")).alias("ip_groups"),
        F.when(traffic, F.coalesce("quota_tclass_ids", F.array().cast(quotas_type))).otherwise(F.col("quota_tclass_ids")).alias("quota_tclass_ids"),
    )


def load_tables(spark: SparkSession, source: JdbcSource, policy: Policy | None = None, ip_groups_table: str = "ip_groups", quotas_table: str = "quotas") -> BillingTables:
    """All billing tables from the database, typed as declared."""
    policy = policy or Policy()
    splits = source.splits or {}

    def read(name: str, table: str) -> DataFrame:
        key = TABLE_KEYS.get(name, ("slink_id",))[0]
        return read_table(spark, source, table, splits.get(name) or (None if name in CATALOGUE_TABLES else RangeSplit(key, source.partitions)))

    frames = {}
    for name, schema in BILLING_SCHEMAS.items():
        if name == "service_links":
            links = read(name, source.table(name))
            df = service_links_from_children(links, read("ip_groups", ip_groups_table), read("quotas", quotas_table), policy)
        else:
            df = read(name, source.table(name))
        frames[name] = conform(df, schema, name)
    return BillingTables(spark, frames=frames, policy=policy)
