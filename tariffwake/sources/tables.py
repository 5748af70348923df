"""Declared schemas of the billing tables and a typed, validating reader.

Tables are read lazily from a folder holding ``<name>.parquet``.  The stored
schema is checked against the declared one (missing columns and incompatible
types fail the read), and columns are cast only where a widening is needed,
so filters on untouched columns still reach the Parquet scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from functools import reduce
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tariffwake.policy import Policy

IP_GROUP = T.StructType(
    [
        T.StructField("ip_address", T.StringType()),
        T.StructField("iptraffic_allowed_cid", T.StringType()),
        T.StructField("dont_use_fw", T.IntegerType()),
        T.StructField("router_id", T.LongType()),
        T.StructField("iptraffic_login", T.StringType()),
        T.StructField("iptraffic_password", T.StringType()),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(6, 4)
L, I, S = T.LongType(), T.IntegerType(), T.StringType()

BILLING_SCHEMAS: dict[str, T.StructType] = {
    "temp_payments": _schema(("id", L), ("account_id", L), ("is_locked", I), ("amount", MONEY), ("paid_at", T.TimestampType()), ("comment", S)),
    "accounts": _schema(("id", L), ("balance", MONEY), ("credit", MONEY), ("vat_rate", RATE), ("sale_tax_rate", RATE)),
    "users_accounts": _schema(("uid", L), ("account_id", L), ("is_deleted", I)),
    "account_tariff_link": _schema(("id", L), ("account_id", L), ("tariff_id", L), ("next_tariff_id", L), ("discount_period_id", L), ("is_deleted", I)),
    "discount_periods": _schema(("id", L), ("static_id", I), ("end_date", L), ("is_expired", I), ("next_discount_period_id", L)),
    "services_data": _schema(("id", L), ("tariff_id", L), ("service_type", I), ("is_deleted", I), ("link_by_default", I), ("service_name", S)),
    "periodic_services_data": _schema(("id", L), ("cost", MONEY), ("is_deleted", I)),
    "wholesale_tariffs": _schema(("tariff_id", L), ("once_service_id", L)),
    "once_service_data": _schema(("id", L), ("cost", MONEY)),
    "tariffs_flexible": _schema(("tariff_id", L)),
    "tariffs_history": _schema(("id", L), ("account_id", L), ("tariff_id", L), ("link_date", T.TimestampType())),
    "service_links": _schema(
        ("slink_id", L),
        ("account_id", L),
        ("tariff_name", S),
        ("service_type", I),
        ("ip_groups", T.ArrayType(IP_GROUP)),
        ("quota_tclass_ids", T.ArrayType(L)),
    ),
}

# Tables that only some jobs read: closed months' bookings, when their payments arrived, and the billing client's answers to requested changes.
FURTHER_SCHEMAS: dict[str, T.StructType] = {
    "account_ledger": _schema(("entry_id", L), ("account_id", L), ("posted_at", T.TimestampType()), ("kind", S), ("amount", MONEY)),
    "payment_deliveries": _schema(("delivery_id", L), ("entry_id", L), ("channel", S), ("paid_at", T.TimestampType()), ("delivered_at", T.TimestampType())),
    "client_results": _schema(
        ("result_id", L), ("run_at", T.TimestampType()), ("tariff_link_id", L), ("tariff_id", L), ("exit_code", I), ("new_link_id", L), ("finished_at", T.TimestampType())
    ),
}

# Key columns of each table; users_accounts is keyed by the mapping itself.
TABLE_KEYS: dict[str, tuple[str, ...]] = {name: (schema.fieldNames()[0],) for name, schema in BILLING_SCHEMAS.items()}
TABLE_KEYS["users_accounts"] = ("uid", "account_id")

# Fixed-size catalogue tables: candidates for broadcasting after a size check.
CATALOGUE_TABLES = ("discount_periods", "services_data", "periodic_services_data", "wholesale_tariffs", "once_service_data", "tariffs_flexible")

# Tables with rows for every account, and how many of their rows one task can take.
ACCOUNT_TABLES = ("accounts", "users_accounts", "account_tariff_link", "tariffs_history")
TASK_ROWS = 400_000


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores an incompatible type."""


def _strip_nullability(dtype: T.DataType) -> T.DataType:
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_strip_nullability(dtype.elementType))
    if isinstance(dtype, T.MapType):
        return T.MapType(_strip_nullability(dtype.keyType), _strip_nullability(dtype.valueType))
    return dtype


_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    """True when ``stored`` converts to ``declared`` without loss."""
    stored, declared = _strip_nullability(stored), _strip_nullability(declared)
    if stored == declared:
        return True
    if type(stored) in _INTEGRAL_RANK and type(declared) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(stored)] <= _INTEGRAL_RANK[type(declared)]
    if isinstance(declared, T.DecimalType):
        if isinstance(stored, T.DecimalType):
            return stored.scale <= declared.scale and stored.precision - stored.scale <= declared.precision - declared.scale
        if type(stored) in _INTEGRAL_RANK:
            digits = {1: 3, 2: 5, 3: 10, 4: 19}[_INTEGRAL_RANK[type(stored)]]
            return digits <= declared.precision - declared.scale
    if isinstance(declared, T.TimestampType) and isinstance(stored, (T.TimestampNTZType, T.DateType)):
        return True
    return False


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Select the declared columns of ``df``, cast where a widening is needed."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    columns = []
    for field in schema.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{table}: missing column {field.name!r}")
        if not _compatible(stored[field.name], field.dataType):
            raise SchemaMismatch(f"{table}.{field.name}: stored {stored[field.name].simpleString()} does not fit {field.dataType.simpleString()}")
        if _strip_nullability(stored[field.name]) == _strip_nullability(field.dataType):
            columns.append(F.col(field.name))
        else:
            columns.append(F.col(field.name).cast(field.dataType).alias(field.name))
    return df.select(*columns)


def table_path(folder: str, name: str) -> str:
    """``<folder>/<name>.parquet`` if it exists, else ``<folder>/<name>``.

    Folders on other file systems (``s3a://``, ``hdfs://``) are not probed and
    always use the ``.parquet`` name; ``file:`` paths are probed locally.
    """
    candidate = os.path.join(folder, f"{name}.parquet")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    if "://" in local:
        return candidate
    if os.path.exists(os.path.join(local, f"{name}.parquet")):
        return candidate
    return os.path.join(folder, name)


def read_billing_table(spark: SparkSession, folder: str, name: str, validate: bool = True) -> DataFrame:
    """Read one billing table with its declared schema.

    With ``validate`` the stored schema is read first and checked; without,
    the declared schema is handed to the reader directly, which saves the
    schema-inference job for tables already known to conform (such as the
    typed copies the load job writes).
    """
    schema = BILLING_SCHEMAS.get(name) or FURTHER_SCHEMAS.get(name)
    if schema is None:
        raise KeyError(f"unknown billing table {name!r}")
    path = table_path(folder, name)
    if validate:
        return conform(spark.read.parquet(path), schema, name)
    return spark.read.schema(schema).parquet(path)


# Broadcast answers for stored tables, keyed by their files (with size and
# modification time where the files are local) and the row limit.
_SIZE_ANSWERS: dict[tuple, bool] = {}


def _listing_key(df: DataFrame, limit: int) -> tuple | None:
    files = sorted(df.inputFiles())
    if not files:
        return None
    stamped = []
    for uri in files:
        parsed = urlparse(uri)
        if parsed.scheme in ("", "file") and os.path.exists(parsed.path):
            st = os.stat(parsed.path)
            stamped.append((uri, st.st_size, st.st_mtime_ns))
        else:
            stamped.append((uri,))
    return (limit, tuple(stamped))


class BillingTables(Mapping[str, DataFrame]):
    """The billing tables of one snapshot, read on first use.

    ``replace`` swaps in other frames (a micro-batch of payments, the queue a
    previous lane left) while keeping the rest of the snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        policy: Policy | None = None,
        validate: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.validate = validate
        self.policy = policy or Policy()
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._small: dict[str, bool] = {}
        self._account_tasks: int | None = None

    @classmethod
    def load(cls, spark: SparkSession, folder: str, policy: Policy | None = None, validate: bool = True) -> BillingTables:
        return cls(spark, folder=folder, policy=policy, validate=validate)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(name)
            self._frames[name] = read_billing_table(self.spark, self.folder, name, self.validate)
        return self._frames[name]

    def __iter__(self):
        return iter(BILLING_SCHEMAS)

    def __len__(self) -> int:
        return len(BILLING_SCHEMAS)

    def replace(self, **frames: DataFrame) -> BillingTables:
        other = BillingTables(self.spark, self.folder, {**self._frames, **frames}, self.policy, self.validate)
        other._small = {k: v for k, v in self._small.items() if k not in frames}
        other._account_tasks = None if frames.keys() & set(ACCOUNT_TABLES) else self._account_tasks
        return other

    def is_small(self, name: str) -> bool:
        """True when the table has at most ``policy.broadcast_max_rows`` rows.

        The catalogue tables are counted together in one job, once per
        snapshot; a count reads no column data from Parquet.  Answers for
        stored tables are remembered by file listing, so later snapshots of
        the same files skip the count.
        """
        if name not in self._small:
            names = [n for n in CATALOGUE_TABLES if n not in self._small] if name in CATALOGUE_TABLES else [name]
            limit = self.policy.broadcast_max_rows
            keys = {n: _listing_key(self[n], limit) for n in names}
            for n, key in keys.items():
                if key is not None and key in _SIZE_ANSWERS:
                    self._small[n] = _SIZE_ANSWERS[key]
            names = [n for n in names if n not in self._small]
            if names:
                parts = [self[n].select(F.lit(n).alias("table_name")) for n in names]
                counted = reduce(DataFrame.unionByName, parts).groupBy("table_name").count().collect()
                sizes = {row["table_name"]: row["count"] for row in counted}
                for n in names:
                    self._small[n] = sizes.get(n, 0) <= limit
                    if keys[n] is not None:
                        _SIZE_ANSWERS[keys[n]] = self._small[n]
        return self._small[name]

    def catalogue(self, name: str) -> DataFrame:
        """A catalogue table, marked for broadcast when its size allows."""
        df = self[name]
        return F.broadcast(df) if self.is_small(name) else df

    def all_small(self, names: Iterable[str]) -> bool:
        return all(self.is_small(n) for n in names)

    def by_account(self, df: DataFrame, *further: str) -> DataFrame:
        """``df`` dealt by account, and ``further`` columns, to as many tasks as the account tables need.

        Rows of an account that are to be joined meet without another shuffle, and no
        task needs more memory when the tables grow.  The tables are counted once per
        snapshot, which reads no column data; small ones are left to Spark.
        """
        if self._account_tasks is None:
            rows = reduce(DataFrame.unionAll, [self[n].select(F.lit(1)) for n in ACCOUNT_TABLES])
            self._account_tasks = rows.count() // TASK_ROWS + 1
        if self._account_tasks > 1:
            return df.repartition(self._account_tasks, "account_id", *further)
        return df.repartition("account_id", *further) if further else df
