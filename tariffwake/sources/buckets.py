"""Tables stored in buckets of a key, so that joins and groups by that key need no shuffle.

Spark keeps the bucketing of a table in its catalogue, not in the files.  These
functions enter a folder there for as long as it takes to open it, so a bucketed
folder can be handed around by its path like any other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def write_bucketed(df: DataFrame, path: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` to the new folder ``path`` in ``buckets`` buckets of ``key``, and open it.

    Each task writes a file for every bucket that it has rows of; repartition by
    ``key`` into as many partitions first where rows of a bucket are spread.
    """
    name = f"bucketed_{uuid.uuid4().hex}"
    df.write.format("parquet").option("path", path).option("compression", "zstd").bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    return _opened(df.sparkSession, name)


def read_bucketed(spark: SparkSession, path: str, key: str, buckets: int) -> DataFrame:
    """Open a folder that ``write_bucketed`` wrote with the same ``key`` and ``buckets``."""
    name = f"bucketed_{uuid.uuid4().hex}"
    columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in spark.read.parquet(path).schema.fields)
    location = path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    return _opened(spark, name)


def _opened(spark: SparkSession, name: str) -> DataFrame:
    """The table as a frame that outlives its name; dropping the name leaves the files."""
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
