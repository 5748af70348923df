"""Spark session settings suited to the reactivation jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution coalesces small shuffle
# partitions and splits the partitions of hot accounts in joins; UTC keeps
# day-of-month and log stamps independent of the host.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tariffwake", conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_conf(
    input_bytes: int,
    input_bytes_per_partition: int = 1 << 30,
    min_partitions: int = 200,
    max_partitions: int = 100_000,
) -> dict[str, str]:
    """Shuffle sizing for a given volume of input tables.

    Adaptive execution merges small shuffle partitions but never splits large
    ones (apart from skewed join partitions), so the initial count must be
    high enough for the largest shuffle.  The jobs shuffle pruned columns and
    per-account partial aggregates, a fraction of the input, so one partition
    per ``input_bytes_per_partition`` of input (1 GiB) is enough; the cap keeps
    the map-output bookkeeping (maps times reducers) in bounds.
    """
    partitions = -(-input_bytes // input_bytes_per_partition)
    partitions = min(max_partitions, max(min_partitions, partitions))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.files.maxPartitionBytes": str(256 << 20),
    }
