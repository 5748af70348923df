"""Tables whose parts are replaced as a whole, without a moment in which a part is missing.

Several tables share a folder, and each run owns one part of each.  An attempt at a
run writes its parts to new folders, ``<table>/run_id=<id>/version=<attempt>``, beside
those of earlier attempts.  When all are written, one row in the table ``published``
makes them the run's current ones.  Names of tables may hold outer partitions.  An attempt that fails before that changes nothing
for readers, who still find the last complete one.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PUBLISHED = "run_id string, version string, number bigint, lane string, as_of bigint"


@dataclass
class Attempt:
    """One attempt at writing the outputs of a run; readers see none of it until ``publish``."""

    spark: SparkSession
    folder: str
    run_id: str
    version: str = field(default_factory=lambda: f"v{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name, f"run_id={self.run_id}", f"version={self.version}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write this run's part of a table, and read it back; no rows still leave a file with the schema."""
        df.write.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def publish(self, lane: str | None = None, as_of: int | None = None) -> None:
        """Let the written parts take the place of the run's earlier ones."""
        path = os.path.join(self.folder, "published")
        self.spark.createDataFrame([], PUBLISHED).write.mode("ignore").parquet(path)
        earlier = self.spark.read.schema(PUBLISHED).parquet(path).filter(F.col("run_id") == self.run_id)
        number = (earlier.agg(F.max("number")).first()[0] or 0) + 1
        row = (self.run_id, self.version, number, lane, as_of)
        self.spark.createDataFrame([row], PUBLISHED).coalesce(1).write.mode("append").parquet(path)


@dataclass
class PublishedTables:
    """The current parts of all runs in a folder."""

    folder: str

    def runs(self, spark: SparkSession) -> DataFrame:
        """One row per run that was ever completed: its current version, lane and instant."""
        rows = spark.read.schema(PUBLISHED).parquet(os.path.join(self.folder, "published"))
        latest = F.row_number().over(Window.partitionBy("run_id").orderBy(F.desc("number"), F.desc("version")))
        return rows.withColumn("latest", latest).filter("latest = 1").drop("latest", "number")

    def path(self, spark: SparkSession, name: str, run_id: str) -> str:
        """The folder that holds a run's current part of a table."""
        row = self.runs(spark).filter(F.col("run_id") == run_id).first()
        if row is None:
            raise FileNotFoundError(f"run {run_id!r} has not been completed in {self.folder}")
        return Attempt(spark, self.folder, run_id, row["version"]).path(name)

    def read(self, spark: SparkSession, name: str, run_id: str | None = None) -> DataFrame:
        """The rows of one run, or of all completed runs, with their ``run_id``."""
        rows = spark.read.parquet(os.path.join(self.folder, name)).withColumn("run_id", F.col("run_id").cast("string"))
        current = self.runs(spark).select("run_id", "version")
        if run_id is not None:
            rows, current = rows.filter(F.col("run_id") == run_id), current.filter(F.col("run_id") == run_id)
        return rows.join(current, ["run_id", "version"], "left_semi").drop("version")
