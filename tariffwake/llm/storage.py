"""Tables and summed arrays that the corpus operators pass between their steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tariffwake.sources.workspace import fresh_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so a lost executor costs no recomputation."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def summed(df: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Sum over all rows of an array that ``measure`` computes per Arrow batch.

    Every partition sends one array of ``shape``; they are added in a tree, so
    the driver receives a few arrays however many partitions there are.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += measure(batch)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    parts = df.mapInArrow(partial, "total binary").rdd.map(lambda row: np.frombuffer(row.total))
    return parts.treeReduce(np.add).reshape(shape)
