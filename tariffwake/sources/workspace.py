"""The shared folder where jobs keep checkpoints and intermediate tables.

On a cluster this is the folder named by ``spark.checkpoint.dir``, visible to
every executor.  Only a local session without that setting gets a fresh
folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tariffwake-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared folder."""
    return os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex}")


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, one file as a glob matching only it."""
    if "://" not in path and os.path.isfile(path):
        folder, name = os.path.split(path)
        return os.path.join(folder, f"{name[:-1]}[{name[-1]}]")
    return path


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder.

    Use for a result that several later branches read (a run's records feed
    updates, resets, unlinks, relinks and settings): they scan the saved
    files instead of each recomputing the lineage, and the files outlive a
    lost executor, which cached blocks do not.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
