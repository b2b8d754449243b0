"""Writing result tables and cutting lineage in the cluster's shared checkpoint folder."""

from __future__ import annotations

import atexit
import os
import tempfile
import uuid

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` with executors in parallel; CSV gets a header row."""
    w = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        w = w.option("header", True).option("escape", '"')
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A session with a ``local`` master and no configured folder gets a new temporary one. On
    a cluster a missing folder is an error, since executors and driver share no local disk.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    return sc.getCheckpointDir()


_own_folders: list[str] = []


@atexit.register
def _remove_own_folders() -> None:
    """Delete the folders that ``shared_folder`` made in this process, if Spark still runs."""
    sc = SparkContext._active_spark_context
    if sc is None or sc._jsc is None:
        return
    for folder in _own_folders:
        path = sc._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the checkpoint folder; deleted when this process ends."""
    folder = os.path.join(checkpoint_root(spark), "tables", uuid.uuid4().hex)
    _own_folders.append(folder)
    return folder


def cut_lineage(df: DataFrame, **options: str | int) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and continue from there.

    The table is computed once (``DataFrame.checkpoint`` computes it twice without a cache),
    survives the loss of the executors that computed it, keeps plans short and is read with
    column pruning. It is deleted when this process ends. ``options`` go to the Parquet writer.
    """
    path = shared_folder(df.sparkSession)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
