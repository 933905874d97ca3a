"""Session-level helpers: table loading and shared scratch locations.

Work folders live under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``) so that every executor can read what another
wrote and a lost executor never takes intermediate results with it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint directory, configured if needed.

    The directory comes from the running context or from the
    ``spark.checkpoint.dir`` setting.  Only a local-mode session with neither
    gets a fresh folder of its own; a cluster session without a shared
    directory is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="clickwise-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint directory."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` tables."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder that the caller wrote to ``target``, which must not exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and read it back.

    The returned DataFrame's plan is a plain scan, so iterative jobs that feed
    each result into the next step keep a constant-size plan, and a lost
    executor never forces recomputation of earlier steps.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def dealt_by(df: DataFrame, key: str, label: str) -> Iterator[DataFrame]:
    """``df`` written once in buckets of ``key``, for many joins on ``key``.

    Each such join then shuffles only its other side.  Afterwards the catalog forgets the
    table; its files stay.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    place = fresh_dir(spark, label)
    name = os.path.basename(place).replace("-", "_")
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", place).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
