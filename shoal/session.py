"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Lineage is cut with reliable checkpoints and written tables in this folder.
    On a cluster the session must name it; only a local-mode session without
    one gets a fresh folder of its own, since there every task shares the disk.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
        path = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def hadoop_path(spark: SparkSession, path: str):
    """A path and its file system, wherever the cluster keeps it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and whose write job has ended."""
    found, fs = hadoop_path(spark, f"{pattern}/_SUCCESS")
    return sorted(s.getPath().getParent().toString() for s in fs.globStatus(found) or [])


def default_partitions(spark: SparkSession) -> int:
    """Shuffle partition count of the session, used to size range partitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    This cuts the lineage in a single job. An RDD checkpoint would compute the
    plan twice (once for the action, once for the checkpoint write). The folder is
    deleted when the application ends.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/shoal-scratch/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    folder, fs = hadoop_path(spark, path)
    fs.deleteOnExit(folder)
    return spark.read.parquet(path)
