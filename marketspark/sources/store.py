"""Where batch jobs write, and how stage tables are written and read.

Jobs write under a folder the caller names. When none is given they use a
fresh folder below the session's checkpoint directory (``spark.checkpoint.dir``),
which on a cluster is shared storage every executor can reach. A
machine-local temporary folder is never chosen here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; raises if the session has none."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir to shared storage")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Output folder of one job run: ``out_dir`` or a new folder under the checkpoint root."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{checkpoint_root(spark)}/marketspark/{job}/{uuid.uuid4().hex}"


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a stage table (a rerun replaces, never appends)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory())


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a finished write has left a table at ``path``."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return bool(mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark))


def read_stage(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stage table; with a schema, an absent table reads as empty."""
    if schema is not None:
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(jvm_path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's checkpoint directory.

    Used before expensive Python stages so a lost executor recomputes from the
    checkpoint rather than from the landed files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
