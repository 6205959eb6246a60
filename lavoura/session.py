"""Session helpers: shared checkpoint folder and reader settings."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Jobs that cut lineage or keep streaming progress write below it. It must be set on
    the session (a shared file system on a cluster).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Let the CSV reader decode windows-1252 (cp1252) files."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def configure(spark: SparkSession) -> None:
    """Session settings the jobs rely on.

    Constraint propagation is turned off: the cleaning projections alias long chains of
    text expressions, and inferring constraints over them grows combinatorially at
    planning time. The CSV reader is allowed to decode windows-1252.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    enable_legacy_charsets(spark)


def has_checkpoint_root(spark: SparkSession) -> bool:
    return bool(spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir())


def checkpointed(df):
    """Materialise a DataFrame in the shared checkpoint folder and cut its lineage.

    Used where several branches of a job read the same expensive intermediate table:
    it is computed once, and a lost executor recomputes nothing upstream of it. Without
    a configured checkpoint folder the DataFrame is returned as it is (lineage kept).
    """
    if not has_checkpoint_root(df.sparkSession):
        return df
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
