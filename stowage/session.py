"""Session-level helpers: locating input tables and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet file or folder that holds table ``name``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one warehouse table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also used for checkpoints.

    Only a local-mode session without the setting gets a private temporary
    folder (and has its checkpoint directory set to it); a cluster session
    without the setting is an error, since a machine-local folder would not
    survive the loss of that machine.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="stowage-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under :func:`shared_dir` for one job's files."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def scratch_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named database located in a fresh work folder."""
    location = work_dir(spark, f"db-{label}")
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def register_parquet_table(spark: SparkSession, database: str, name: str, path: str) -> str:
    """Register existing Parquet files as a catalog table without copying them."""
    qualified = f"{database}.{name}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{path}'")
    return qualified
