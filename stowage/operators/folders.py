"""Replacing a folder of files as a whole, through Hadoop's file system interface."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def exists(spark: SparkSession, path: str) -> bool:
    return _file_system(spark, path).exists(spark._jvm.org.apache.hadoop.fs.Path(path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; ``target`` must not exist yet."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    if not _file_system(spark, source).rename(hadoop_path(source), hadoop_path(target)):
        raise OSError(f"cannot rename {source} to {target}")


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a spare folder beside ``path``, then let the two change places.

    Readers find the earlier files at ``path`` until the new ones are complete, and still
    do if ``write`` fails. The earlier files stay in the spare folder, which ``write`` has
    to overwrite the next time. Its name starts with an underscore, so that Spark skips
    it when the parent folder is read. A run that stopped while the folders changed places
    is put right by the next one.
    """
    parent, slash, name = path.rstrip("/").rpartition("/")
    current, spare, former = path.rstrip("/"), f"{parent}{slash}_{name}_spare", f"{parent}{slash}_{name}_former"
    if exists(spark, former):  # an earlier run stopped between the renames below
        _settle(spark, current, spare, former)
    write(spare)
    if exists(spark, current):
        rename(spark, current, former)
    _settle(spark, current, spare, former)


def _settle(spark: SparkSession, current: str, spare: str, former: str) -> None:
    if not exists(spark, current):
        rename(spark, spare, current)
    if exists(spark, former):
        rename(spark, former, spare)
