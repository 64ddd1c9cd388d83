"""Stored tables: write a new version, read the latest complete one.

A table is a folder of versions, ``version-<time>-<id>/``, each written by
one Spark job.  Spark's committer drops ``_SUCCESS`` into a version only
after every task has committed, and readers take the newest version that has
it.  So a job stopped halfway leaves an incomplete version that no reader
sees, a rerun simply writes a newer one, and readers never see a mix of two
writes.

The newest few versions stay readable, for comparisons and for readers that
are still busy with one.  A writer removes older versions that it wrote itself
in the same run; those of earlier runs are left to the table's owner.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "version-"
SUCCESS_MARKER = "_SUCCESS"
KEPT_VERSIONS = 3
# Ids are most of a stored row; zstd about halves them, the default codec hardly shrinks them.
CODEC = "zstd"
# Versions that this process wrote and has not removed.
_own_versions: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_version_path(path: str) -> str:
    """A new version folder under ``path``, named to sort after earlier ones."""
    stamp = f"{time.time_ns():020d}"
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, keep: int = KEPT_VERSIONS) -> str:
    """Write ``df`` as a new complete version of the table at ``path``.

    Of the versions written in this run, those older than the newest ``keep``
    complete ones are removed afterwards.
    """
    target = new_version_path(path)
    writer = df.write.mode("errorifexists").option("compression", CODEC).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    _keep_newest(df.sparkSession, path, target, keep)
    return target


def _keep_newest(spark: SparkSession, path: str, written: str, keep: int) -> None:
    _own_versions.add(written)
    for old in _own_versions.intersection(table_versions(spark, path)[:-max(1, keep)]):
        remove_own_folder(spark, old)
        _own_versions.discard(old)


def write_documents(docs: DataFrame, path: str, keep: int = KEPT_VERSIONS) -> str:
    """Write each ``(name, document)`` row to its own file ``<name>.json`` in a new version of the set at ``path``.

    The version counts as complete only once all files lie in their places.
    """
    spark = docs.sparkSession
    target = new_version_path(path)
    staging = f"{target}/_staging"
    docs.select("name", "document").repartition("name").write.partitionBy("name").text(staging)
    hpath, fs = _fs(spark, target)
    child = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in sub_folders(spark, staging, "name="):
        for part in fs.globStatus(child(f"{staging}/{folder}/part-*")):
            if not fs.rename(part.getPath(), child(hpath, f"{folder.split('=', 1)[1]}.json")):
                raise OSError(f"cannot put {folder} into {target}")
    remove_own_folder(spark, staging)
    fs.create(child(hpath, SUCCESS_MARKER)).close()
    _keep_newest(spark, path, target, keep)
    return target


def open_documents(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete set of documents at ``path``, as ``(name, document)`` rows."""
    files = spark.read.text(f"{latest_version(spark, path)}/*.json", wholetext=True)
    return files.select(F.regexp_replace("_metadata.file_name", r"\.json$", "").alias("name"),
                        F.regexp_replace("value", r"\n\z", "").alias("document"))


def sub_folders(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Names of the folders in ``path`` that start with ``prefix``."""
    hpath, fs = _fs(spark, path)
    found = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(name for name in found if name.startswith(prefix))


def table_versions(spark: SparkSession, path: str) -> list[str]:
    """Paths of the complete versions of the table, oldest first."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    complete = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), SUCCESS_MARKER)):
                complete.append(name)
    return [f"{path.rstrip('/')}/{name}" for name in sorted(complete)]


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Path of the newest complete version of the table, or None."""
    return max(table_versions(spark, path), default=None)


def open_table(spark: SparkSession, path: str, earlier: int = 0) -> DataFrame:
    """Read the newest complete version of the table at ``path``, or one so many versions ``earlier``.

    ``path`` may also name one version, for jobs that must not mix two.
    """
    if path.rstrip("/").rsplit("/", 1)[-1].startswith(VERSION_PREFIX):
        return spark.read.parquet(path)
    versions = table_versions(spark, path)
    if len(versions) <= earlier:
        raise FileNotFoundError(f"{path} has {len(versions)} complete versions; {earlier + 1} are needed")
    return spark.read.parquet(versions[-1 - earlier])


def open_base(spark: SparkSession, path: str, view: str = "analytics_base") -> DataFrame:
    """Open the stored fact table and register it as a temporary view."""
    df = open_table(spark, path)
    df.createOrReplaceTempView(view)
    return df


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this process created earlier in the same run."""
    hpath, fs = _fs(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
