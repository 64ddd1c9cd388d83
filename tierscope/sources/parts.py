"""Keyed tables in parts: replacing rows rewrites only the parts that hold them.

A row's part follows from the hash of its key.  Changed parts are written to
a new folder; then a short list of where every part now lies becomes the
table's newest version (see :mod:`tierscope.sources.store`).  So untouched
parts stay where they are, a reader never sees half of an update, and making
the same update again leaves the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.functions.ids import pack_ids, unpack_ids
from tierscope.sources.store import (
    CODEC,
    KEPT_VERSIONS,
    open_table,
    remove_own_folder,
    sub_folders,
    table_versions,
    write_table,
)

PART = "part"
# Folders that this process wrote and has not removed, by table.
_own_folders: dict[str, set[str]] = {}


def part_folders(spark: SparkSession, path: str) -> dict[int, str]:
    """Where each part of the table lies; empty before the first update."""
    if not table_versions(spark, path):
        return {}
    return {r.part: r.folder for r in open_table(spark, path).collect()}  # one row for each part


def read_parts(spark: SparkSession, path: str, numbers: list[int] | None = None) -> DataFrame:
    """All rows of the table, or those of the parts with these ``numbers``."""
    places = part_folders(spark, path)
    wanted = [places[n] for n in (places if numbers is None else numbers) if n in places]
    if not wanted:
        return spark.read.parquet(*places.values()).where(F.lit(False))
    return spark.read.parquet(*wanted)


def part_of(key: Column | str, parts: int) -> Column:
    """The number of the part that holds ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def write_parts(rows: DataFrame, path: str) -> None:
    """Make ``rows`` the whole content of the parts that their column ``part`` names.

    Other parts stay as they are.  A part may hold a key with many rows, so
    large parts are written by several tasks.
    """
    _store(unpack_ids(pack_ids(rows).hint("rebalance", F.col(PART))), path)


def _store(rows: DataFrame, path: str) -> None:
    """Write parts whose rows already lie together, then list where every part now is."""
    spark = rows.sparkSession
    places = part_folders(spark, path)
    folder = f"{path.rstrip('/')}/parts-{uuid.uuid4().hex}"
    rows.write.option("compression", CODEC).partitionBy(PART).parquet(folder)
    written = sub_folders(spark, folder, f"{PART}=")
    if not written and not places:  # a table without rows still has columns
        rows.drop(PART).write.parquet(f"{folder}/{PART}=0")
        written = [f"{PART}=0"]
    places |= {int(name.split("=")[1]): f"{folder}/{name}" for name in written}
    write_table(spark.createDataFrame(sorted(places.items()), "part INT, folder STRING").coalesce(1), path)
    _remove_replaced(spark, path, folder)


def replace_rows(rows: DataFrame, path: str, key: str, parts: int) -> None:
    """Put ``rows``, one for each value of ``key``, in place of the stored rows with the same keys.

    ``parts`` must stay the same for the life of a table.  New and stored rows
    are shuffled once, by part: streams run without adaptive execution, where
    a rebalancing hint does nothing and every task would write to every part.
    """
    spark = rows.sparkSession
    part = part_of(key, parts)
    rows = pack_ids(rows.withColumn(PART, part)).persist()
    touched = [r.part for r in rows.select(PART).distinct().collect()]  # at most ``parts`` numbers
    if not part_folders(spark, path):
        _store(unpack_ids(rows.repartition(PART)), path)
    elif touched:
        stored = pack_ids(read_parts(spark, path, touched).withColumn(PART, part))
        both = rows.withColumn("_new", F.lit(1)).unionByName(stored.withColumn("_new", F.lit(0))).repartition(PART)
        newest = both.groupBy(PART, key).agg(*[F.max_by(c, "_new").alias(c) for c in rows.columns if c not in (PART, key)])
        _store(unpack_ids(newest.select(*rows.columns)), path)
    rows.unpersist()


def _remove_replaced(spark: SparkSession, path: str, newest: str) -> None:
    """Remove folders written in this run that none of the kept versions lists."""
    own = _own_folders.setdefault(path, set())
    own.add(newest)
    if len(own) > KEPT_VERSIONS:
        lists = spark.read.parquet(*table_versions(spark, path)[-KEPT_VERSIONS:])
        used = {r.folder.rsplit("/", 1)[0] for r in lists.distinct().collect()}
        for folder in own - used:
            remove_own_folder(spark, folder)
        own &= used
