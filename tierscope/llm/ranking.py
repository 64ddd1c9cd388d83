"""The leading rows of each key, within a task and over all of them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Parts in which a key is ranked before its leading rows meet in one place.
PARTS = 64


def leading(key: np.ndarray, score: np.ndarray, row_id: np.ndarray, most: int) -> np.ndarray:
    """Indexes of the ``most`` rows of each key with the highest score, equal ones by ascending id."""
    order = np.lexsort((row_id, -score, key))
    key = key[order]
    return order[np.arange(len(key)) - np.searchsorted(key, key) < most]


def leading_rows(found: DataFrame, key: str, score: str, row_id: str, most: int) -> DataFrame:
    """The same over a whole table, with their ``rank`` from 1.

    Each key is first ranked in parts, so no task gets more than ``most`` rows
    of every part, however many tasks found some.
    """
    order = [F.col(score).desc(), F.col(row_id)]
    parts = Window.partitionBy(key, F.pmod(F.xxhash64(row_id), F.lit(PARTS))).orderBy(*order)
    return (
        found.withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= most)
        .withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order))).where(F.col("rank") <= most)
    )
