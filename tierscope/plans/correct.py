"""Bringing a stored fact table in line with corrected sources.

Sources are corrected after a build: amounts and accounts change, payments are
withdrawn or appear.  The corrected rows become the table's new version, and
every base row that differs from the stored one is recorded beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.functions.ids import pack_ids, unpack_ids
from tierscope.operators.features import with_features
from tierscope.schemas import JOINED_COLUMNS
from tierscope.session import checkpointed
from tierscope.sources.store import open_table, write_table

KEY = ["order_id", "payment_seq"]


def changed_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row for each payment that was inserted, deleted or updated between two sets of base rows.

    Any source column counts; nulls are equal.  Amount and state are given
    before and after, null where there is no row.
    """
    def side(rows: DataFrame, name: str) -> DataFrame:
        # One hash for each row keeps the wide columns out of the join; it skips nulls, so they are told apart by flags.
        row = F.xxhash64(*JOINED_COLUMNS, *[F.isnull(c) for c in JOINED_COLUMNS])
        return pack_ids(rows.select(*KEY, row.alias(f"{name}_row"),
                           F.col("payment_value").alias(f"{name}_value"), F.col("customer_state").alias(f"{name}_state")))

    both = side(old, "old").join(side(new, "new"), KEY, "full")
    change = (F.when(F.col("old_row").isNull(), "inserted").when(F.col("new_row").isNull(), "deleted")
              .when(F.col("old_row") != F.col("new_row"), "updated"))
    return unpack_ids(both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *KEY, "change", "old_value", "new_value", "old_state", "new_state"))


def correct_fact_table(spark: SparkSession, table_path: str, new_base: DataFrame, changes_path: str) -> None:
    """Replace the stored fact table by the corrected base rows with new person features.

    What changed is stored first, as a new version of the table at
    ``changes_path``.  After a stop between the two, a rerun records the same
    changes again and then corrects the table.  The table must be one that
    carries no segments, since those would have to be fitted anew.
    """
    stored = open_table(spark, table_path)
    if "cluster" in stored.columns:
        raise ValueError("the stored table labels its rows; build it again instead")
    base = checkpointed(new_base)
    write_table(changed_rows(stored, base), changes_path)
    write_table(with_features(base), table_path)
