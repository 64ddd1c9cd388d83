"""Folding late payments into the stored fact table.

Payments keep landing after a build.  Instead of rebuilding, the new rows
are merged in by key ``(order_id, payment_seq)``: a key already stored is
left as it is, a new key is inserted, and repeats add nothing.  Only the
persons the new rows touch get their features recomputed; their amounts are
read back from the table by a semi-join on the touched persons, and the whole
rows are shuffled once, to meet the new features.  Running the same merge again inserts
nothing and leaves the same rows.

A fact table stored in parts by person (:func:`store_facts`) keeps all parts
that no new row falls into (:func:`merge_into_parts`).  A fact table stored as
one piece, as the build leaves it, is written anew
(:func:`merge_late_payments`).

If the table labels its rows with segments, touched persons are labelled anew
by the centroids that the build stored beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.functions.ids import pack_ids, unpack_ids
from tierscope.operators.features import customer_features
from tierscope.operators.kmeans import nearest
from tierscope.schemas import JOINED_COLUMNS
from tierscope.session import checkpointed
from tierscope.sources.parts import PART, part_of, read_parts, write_parts
from tierscope.sources.store import open_table, write_table

KEY = ["order_id", "payment_seq"]
PERSON = "customer_unique_id"
# Parts of a stored fact table.  More parts leave more of it in place; fewer make larger files.
FACT_PARTS = 256


def new_rows(stored: DataFrame, new_base: DataFrame) -> DataFrame:
    """The new base rows whose key is not stored yet, each once.

    A delivery is small beside the table, so the stored keys are first cut to those it names.
    Both joins need its rows, which are joined from the extracts only once.
    """
    delivered = checkpointed(pack_ids(new_base.select(*JOINED_COLUMNS)).dropDuplicates(KEY))
    known = pack_ids(stored.select(*KEY)).join(delivered.select(*KEY), on=KEY, how="left_semi")
    return checkpointed(unpack_ids(delivered.join(known, on=KEY, how="left_anti").select(*JOINED_COLUMNS)))


def merged_rows(stored: DataFrame, fresh: DataFrame, segments: DataFrame | None = None) -> DataFrame:
    """Stored rows plus ``fresh`` ones, which are not stored yet, with the features of touched persons recomputed.

    ``segments`` has the ``cluster``, ``centroid_count`` and
    ``centroid_spend`` by which rows are labelled; it is needed if ``stored``
    has a ``cluster`` column.
    """
    labelled = "cluster" in stored.columns
    if labelled and segments is None:
        raise ValueError("the stored table labels its rows, so the merge needs its segments")
    added = {"total_transaction_customer": "long", "total_payment_customer": "decimal(28,2)", **({"cluster": "int"} if labelled else {})}
    touched = checkpointed(fresh.where(F.col(PERSON).isNotNull()).select(PERSON).distinct())
    amounts = pack_ids(stored.select(PERSON, "payment_value")).join(pack_ids(touched), on=PERSON, how="left_semi").unionByName(
        pack_ids(fresh.select(PERSON, "payment_value")))
    features = customer_features(amounts)
    if labelled:
        centroids = segments.orderBy("cluster").collect()  # one row for each segment
        best = nearest([(c.centroid_count, c.centroid_spend) for c in centroids],
                       F.col("total_transaction_customer").cast("double"),
                       F.col("total_payment_customer").cast("double")).getField("i")
        names = F.array(*[F.lit(c.cluster) for c in centroids])
        features = features.withColumn("cluster", F.element_at(names, best + 1).cast("int"))
    # Rows meet the new features in one join: those of other persons keep what they have.
    rows = stored.select(*JOINED_COLUMNS, *added).unionByName(
        fresh.select(*JOINED_COLUMNS, *[F.lit(None).cast(t).alias(c) for c, t in added.items()]))
    renewed = features.select(PERSON, F.struct(*added).alias("renewed"))
    return unpack_ids(pack_ids(rows).join(renewed, on=PERSON, how="left").select(*JOINED_COLUMNS, *[
        F.when(F.col("renewed").isNotNull(), F.col(f"renewed.{c}")).otherwise(F.col(c)).alias(c) for c in added]))


def merge_late_payments(spark: SparkSession, table_path: str, new_base: DataFrame,
                        segments_path: str | None = None) -> str:
    """Merge new base rows into the stored table; returns the new version's path.

    ``segments_path`` is the folder of centroids that the build stored.
    """
    segments = open_table(spark, segments_path) if segments_path else None
    stored = open_table(spark, table_path)
    return write_table(merged_rows(stored, new_rows(stored, new_base), segments), table_path)


def _in_parts(facts: DataFrame, parts: int) -> DataFrame:
    """Number the part of each row: by person, or by order where the person is unknown."""
    return facts.withColumn(PART, part_of(F.coalesce(PERSON, "order_id"), parts))


def store_facts(facts: DataFrame, table_path: str, parts: int = FACT_PARTS) -> None:
    """Store a new fact table in parts.  ``parts`` must stay the same for the life of the table."""
    write_parts(_in_parts(facts, parts), table_path)


def merge_into_parts(spark: SparkSession, table_path: str, new_base: DataFrame, parts: int = FACT_PARTS,
                     segments: DataFrame | None = None) -> None:
    """Merge new base rows into a fact table stored in parts, rewriting only the parts that they fall into."""
    fresh = new_rows(read_parts(spark, table_path), new_base)
    touched = [r[PART] for r in _in_parts(fresh, parts).select(PART).distinct().collect()]  # at most ``parts`` numbers
    if touched:
        held = read_parts(spark, table_path, touched)
        write_parts(_in_parts(merged_rows(held, fresh, segments), parts), table_path)
