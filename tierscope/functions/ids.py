"""Ids as bytes, so that shuffles of whole rows move half as much.

Marketplace exports name orders, accounts and persons by 32 hexadecimal
digits.  These fit into 16 bytes, while Spark's shuffles hardly compress them
as text.  Any other text is an id too and comes back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ("order_id", "customer_id", "customer_unique_id")
DIGITS = r"^[0-9a-f]{32}\z"
BYTES = 16
# Bytes after an id of any other form, so that it is always longer than 16.
MARK = bytearray(BYTES + 1)


def packed(name: str) -> Column:
    """The id in column ``name`` as bytes; equal ids have equal bytes, different ones never do."""
    text = F.col(name)
    return F.when(text.rlike(DIGITS), F.unhex(text)).otherwise(F.concat(text.cast("binary"), F.lit(MARK))).alias(name)


def unpacked(name: str) -> Column:
    """The text of an id that :func:`packed` made."""
    found = F.col(name)
    text = F.substr(found, F.lit(1), F.length(found) - len(MARK)).cast("string")
    return F.when(F.length(found) == BYTES, F.lower(F.hex(found))).otherwise(text)


def pack_ids(df: DataFrame) -> DataFrame:
    """``df`` with its id columns as bytes, for joins and the removal of repeats."""
    return df.select(*[packed(c) if c in ID_COLUMNS else F.col(c) for c in df.columns])


def unpack_ids(df: DataFrame) -> DataFrame:
    """``df`` with the id columns as text again."""
    return df.select(*[unpacked(c).alias(c) if c in ID_COLUMNS else F.col(c) for c in df.columns])
