"""Result rows as JSON text, the form the dashboard's API serves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Write null fields as JSON null instead of leaving the key out.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def to_json_records(df: DataFrame, column: str = "record") -> DataFrame:
    """One JSON object per row, with every column as a key, nulls kept."""
    return df.select(F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias(column))


def to_json_document(row: DataFrame, column: str = "document") -> DataFrame:
    """A one-row frame as one JSON document (nested lists and structs kept)."""
    return to_json_records(row, column)


def write_json_records(df: DataFrame, path: str) -> None:
    """Write rows as JSON lines, keeping null fields."""
    df.write.mode("errorifexists").options(**JSON_OPTIONS).json(path)
