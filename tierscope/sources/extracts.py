"""Reading the three order extracts with declared schemas.

Extracts arrive as Parquet or as headed CSV text.  Either way they are read
with the schemas of :mod:`tierscope.schemas`, never with inferred types, and a
missing required column stops the job before anything is joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierscope import schemas

# Unquoted CSV tokens that stand for a missing value, besides an empty field.
CSV_NULL_TOKENS = ("NA", "NULL", "NaN")
# Steps over quoted fields (kept as group 1) and finds null tokens outside them.
UNQUOTED_NULLS = r'("[^"]*+(?:""[^"]*+)*+")|(?<=^|,)(?:' + "|".join(CSV_NULL_TOKENS) + r")(?=,|$)"


class SchemaError(ValueError):
    """An extract lacks a column the jobs need, or carries it in the wrong type."""


@dataclass(frozen=True)
class Extracts:
    """The three source tables of one build."""

    shoppers: DataFrame
    purchases: DataFrame
    payments: DataFrame


def type_name(data_type: T.DataType) -> str:
    """SQL-style upper-case name of a Spark type, e.g. ``DECIMAL(18,2)``."""
    return data_type.simpleString().upper()


def required_column_checks(found: dict[str, dict[str, T.DataType]]) -> list[tuple]:
    """(source, column, expected, found, ok) for every required column.

    ``found`` maps each source name to its columns and types as read.  Names
    match exactly, case included; extra columns are ignored.
    """
    rows = []
    for source, columns in schemas.REQUIRED.items():
        present = found.get(source, {})
        for name, expected in columns:
            actual = present.get(name)
            actual_name = type_name(actual) if actual is not None else None
            rows.append((source, name, expected, actual_name, actual_name == expected))
    return rows


def check_required(found: dict[str, dict[str, T.DataType]]) -> None:
    """Raise :class:`SchemaError` listing every required column that is not ok."""
    bad = [r for r in required_column_checks(found) if not r[4]]
    if bad:
        detail = ", ".join(f"{s}.{c} (expected {e}, found {f})" for s, c, e, f, _ in bad)
        raise SchemaError(f"source columns not usable: {detail}")


def file_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> dict[str, T.DataType]:
    """Columns and types stored in an extract; reads file metadata only."""
    if fmt == "parquet":
        schema = spark.read.parquet(path).schema
        return {f.name: f.dataType for f in schema.fields}
    if fmt == "csv":
        # Only the header line is read; every CSV field is text until typed.
        header = spark.read.option("header", True).option("inferSchema", False).csv(path).columns
        return {name: T.StringType() for name in header}
    raise ValueError(f"unsupported extract format: {fmt}")


def _typed_for_check(source: str, columns: dict[str, T.DataType], fmt: str) -> dict[str, T.DataType]:
    """For CSV, a present column counts as having its declared type."""
    if fmt != "csv":
        return columns
    declared = {f.name: f.dataType for f in schemas.EXTRACTS[source].fields}
    return {name: declared.get(name, t) for name, t in columns.items()}


def validate_sources(spark: SparkSession, paths: dict[str, str], fmt: str = "parquet") -> DataFrame:
    """One row per required column: (source, column_name, expected_type, found_type, ok)."""
    found = {s: _typed_for_check(s, file_columns(spark, p, fmt), fmt) for s, p in paths.items()}
    rows = required_column_checks(found)
    schema = "source STRING, column_name STRING, expected_type STRING, found_type STRING, ok BOOLEAN"
    return spark.createDataFrame(rows, schema)


def read_parquet_extract(spark: SparkSession, path: str, source: str) -> DataFrame:
    """Read one Parquet extract with its declared schema."""
    return spark.read.schema(schemas.EXTRACTS[source]).parquet(path)


def _csv_value(text: Column, data_type: T.DataType) -> Column:
    """Turn one CSV text field into its declared type.

    Times may come with or without fractions of a second and are taken as
    they stand.  Decimals parse from their digits, never through a float.
    """
    return text if isinstance(data_type, T.StringType) else text.cast(data_type)


def read_csv_extract(spark: SparkSession, path: str, source: str, multiline: bool = False) -> DataFrame:
    """Read one headed CSV extract with its declared schema.

    ``"`` is both quote and escape.  Unquoted, an empty field and the tokens
    NA, NULL and NaN are null; quoted, they are text.  Text keeps its spaces
    and Unicode form byte for byte.  Columns are matched by header name; a
    missing declared column raises :class:`SchemaError`.

    Large files are split across tasks.  Set ``multiline`` when quoted fields
    may hold line breaks; each file is then read whole by one task, and null
    tokens count as null in quotes too.
    """
    declared = schemas.EXTRACTS[source]
    header = file_columns(spark, path, "csv")
    missing = [f.name for f in declared.fields if f.name not in header]
    if missing:
        raise SchemaError(f"{source} extract at {path} lacks columns: {', '.join(missing)}")
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n in header])
    options = {"quote": '"', "escape": '"', "nullValue": "\u0000", "mode": "FAILFAST"}
    if multiline:
        raw = (spark.read.schema(text_schema).options(**options, header=True, multiLine=True, enforceSchema=False)
               .csv(path))
        raw = raw.select(*[F.when(~F.col(n).isin(*CSV_NULL_TOKENS), F.col(n)).alias(n) for n in header])
    else:
        lines = spark.read.text(path).where((F.col("value") != "") & ~_is_header(header))
        bare = F.regexp_replace("value", UNQUOTED_NULLS, "$1")
        fields = ", ".join(f"`{name}` STRING" for name in header)
        raw = lines.select(F.from_csv(bare, fields, options).alias("row")).select("row.*")
    return raw.select(*[_csv_value(F.col(f.name), f.dataType).alias(f.name) for f in declared.fields])


def _is_header(names: list[str]) -> Column:
    """Every file of an extract begins with the header line, quoted or not."""
    return F.replace(F.regexp_replace("value", "^\ufeff", ""), F.lit('"'), F.lit("")) == ",".join(names)


def load_extracts(spark: SparkSession, folder: str, fmt: str = "parquet",
                  validate: bool = True) -> Extracts:
    """Read ``shoppers``, ``purchases`` and ``payments`` from one folder.

    Files are named ``<source>.parquet`` or ``<source>.csv``.  With
    ``validate`` the required columns are checked first and a bad source
    stops the job.
    """
    paths = {s: f"{folder.rstrip('/')}/{s}.{fmt}" for s in schemas.EXTRACTS}
    if validate:
        found = {s: _typed_for_check(s, file_columns(spark, p, fmt), fmt) for s, p in paths.items()}
        check_required(found)
    reader = read_parquet_extract if fmt == "parquet" else read_csv_extract
    return Extracts(**{s: reader(spark, p, s) for s, p in paths.items()})


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a dimension table (``state_groups``, ``state_shapes``) stored as Parquet."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
