"""Map regions from GeoJSON.

A GeoJSON FeatureCollection is a single JSON document, so each file is read by
one task; a region map is small and fixed.  Geometry is kept as its JSON text,
so Polygon and MultiPolygon features share one column and coordinates keep
their digits exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURE_COLLECTION_SCHEMA = (
    "type STRING, features ARRAY<STRUCT<type: STRING, id: BIGINT, "
    "properties: MAP<STRING, STRING>, geometry: STRING>>"
)


def read_regions(spark: SparkSession, path: str, key: str = "sigla",
                 name_key: str = "name") -> DataFrame:
    """Region table ``(feature_id, region_code, region_name, geometry_type, geometry)``."""
    collection = spark.read.schema(FEATURE_COLLECTION_SCHEMA).json(path, multiLine=True)
    features = collection.select(F.inline("features"))
    return features.select(
        F.col("id").alias("feature_id"),
        F.col("properties").getItem(key).alias("region_code"),
        F.col("properties").getItem(name_key).alias("region_name"),
        F.get_json_object("geometry", "$.type").alias("geometry_type"),
        F.col("geometry"),
    )
