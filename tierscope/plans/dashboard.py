"""Publishing the dashboard: one build, and a file for every document it loads.

All documents come from the same stored version of the fact table, so the
dashboard never mixes two builds.  They form one set that readers see only
when it is complete; a failed run leaves the earlier set as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierscope.operators.features import customer_features
from tierscope.operators.kmeans import elbow_rows, person_points
from tierscope.plans import endpoints
from tierscope.plans.build import build_analytics_base
from tierscope.session import checkpointed
from tierscope.sources.extracts import Extracts
from tierscope.sources.records import JSON_OPTIONS
from tierscope.sources.store import open_table, write_documents

DOCUMENTS = "documents"


def _json_list(items: Column) -> Column:
    return F.concat(F.lit("["), F.concat_ws(",", F.collect_list(items)), F.lit("]"))


def regions_document(shapes: DataFrame) -> DataFrame:
    """The map as one GeoJSON FeatureCollection; coordinates keep their digits.

    A map is one document by its format, and its size is that of the map, not of the sales.
    """
    def opened(*fields: Column) -> Column:
        """A JSON object without its closing brace, so that a member can follow."""
        return F.regexp_replace(F.to_json(F.struct(*fields), JSON_OPTIONS), r"\}$", "")

    head = opened(F.lit("Feature").alias("type"), F.col("feature_id").alias("id"),
                  F.struct("properties.sigla", "properties.name").alias("properties"))
    feature = F.concat(head, F.lit(',"geometry":'), opened(F.col("geometry.type").alias("type")),
                       F.lit(',"coordinates":'), F.coalesce("geometry.coordinates", F.lit("null")), F.lit("}}"))
    return shapes.agg(F.concat(F.lit('{"type":"FeatureCollection","features":'), _json_list(feature),
                               F.lit("}")).alias("document"))


def dashboard_documents(spark: SparkSession, fact_version: str, shapes: DataFrame) -> DataFrame:
    """``(name, document)`` for everything the dashboard loads, from one version of the fact table."""
    features = customer_features(open_table(spark, fact_version))
    elbow = elbow_rows(checkpointed(person_points(features)))
    documents = {
        "kpi": endpoints.kpi_document(spark, fact_version),
        "elbow": endpoints.elbow_document(spark, elbow),
        # At most the sample size and one record for each state.
        "clusters": endpoints.scatter_records(spark, fact_version).agg(_json_list(F.col("record")).alias("document")),
        "geospatial": endpoints.geospatial_records(spark, fact_version).agg(_json_list(F.col("record")).alias("document")),
        "regions": regions_document(shapes),
    }
    named = [d.select(F.lit(name).alias("name"), "document") for name, d in documents.items()]
    together = named[0]
    for d in named[1:]:
        together = together.unionByName(d)
    return together


def publish_dashboard(spark: SparkSession, extracts: Extracts, shapes: DataFrame, out_path: str) -> str:
    """Build the fact table under ``out_path`` and publish its documents; returns the path of their set."""
    built = build_analytics_base(spark, extracts, out_path, method="exact")
    path = f"{out_path.rstrip('/')}/{DOCUMENTS}"
    write_documents(dashboard_documents(spark, built.fact_version, shapes), path)
    return path
