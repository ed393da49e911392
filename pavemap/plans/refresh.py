"""Jobs that bring stored predictions up to date, and their reference SQL (DuckDB)."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavemap.functions.globs import CURRENT_PREDICTIONS
from pavemap.operators import refresh
from pavemap.operators.enrich import covered_countries, fuse, predictions_by_country
from pavemap.operators.location import match_by_location
from pavemap.operators.quality import element_latest_version
from pavemap.plans.enrichment import road_table, staged
from pavemap.plans.profiles import ELEMENT_LATEST_VERSION_SQL, _classify
from pavemap.plans.workspace import job_dir
from pavemap.sinks.tables import materialize, write_table
from pavemap.sources.predictions import select_version
from pavemap.sources.tables import Tables

PREDICTION_LABEL_REFRESH_SQL = f"""
WITH e AS (SELECT osm_id AS element_id, updated_at, tags['highway'] AS hw, tags['surface'] AS sf,
                  {_classify("tags['surface']")} AS cls
           FROM ({ELEMENT_LATEST_VERSION_SQL}))
SELECT osm_id, source_file, element_id IS NOT NULL AS refreshed,
       CASE WHEN element_id IS NULL THEN osm_tags_highway ELSE hw END AS osm_tags_highway,
       CASE WHEN element_id IS NULL THEN osm_tags_surface ELSE sf END AS osm_tags_surface,
       CASE WHEN element_id IS NULL THEN osm_surface_class ELSE cls END AS osm_surface_class,
       pred_class,
       CASE WHEN element_id IS NULL THEN combined_surface_osm_priority ELSE COALESCE(cls, pred_class) END
           AS combined_surface_osm_priority,
       CASE WHEN element_id IS NULL THEN combined_surface_DL_priority ELSE COALESCE(pred_class, cls) END
           AS combined_surface_DL_priority,
       CASE WHEN element_id IS NULL THEN changeset_timestamp ELSE updated_at END AS changeset_timestamp
FROM surface_predictions LEFT JOIN e ON osm_id = element_id AND updated_at >= changeset_timestamp
WHERE source_file GLOB '{CURRENT_PREDICTIONS}'"""


def prediction_label_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current predictions with tags and classes of the latest OSM snapshot; return the refreshed columns."""
    t = Tables(spark, data_dir)
    rows = refresh.refresh_labels(select_version(t.surface_predictions), element_latest_version(t.osm_elements))
    stored = materialize(rows, os.path.join(job_dir(spark, "prediction_label_refresh", data_dir), "predictions"))
    return stored.select("osm_id", "source_file", "refreshed", "osm_tags_highway", "osm_tags_surface",
                         "osm_surface_class", "pred_class", "combined_surface_osm_priority",
                         "combined_surface_DL_priority", "changeset_timestamp")


def prediction_length_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current predictions with missing lengths measured from the geometry; return the repaired rows."""
    current = select_version(Tables(spark, data_dir).surface_predictions)
    write_table(refresh.repair_lengths(current),
                os.path.join(job_dir(spark, "prediction_length_repair", data_dir), "predictions"))
    return refresh.repair_lengths(refresh.needs_length(current)).select("osm_id", "source_file", "country", "length")


def road_location_match(spark: SparkSession, data_dir: str, limit: float = 10.0) -> DataFrame:
    """Give roads whose id finds no prediction the values of the nearest one within `limit` metres.

    Writes the enriched rows of these roads and returns which prediction each of them got.
    """
    current = staged(spark, data_dir)
    predictions = predictions_by_country(current, keep_unidentified=True, also=["geometry"])
    known = predictions.where("p_id is not null").select(F.col("p_country").alias("country"), F.col("p_id").alias("_key"))
    # Roads without an id get keys of their own, so that they don't gather in one task.
    roads = road_table(spark, data_dir).dropDuplicates(["source_file", "fid"]).withColumn(
        "_key", F.coalesce("road_id", -1 - F.abs(F.hash("source_file", "fid").cast("long")))).join(
        known.distinct(), ["country", "_key"], "left_anti").drop("_key")
    found = fuse(match_by_location(roads, predictions, limit), covered_countries(current),
                 also=[F.col("p_osm_id_original").alias("prediction_osm_id")])
    rows = materialize(found, os.path.join(job_dir(spark, "road_location_match", data_dir), "enriched"))
    return rows.select("source_file", "fid", "country", "road_osm_id", "prediction_osm_id")
