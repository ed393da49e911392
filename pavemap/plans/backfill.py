"""Backfill jobs and the world tables that combine exports with backfilled countries."""

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavemap.functions.globs import ALL_PREDICTIONS, CURRENT_PREDICTIONS
from pavemap.operators.backfill import (BACKFILL_COLUMNS, DEFAULT_MAPPING, USA_MAPPING, backfill_rows,
                                        mapping_frame)
from pavemap.operators.enrich import ENRICHED_COLUMNS
from pavemap.operators.stats import metric_aggs
from pavemap.plans.enrichment import ENRICHED_ROADS_SQL, enriched, staged_predictions_sql
from pavemap.plans.workspace import job_dir
from pavemap.sinks.files import export_run
from pavemap.sinks.tables import materialize, read_back, write_single_csv, write_table
from pavemap.sources.predictions import stage_predictions
from pavemap.sources.tables import Tables

# --- reference SQL (DuckDB) -------------------------------------------------


def backfill_sql(mapping: dict, name_regex: str) -> str:
    values = ", ".join(f"('{k}', '{v}')" for k, v in sorted(mapping.items()))
    return f"""
WITH m(a2, code) AS (VALUES {values}),
s AS ({staged_predictions_sql(name_regex)}),
p AS (SELECT s.*, m.code FROM s JOIN m ON s.country_iso_a2 = m.a2)
SELECT p.code AS country, continent, country_iso_a2, country_iso_a3, urban, urban_area, p.osm_id,
       e.osm_type, osm_tags_highway AS highway, osm_tags_surface AS surface,
       e.tags['smoothness'] AS smoothness, osm_surface_class, pred_class, pred_label,
       combined_surface_osm_priority, combined_surface_DL_priority, osm_changeset_timestamp,
       DL_mean_timestamp AS dl_mean_timestamp, osm_length, predicted_length, n_of_predictions_used,
       e.tags['name'] AS name, e.tags['width'] AS width, e.tags['lanes'] AS lanes,
       e.tags['oneway'] AS oneway, e.tags['bridge'] AS bridge, e.tags['layer'] AS layer,
       e.tags['source'] AS source, p.geometry
FROM p LEFT JOIN osm_elements e
  ON e.osm_id = p.osm_id_original AND e.osm_id = 'way/' || CAST(p.osm_id AS VARCHAR)"""


BACKFILL_ROADS_SQL = backfill_sql(DEFAULT_MAPPING, r"^predictions_updated_[^/]*\.parquet$")
BACKFILL_USA_SQL = backfill_sql(USA_MAPPING, r"^predictions_[^/]*\.parquet$")

_WORLD_ROWS_SQL = f"""
SELECT *, 'export' AS origin FROM ({ENRICHED_ROADS_SQL})
UNION ALL BY NAME
SELECT * RENAME (dl_mean_timestamp AS DL_mean_timestamp), 'backfill' AS origin FROM ({BACKFILL_ROADS_SQL})
UNION ALL BY NAME
SELECT * RENAME (dl_mean_timestamp AS DL_mean_timestamp), 'backfill' AS origin FROM ({BACKFILL_USA_SQL})"""

WORLD_ROAD_TABLE_SQL = _WORLD_ROWS_SQL

WORLD_SURFACE_REPORT_SQL = f"""
WITH e AS ({_WORLD_ROWS_SQL})
SELECT lower(country) AS country,
       COALESCE(SUM(osm_length), 0.0) / 1000 AS total_road_length,
       COALESCE(SUM(CASE WHEN combined_surface_DL_priority = 'unpaved' THEN osm_length END), 0.0) / 1000 AS total_unpaved_length,
       COALESCE(SUM(CASE WHEN combined_surface_DL_priority = 'paved' THEN osm_length END), 0.0) / 1000 AS total_paved_length,
       COALESCE(SUM(CASE WHEN combined_surface_DL_priority IS NULL THEN osm_length END), 0.0) / 1000 AS total_missing_length,
       COALESCE(SUM(CASE WHEN surface IS NULL AND (isfinite(predicted_length) OR isinf(predicted_length)) THEN predicted_length END), 0.0) / 1000 AS provided_length,
       origin
FROM e GROUP BY lower(country), origin"""


BACKFILL_EXPORTS_SQL = f"""
SELECT lower(country) AS country, format, 'pavemap_' || lower(country) || '_roadsurface_lines.' || format AS file_name,
       COUNT(*) AS features
FROM (SELECT country FROM ({BACKFILL_ROADS_SQL}) UNION ALL SELECT country FROM ({BACKFILL_USA_SQL})),
     (VALUES ('geojson'), ('gpkg')) AS formats(format)
GROUP BY country, format"""


# --- plans -------------------------------------------------------------------

def backfilled(spark: SparkSession, data_dir: str, mapping: dict = None,
               glob: str = CURRENT_PREDICTIONS) -> DataFrame:
    """Backfill rows for the mapped countries (no side outputs)."""
    t = Tables(spark, data_dir)
    staged = stage_predictions(t.surface_predictions, glob)
    return backfill_rows(staged, t.osm_elements, mapping_frame(spark, mapping or DEFAULT_MAPPING))


def export_backfill(rows: DataFrame, out_dir: str, prefix: str) -> DataFrame:
    """Write each country's rows as a GeoJSON and a GeoPackage file; return (country, format, file_name, features)."""
    from pavemap.sinks.geojson import export_countries
    from pavemap.sinks.geopackage import export_geopackages

    props = [c for c in BACKFILL_COLUMNS if c not in ("country", "geometry")]
    with export_run(os.path.join(out_dir, "geojson")) as lines, export_run(os.path.join(out_dir, "gpkg")) as packages:
        written = {
            "geojson": export_countries(rows, lines, prefix, zipped=False, prop_cols=props, decimals=None),
            "gpkg": export_geopackages(rows, packages, prefix, zipped=False, prop_cols=props),
        }
    return reduce(DataFrame.unionByName, [
        files.select("country", F.lit(kind).alias("format"), "file_name", "features") for kind, files in written.items()])


def run_backfill(spark: SparkSession, data_dir: str, out_dir: str, mapping: dict, glob: str,
                 prefix: str = "pavemap") -> DataFrame:
    """Write the backfill table and per-country GeoJSON and GeoPackage files."""
    plan = backfilled(spark, data_dir, mapping, glob)
    path = os.path.join(out_dir, "table")
    write_table(plan, path, partition_by=["country"])
    result = read_back(spark, path, plan)
    export_backfill(result, out_dir, prefix)
    return result


def backfill_exports(spark: SparkSession, data_dir: str, prefix: str = "pavemap") -> DataFrame:
    """Export all backfilled countries, the USA included, and list the files written."""
    rows = backfilled(spark, data_dir, DEFAULT_MAPPING, CURRENT_PREDICTIONS).unionByName(
        backfilled(spark, data_dir, USA_MAPPING, ALL_PREDICTIONS))
    out = job_dir(spark, "backfill_exports", data_dir)
    return export_backfill(materialize(rows, os.path.join(out, "rows")), out, prefix)


def backfill_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road rows for configured countries lacking an export (TJ, XK by default)."""
    return run_backfill(spark, data_dir, job_dir(spark, "backfill_roads", data_dir),
                        DEFAULT_MAPPING, CURRENT_PREDICTIONS)


def backfill_usa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road rows for the USA from every prediction file version."""
    return run_backfill(spark, data_dir, job_dir(spark, "backfill_usa", data_dir),
                        USA_MAPPING, ALL_PREDICTIONS)


def world_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched export rows and backfilled rows in one table, tagged by origin."""
    exp = enriched(spark, data_dir).withColumn("origin", F.lit("export"))
    parts = [
        backfilled(spark, data_dir, DEFAULT_MAPPING, CURRENT_PREDICTIONS),
        backfilled(spark, data_dir, USA_MAPPING, ALL_PREDICTIONS),
    ]
    back = [p.withColumnRenamed("dl_mean_timestamp", "DL_mean_timestamp").withColumn("origin", F.lit("backfill"))
            for p in parts]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [exp] + back)


WORLD_COLUMNS = ENRICHED_COLUMNS + ("name", "width", "lanes", "oneway", "bridge", "layer", "source", "origin")


def world_road_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the world road table partitioned by country and return it."""
    plan = world_rows(spark, data_dir).select(*WORLD_COLUMNS)
    path = os.path.join(job_dir(spark, "world_road_table", data_dir), "table")
    write_table(plan, path, partition_by=["country"])
    return read_back(spark, path, plan)


def world_surface_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five metrics per country and origin, written as one CSV sorted by country."""
    stats = world_rows(spark, data_dir).groupBy(
        F.lower("country").alias("country"), "origin").agg(*metric_aggs())
    stats = stats.select("country", "total_road_length", "total_unpaved_length", "total_paved_length",
                         "total_missing_length", "provided_length", "origin")
    path = os.path.join(job_dir(spark, "world_surface_report", data_dir), "stats")
    write_single_csv(stats, path, order_by=["country", "origin"])
    return spark.read.schema(stats.schema).option("header", True).csv(path)
