"""Enrichment jobs: the enriched road table, its statistics and coverage lists."""

import os

from pyspark.sql import DataFrame, SparkSession

from pavemap.functions.globs import CURRENT_PREDICTIONS
from pavemap.functions.vocab import PAVED, UNPAVED, sql_list
from pavemap.operators.coverage import IN_BOTH, NOT_IN_HOTS, NOT_IN_OUR_DATA, enrichment_coverage
from pavemap.operators.enrich import enrich_roads
from pavemap.operators.stats import country_stats
from pavemap.plans.workspace import job_dir
from pavemap.sinks.files import export_run
from pavemap.sinks.tables import materialize, read_back, write_lists, write_single_csv, write_table
from pavemap.sources.predictions import stage_predictions
from pavemap.sources.roads import road_rows
from pavemap.sources.tables import Tables

# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the enrichment returns; the
# tables are registered as views under their own names.
# ---------------------------------------------------------------------------

ROAD_ROWS_SQL = r"""
SELECT f.source_file, f.fid, f.osm_id, f.osm_type, f.highway, f.surface, f.smoothness,
       f.tags, f.geometry,
       upper(regexp_extract(f.source_file, '^hotosm_(.*?)_roads_lines_', 1)) AS country,
       TRY_CAST(regexp_extract(trim(CAST(f.osm_id AS VARCHAR)), '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS road_id
FROM road_features f
WHERE f.source_file IN (
    SELECT member_name FROM road_files
    WHERE member_name IS NOT NULL
      AND NOT suffix(member_name, '.txt') AND NOT suffix(member_name, '.zip')
      AND prefix(member_name, 'hotosm_')
      AND regexp_matches(lower(member_name), '\.(geojson|gpkg|shp|kml)$')
      AND regexp_matches(member_name, '^hotosm_(.*?)_roads_lines_'))
"""


def staged_predictions_sql(name_regex: str = r"^predictions_updated_[^/]*\.parquet$") -> str:
    return rf"""
SELECT continent, country AS country_iso_a2, country_iso_a3, urban, urban_area,
       TRY_CAST(regexp_extract(osm_id, '/([0-9]+)$', 1) AS BIGINT) AS osm_id,
       osm_id AS osm_id_original, osm_tags_highway, osm_tags_surface, osm_surface_class,
       osm_surface, pred_class, CAST(pred_label AS INTEGER) AS pred_label,
       combined_surface_osm_priority, combined_surface_DL_priority,
       changeset_timestamp AS osm_changeset_timestamp, mean_timestamp AS DL_mean_timestamp,
       CASE WHEN isfinite(length) OR isinf(length) THEN length END AS osm_length,
       predicted_length, CAST(n_of_predictions_used AS BIGINT) AS n_of_predictions_used, geometry
FROM surface_predictions
WHERE regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '{name_regex}')
"""


CURRENT_PREDICTIONS_SQL = staged_predictions_sql()

_CLASSIFY = "CASE WHEN {c} IN (" + sql_list(PAVED) + ") THEN 'paved' WHEN {c} IN (" + sql_list(UNPAVED) + ") THEN 'unpaved' END"


def enriched_sql(staged_sql: str = CURRENT_PREDICTIONS_SQL) -> str:
    osm_class = "COALESCE(p.osm_surface_class, " + _CLASSIFY.format(c="r.surface") + ")"
    return f"""
WITH roads AS ({ROAD_ROWS_SQL}),
staged AS ({staged_sql}),
tokens AS (
    SELECT s.*, t.token FROM staged s,
    unnest(list_distinct(regexp_extract_all(upper(s.country_iso_a3), '[A-Z]+'))) AS t(token)
),
covered AS (SELECT DISTINCT token FROM tokens),
joined AS (
    SELECT r.*, r.osm_id AS raw_id, p.*, (c.token IS NOT NULL) AS cov,
           p.osm_id AS pid, {osm_class} AS ocls
    FROM roads r
    LEFT JOIN tokens p ON r.country = p.token AND r.road_id = p.osm_id
    LEFT JOIN covered c ON r.country = c.token
)
SELECT country, source_file, fid, raw_id AS road_osm_id, continent, country_iso_a2,
       country_iso_a3, urban, urban_area,
       CASE WHEN cov THEN pid ELSE road_id END AS osm_id, osm_type,
       COALESCE(osm_tags_highway, highway) AS highway,
       COALESCE(osm_tags_surface, surface) AS surface, smoothness,
       CASE WHEN cov THEN ocls END AS osm_surface_class, pred_class, pred_label,
       CASE WHEN cov THEN COALESCE(combined_surface_osm_priority, ocls, pred_class) END
           AS combined_surface_osm_priority,
       CASE WHEN cov THEN COALESCE(pred_class, ocls) END AS combined_surface_DL_priority,
       osm_changeset_timestamp, DL_mean_timestamp, osm_length, predicted_length,
       n_of_predictions_used, tags, geometry
FROM joined
"""


ENRICHED_ROADS_SQL = enriched_sql()


def stats_sql(rows_sql: str) -> str:
    return f"""
WITH e AS ({rows_sql})
SELECT lower(country) AS country,
       COALESCE(SUM(osm_length), 0.0) / 1000 AS total_road_length,
       COALESCE(SUM(CASE WHEN combined_surface_DL_priority = 'unpaved' THEN osm_length END), 0.0) / 1000 AS total_unpaved_length,
       COALESCE(SUM(CASE WHEN combined_surface_DL_priority = 'paved' THEN osm_length END), 0.0) / 1000 AS total_paved_length,
       COALESCE(SUM(CASE WHEN combined_surface_DL_priority IS NULL THEN osm_length END), 0.0) / 1000 AS total_missing_length,
       COALESCE(SUM(CASE WHEN surface IS NULL AND (isfinite(predicted_length) OR isinf(predicted_length)) THEN predicted_length END), 0.0) / 1000 AS provided_length
FROM e GROUP BY 1
"""


COUNTRY_ROAD_STATS_SQL = stats_sql(ENRICHED_ROADS_SQL)

ENRICHMENT_COVERAGE_SQL = f"""
WITH roads AS ({ROAD_ROWS_SQL}),
staged AS ({CURRENT_PREDICTIONS_SQL}),
rc AS (SELECT DISTINCT country FROM roads),
covered AS (
    SELECT DISTINCT t.token FROM staged s,
    unnest(list_distinct(regexp_extract_all(upper(s.country_iso_a3), '[A-Z]+'))) AS t(token)
),
both_ AS (SELECT country FROM rc WHERE country IN (SELECT token FROM covered))
SELECT '{IN_BOTH}' AS list, country AS country_iso_a3 FROM both_
UNION ALL
SELECT '{NOT_IN_OUR_DATA}', country FROM rc WHERE country NOT IN (SELECT token FROM covered)
UNION ALL
SELECT DISTINCT '{NOT_IN_HOTS}', country_iso_a3 FROM staged
WHERE country_iso_a3 IS NULL OR country_iso_a3 NOT IN (SELECT country FROM both_)
"""


# ---------------------------------------------------------------------------
# Plans
# ---------------------------------------------------------------------------

def road_table(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return road_rows(t.road_features, t.road_files)


def staged(spark: SparkSession, data_dir: str, glob: str = CURRENT_PREDICTIONS) -> DataFrame:
    return stage_predictions(Tables(spark, data_dir).surface_predictions, glob)


def enriched(spark: SparkSession, data_dir: str, glob: str = CURRENT_PREDICTIONS) -> DataFrame:
    """The enriched road plan (no side outputs)."""
    return enrich_roads(road_table(spark, data_dir), staged(spark, data_dir, glob))


def run_enrichment(spark: SparkSession, data_dir: str, out_dir: str,
                   prefix: str = "pavemap", export: bool = True) -> DataFrame:
    """Write the enriched table by country, one zipped GeoJSON per country and
    the three coverage lists; return the written table."""
    from pavemap.sinks.geojson import export_countries

    plan = enriched(spark, data_dir)
    table_path = os.path.join(out_dir, "enriched")
    write_table(plan, table_path, partition_by=["country"])
    result = read_back(spark, table_path, plan)
    if export:
        with export_run(os.path.join(out_dir, "geojson")) as run:
            export_countries(result, run, prefix, zipped=True)
    cov = materialize(enrichment_coverage(road_table(spark, data_dir), staged(spark, data_dir)),
                      os.path.join(out_dir, "coverage", "_lists"))
    write_lists(cov, os.path.join(out_dir, "coverage"), "list", "country_iso_a3",
                (IN_BOTH, NOT_IN_OUR_DATA, NOT_IN_HOTS))
    return result


def enrich_roads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every road export row with its predictions (all side outputs written)."""
    return run_enrichment(spark, data_dir, job_dir(spark, "enrich_roads", data_dir))


def country_road_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five kilometre metrics per country, also written as one sorted CSV."""
    out = job_dir(spark, "country_road_stats", data_dir)
    stats = materialize(country_stats(enriched(spark, data_dir)), os.path.join(out, "_stats"))
    write_single_csv(stats, os.path.join(out, "stats"), order_by=["country"])
    return stats


def enrichment_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage lists of the enrichment, also written as three one-column CSVs."""
    out = job_dir(spark, "enrichment_coverage", data_dir)
    cov = materialize(enrichment_coverage(road_table(spark, data_dir), staged(spark, data_dir)),
                      os.path.join(out, "_lists"))
    write_lists(cov, out, "list", "country_iso_a3", (IN_BOTH, NOT_IN_OUR_DATA, NOT_IN_HOTS))
    return cov
