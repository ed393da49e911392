"""Profiling and validation jobs over predictions, road exports and elements."""

import os

from pyspark.sql import DataFrame, SparkSession

from pavemap.functions.globs import CURRENT_PREDICTIONS, ORIGINAL_PREDICTIONS
from pavemap.functions.vocab import PAVED, UNPAVED, sql_list
from pavemap.operators import quality as Q
from pavemap.plans.enrichment import CURRENT_PREDICTIONS_SQL
from pavemap.plans.workspace import job_dir
from pavemap.sinks.tables import write_table
from pavemap.sources.predictions import select_version, stage_predictions
from pavemap.sources.roads import file_road_rows
from pavemap.sources.tables import Tables

# --- reference SQL (DuckDB) -------------------------------------------------

_CURRENT = r"regexp_matches(source_file, '^predictions_updated_[^/]*\.parquet$')"
_ORIGINAL = r"regexp_matches(source_file, '^predictions_[0-9][^/]*\.parquet$')"
_PID = r"TRY_CAST(regexp_extract(osm_id, '/([0-9]+)$', 1) AS BIGINT)"
_TOKENS = "list_distinct(regexp_extract_all(upper(country_iso_a3), '[A-Z]+'))"
_NAN_FREE = "CASE WHEN isfinite({c}) OR isinf({c}) THEN {c} END"


def _classify(c):
    return (f"CASE WHEN {c} IN (" + sql_list(PAVED) + f") THEN 'paved' WHEN {c} IN ("
            + sql_list(UNPAVED) + ") THEN 'unpaved' END")


_ROAD_FILE_ROWS = r"""
SELECT *, upper(regexp_extract(source_file, '^hotosm_(.*?)_roads_lines_', 1)) AS country,
       TRY_CAST(regexp_extract(trim(CAST(osm_id AS VARCHAR)), '^([0-9]+)(\.0)?$', 1) AS BIGINT) AS road_id
FROM road_features
WHERE prefix(source_file, 'hotosm_') AND regexp_matches(lower(source_file), '\.(geojson|gpkg|shp|kml)$')
  AND regexp_matches(source_file, '^hotosm_(.*?)_roads_lines_')"""

PREDICTION_STAGING_SQL = CURRENT_PREDICTIONS_SQL

PREDICTION_COUNTRY_TOKENS_SQL = f"""
SELECT t.token, COUNT(*) AS rows, COUNT(DISTINCT p.country_iso_a3) AS texts
FROM surface_predictions p, unnest({_TOKENS}) AS t(token)
WHERE {_CURRENT} GROUP BY 1"""

PREDICTION_FRESHNESS_SQL = f"""
SELECT country, COUNT(*) AS rows, max(changeset_timestamp) AS last_edit,
       min(mean_timestamp) AS first_imagery, max(mean_timestamp) AS last_imagery,
       COUNT(pred_class) AS predicted
FROM surface_predictions WHERE {_CURRENT} GROUP BY 1"""

IMAGERY_BEFORE_EDIT_SQL = f"""
SELECT country, COUNT(*) AS predicted,
       COUNT(CASE WHEN mean_timestamp < changeset_timestamp THEN 1 END) AS stale,
       COALESCE(SUM(CASE WHEN mean_timestamp < changeset_timestamp THEN {_NAN_FREE.format(c='length')} END), 0.0) / 1000.0 AS stale_km,
       COUNT(CASE WHEN mean_timestamp < changeset_timestamp THEN 1 END) / COUNT(*) AS share
FROM surface_predictions WHERE {_CURRENT} AND mean_timestamp IS NOT NULL GROUP BY 1"""

PREDICTION_CONFIDENCE_AGREEMENT_SQL = f"""
SELECT bucket, COUNT(*) AS rows, COUNT(CASE WHEN osm_surface_class = pred_class THEN 1 END) AS agree,
       COUNT(CASE WHEN osm_surface_class = pred_class THEN 1 END) / COUNT(*) AS agreement
FROM (SELECT *, CASE WHEN n_of_predictions_used = 1 THEN '1'
                     WHEN n_of_predictions_used BETWEEN 2 AND 4 THEN '2-4'
                     WHEN n_of_predictions_used BETWEEN 5 AND 9 THEN '5-9'
                     WHEN n_of_predictions_used BETWEEN 10 AND 19 THEN '10-19'
                     WHEN n_of_predictions_used >= 20 THEN '20+' END AS bucket
      FROM surface_predictions
      WHERE {_CURRENT} AND osm_surface_class IS NOT NULL AND pred_class IS NOT NULL)
WHERE bucket IS NOT NULL GROUP BY 1"""

DUPLICATE_PREDICTION_IDS_SQL = f"""
WITH c AS (SELECT *, {_PID} AS prediction_id FROM surface_predictions WHERE {_CURRENT})
SELECT prediction_id, COUNT(*) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM c c2 WHERE c2.prediction_id = c.prediction_id)) AS distinct_rows,
       list_sort(list_distinct(list(split_part(osm_id, '/', 1)))) AS kinds
FROM c WHERE prediction_id IS NOT NULL GROUP BY prediction_id HAVING COUNT(*) > 1"""

COUNTRY_CODE_MISMATCH_SQL = f"""
SELECT p.country, p.country_iso_a3,
       CASE WHEN c.alpha_3 IS NULL THEN 'not_iso' ELSE 'mismatch' END AS reason, COUNT(*) AS rows
FROM surface_predictions p LEFT JOIN (SELECT DISTINCT alpha_2, alpha_3 FROM country_codes) c ON p.country = c.alpha_2
WHERE {_CURRENT} AND p.country IS NOT NULL
  AND (c.alpha_3 IS NULL OR p.country_iso_a3 IS NULL
       OR NOT list_contains(list_distinct(regexp_extract_all(upper(p.country_iso_a3), '[A-Z]+')), c.alpha_3))
GROUP BY 1, 2, 3"""

PREDICTION_CHANGES_SQL = f"""
WITH o AS (SELECT DISTINCT * FROM surface_predictions WHERE {_ORIGINAL}),
     u AS (SELECT DISTINCT * FROM surface_predictions WHERE {_CURRENT}),
     o1 AS (SELECT * FROM o WHERE osm_id IN (SELECT osm_id FROM o GROUP BY 1 HAVING COUNT(*) = 1)),
     u1 AS (SELECT * FROM u WHERE osm_id IN (SELECT osm_id FROM u GROUP BY 1 HAVING COUNT(*) = 1))
SELECT u1.osm_id, u1.country, o1.pred_class AS pred_class_original, u1.pred_class AS pred_class_updated,
       o1.mean_timestamp AS mean_timestamp_original, u1.mean_timestamp AS mean_timestamp_updated
FROM o1 JOIN u1 ON o1.osm_id = u1.osm_id
WHERE o1.pred_class IS DISTINCT FROM u1.pred_class"""

_CHECKS = f"""
SELECT source_file, osm_id, [
  CASE WHEN {_PID} IS NULL OR NOT (prefix(osm_id, 'way/') OR prefix(osm_id, 'relation/')) THEN 'bad_id' END,
  CASE WHEN country_iso_a3 IS NULL OR len(list_filter({_TOKENS}, lambda x: length(x) = 3)) = 0 THEN 'no_country' END,
  CASE WHEN length IS NULL OR NOT (isfinite(length) OR isinf(length)) OR length < 0 THEN 'bad_length' END,
  CASE WHEN (osm_surface_class IS NOT NULL AND osm_surface_class NOT IN ('paved', 'unpaved'))
         OR (pred_class IS NOT NULL AND pred_class NOT IN ('paved', 'unpaved'))
         OR (combined_surface_osm_priority IS NOT NULL AND combined_surface_osm_priority NOT IN ('paved', 'unpaved'))
         OR (combined_surface_DL_priority IS NOT NULL AND combined_surface_DL_priority NOT IN ('paved', 'unpaved'))
       THEN 'bad_class' END,
  CASE WHEN (pred_class = 'paved' AND pred_label IS DISTINCT FROM 0)
         OR (pred_class = 'unpaved' AND pred_label IS DISTINCT FROM 1)
         OR (pred_class IS NULL AND pred_label IS NOT NULL) THEN 'label_mismatch' END
] AS reasons
FROM surface_predictions"""

PREDICTION_VALIDATION_SQL = f"""
SELECT source_file, osm_id, reason FROM ({_CHECKS}), unnest(reasons) AS t(reason)
WHERE reason IS NOT NULL"""

ROAD_SURFACE_CLASS_SQL = f"""
SELECT source_file, fid, surface, {_classify('surface')} AS osm_surface_class
FROM (SELECT DISTINCT ON (source_file, fid) source_file, fid, surface FROM road_features)"""

SURFACE_TAG_VOCABULARY_SQL = f"""
SELECT surface, COUNT(*) AS rows, {_classify('surface')} AS strict_class,
       {_classify("lower(regexp_replace(surface, '^[ \\t]+|[ \\t]+$', '', 'g'))")} AS loose_class
FROM road_features WHERE surface IS NOT NULL GROUP BY surface"""

UNKNOWN_SURFACE_VALUES_SQL = f"""
WITH f AS (SELECT DISTINCT ON (source_file, fid) * FROM ({_ROAD_FILE_ROWS})),
v AS (SELECT country, surface, COUNT(*) AS n, surface IS NOT NULL AND {_classify('surface')} IS NULL AS unknown
      FROM f GROUP BY 1, 2)
SELECT country, COALESCE(SUM(n) FILTER (surface IS NOT NULL), 0)::BIGINT AS tagged, COALESCE(SUM(CASE WHEN unknown THEN n END), 0)::BIGINT AS unknown,
       COALESCE(SUM(CASE WHEN unknown THEN n END), 0) / NULLIF(SUM(n) FILTER (surface IS NOT NULL), 0) AS share,
       arg_min(CASE WHEN unknown THEN surface END, CASE WHEN unknown THEN (-n, surface) END) AS top_unknown
FROM v GROUP BY 1"""

DUPLICATE_ROAD_FEATURES_SQL = f"""
SELECT country, road_id, COUNT(*) AS rows, COUNT(DISTINCT source_file) AS files,
       COUNT(*) - COUNT(DISTINCT (source_file, fid)) AS exact_repeats
FROM ({_ROAD_FILE_ROWS}) WHERE road_id IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) > 1"""

OSM_ELEMENT_TAGS_SQL = """
SELECT osm_id, osm_type, tags['name'] AS name, tags['smoothness'] AS smoothness, tags['width'] AS width,
       tags['lanes'] AS lanes, tags['oneway'] AS oneway, tags['bridge'] AS bridge, tags['layer'] AS layer,
       tags['source'] AS source
FROM osm_elements"""

ELEMENT_LATEST_VERSION_SQL = """
SELECT osm_id, arg_max(osm_type, updated_at) AS osm_type, arg_max(tags, updated_at) AS tags,
       max(updated_at) AS updated_at, COUNT(DISTINCT updated_at) AS versions
FROM osm_elements GROUP BY osm_id"""

ELEMENT_TAG_KEYS_SQL = f"""
WITH l AS ({ELEMENT_LATEST_VERSION_SQL}),
kv AS (SELECT osm_id, unnest(map_keys(tags)) AS k, unnest(map_values(tags)) AS v FROM l)
SELECT k AS tag_key, COUNT(*) AS elements, COUNT(DISTINCT v) AS values FROM kv GROUP BY 1"""


MAPPING_TASKS_SQL = f"""
WITH p AS (SELECT osm_id, min(pred_class) AS pred_class, max(n_of_predictions_used) AS images
           FROM surface_predictions
           WHERE source_file GLOB '{CURRENT_PREDICTIONS}' AND pred_class IN ('paved', 'unpaved')
           GROUP BY osm_id HAVING COUNT(DISTINCT pred_class) = 1),
e AS (SELECT osm_id, tags['highway'] AS highway, tags['surface'] AS surface, {_classify("tags['surface']")} AS cls
      FROM ({ELEMENT_LATEST_VERSION_SQL}))
SELECT osm_id, CASE WHEN surface IS NULL THEN 'missing' ELSE 'conflict' END AS reason, highway, surface, pred_class, images
FROM e JOIN p USING (osm_id) WHERE surface IS NULL OR cls <> pred_class"""


# --- plans -------------------------------------------------------------------

def _current(spark, data_dir):
    return select_version(Tables(spark, data_dir).surface_predictions, CURRENT_PREDICTIONS)


def prediction_staging(spark: SparkSession, data_dir: str, glob: str = CURRENT_PREDICTIONS) -> DataFrame:
    """Stage one prediction version and write it partitioned by alpha-2 country."""
    staged = stage_predictions(Tables(spark, data_dir).surface_predictions, glob)
    path = os.path.join(job_dir(spark, "prediction_staging", data_dir), "staged")
    write_table(staged, path, partition_by=["country_iso_a2"])
    return spark.read.schema(staged.schema).parquet(path).select(*staged.columns)


def prediction_country_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.prediction_country_tokens(_current(spark, data_dir))


def prediction_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.prediction_freshness(_current(spark, data_dir))


def imagery_before_edit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.imagery_before_edit(_current(spark, data_dir))


def prediction_confidence_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.prediction_confidence_agreement(_current(spark, data_dir))


def duplicate_prediction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_prediction_ids(_current(spark, data_dir))


def country_code_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return Q.country_code_mismatch(_current(spark, data_dir), t.country_codes)


def prediction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = Tables(spark, data_dir).surface_predictions
    return Q.prediction_changes(select_version(preds, ORIGINAL_PREDICTIONS),
                                select_version(preds, CURRENT_PREDICTIONS))


def prediction_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every prediction row; write the clean rows and the quarantine."""
    preds = Tables(spark, data_dir).surface_predictions
    out = job_dir(spark, "prediction_validation", data_dir)
    failing = Q.failing_rows(preds)
    write_table(Q.passes_validation(preds), os.path.join(out, "clean"))
    write_table(failing, os.path.join(out, "quarantine"))
    return Q.validation_failures(spark.read.schema(failing.schema).parquet(os.path.join(out, "quarantine")))


def road_surface_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.road_surface_class(Tables(spark, data_dir).road_features)


def surface_tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.surface_tag_vocabulary(Tables(spark, data_dir).road_features)


def unknown_surface_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unknown_surface_values(file_road_rows(Tables(spark, data_dir).road_features))


def duplicate_road_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_road_features(file_road_rows(Tables(spark, data_dir).road_features))


def approx_distinct_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_distinct_roads(file_road_rows(Tables(spark, data_dir).road_features))


def osm_element_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.osm_element_tags(Tables(spark, data_dir).osm_elements)


def element_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.element_latest_version(Tables(spark, data_dir).osm_elements)


def element_tag_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.element_tag_keys(Q.element_latest_version(Tables(spark, data_dir).osm_elements))


def mapping_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """OSM elements whose surface tag is missing or contradicts the model, as tasks for mappers."""
    latest = Q.element_latest_version(Tables(spark, data_dir).osm_elements)
    return Q.mapping_tasks(latest, _current(spark, data_dir))
