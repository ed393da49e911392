"""Report jobs over the enriched road rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavemap.functions.globs import ORIGINAL_PREDICTIONS
from pavemap.functions.vocab import PAVED, UNPAVED, sql_list
from pavemap.operators import reports as R
from pavemap.operators.enrich import match_roads
from pavemap.operators.stats import country_stats
from pavemap.plans.enrichment import (ENRICHED_ROADS_SQL, ROAD_ROWS_SQL, CURRENT_PREDICTIONS_SQL,
                                      enriched, enriched_sql, road_table, staged,
                                      staged_predictions_sql, stats_sql)

# --- reference SQL (DuckDB) -------------------------------------------------

_KM = "COALESCE(SUM(CASE WHEN isfinite(osm_length) OR isinf(osm_length) THEN osm_length END) / 1000.0, 0.0)"


def _km_if(cond):
    return f"COALESCE(SUM(CASE WHEN ({cond}) AND (isfinite(osm_length) OR isinf(osm_length)) THEN osm_length END) / 1000.0, 0.0)"


def _over_enriched(select_sql):
    return f"WITH e AS ({ENRICHED_ROADS_SQL}) {select_sql}"


SURFACE_KM_BY_CONTINENT_SQL = _over_enriched(f"""
SELECT continent, combined_surface_DL_priority AS surface_class, {_KM} AS km, COUNT(*) AS rows
FROM e GROUP BY 1, 2""")

SURFACE_KM_BY_HIGHWAY_SQL = _over_enriched(f"""
SELECT upper(country) AS country, highway, combined_surface_DL_priority AS surface_class,
       {_KM} AS km, COUNT(*) AS rows
FROM e GROUP BY 1, 2, 3""")

SMOOTHNESS_SURFACE_KM_SQL = _over_enriched(f"""
SELECT smoothness, combined_surface_DL_priority AS surface_class, {_KM} AS km, COUNT(*) AS rows
FROM e GROUP BY 1, 2""")

SURFACE_KM_BY_EDIT_YEAR_SQL = _over_enriched(f"""
SELECT country, CAST(year(osm_changeset_timestamp) AS INTEGER) AS year,
       combined_surface_DL_priority AS surface_class, {_KM} AS km, COUNT(*) AS rows
FROM e WHERE osm_changeset_timestamp IS NOT NULL GROUP BY 1, 2, 3""")

URBAN_PAVED_SHARE_SQL = _over_enriched(f"""
SELECT country, urban, paved_km, unpaved_km,
       CASE WHEN paved_km + unpaved_km <> 0 THEN paved_km / (paved_km + unpaved_km) END AS paved_share
FROM (SELECT country, urban, {_km_if("combined_surface_DL_priority = 'paved'")} AS paved_km,
             {_km_if("combined_surface_DL_priority = 'unpaved'")} AS unpaved_km
      FROM e WHERE urban IS NOT NULL GROUP BY 1, 2)""")

LABEL_AGREEMENT_SQL = _over_enriched(f"""
SELECT country, osm_surface_class AS osm_class, pred_class, COUNT(*) AS rows, {_KM} AS km
FROM e WHERE osm_surface_class IS NOT NULL AND pred_class IS NOT NULL GROUP BY 1, 2, 3""")

PRIORITY_DISAGREEMENT_SQL = _over_enriched("""
SELECT country, source_file, fid, osm_id, combined_surface_osm_priority AS osm_first,
       combined_surface_DL_priority AS dl_first, osm_length
FROM e WHERE combined_surface_osm_priority <> combined_surface_DL_priority""")

PREDICTION_COVERAGE_SHARE_SQL = _over_enriched(f"""
SELECT country, total_km, predicted_km, CASE WHEN total_km <> 0 THEN predicted_km / total_km END AS share
FROM (SELECT upper(country) AS country, {_KM} AS total_km, {_km_if("pred_class IS NOT NULL")} AS predicted_km
      FROM e GROUP BY 1)""")

TOP_UNPAVED_URBAN_AREAS_SQL = _over_enriched(f"""
SELECT country, CAST(rank AS INTEGER) AS rank, urban_area, unpaved_km FROM (
  SELECT country, urban_area, unpaved_km,
         row_number() OVER (PARTITION BY country ORDER BY unpaved_km DESC, urban_area) AS rank
  FROM (SELECT country, urban_area, {_KM} AS unpaved_km FROM e
        WHERE urban_area IS NOT NULL AND combined_surface_DL_priority = 'unpaved' GROUP BY 1, 2))
WHERE rank <= 5""")

HIGHWAY_PAVED_PRIOR_SQL = _over_enriched(f"""
SELECT highway, labelled_km, paved_km, CASE WHEN labelled_km <> 0 THEN paved_km / labelled_km END AS paved_share, rows
FROM (SELECT highway, {_KM} AS labelled_km, {_km_if("osm_surface_class = 'paved'")} AS paved_km, COUNT(*) AS rows
      FROM e WHERE osm_surface_class IS NOT NULL GROUP BY 1)""")

_TAG_CLASS = ("CASE WHEN surface IN (" + sql_list(PAVED) + ") THEN 'paved' WHEN surface IN ("
              + sql_list(UNPAVED) + ") THEN 'unpaved' END")

SURFACE_CLASS_TAG_CONFLICT_SQL = _over_enriched(f"""
SELECT country, source_file, fid, surface, tag_class, osm_surface_class
FROM (SELECT *, {_TAG_CLASS} AS tag_class FROM e)
WHERE tag_class <> osm_surface_class""")

_MATCHED_SQL = f"""
WITH roads AS ({ROAD_ROWS_SQL}),
staged AS ({CURRENT_PREDICTIONS_SQL}),
tokens AS (SELECT s.*, t.token FROM staged s,
           unnest(list_distinct(regexp_extract_all(upper(s.country_iso_a3), '[A-Z]+'))) AS t(token)
           WHERE s.osm_id IS NOT NULL)
"""

TAG_OVERRIDE_REPORT_SQL = _MATCHED_SQL + """
SELECT r.country,
  COUNT(p.osm_id) AS matched,
  COUNT(CASE WHEN p.osm_id IS NOT NULL AND p.osm_tags_highway IS NOT NULL
             AND (r.highway IS NULL OR p.osm_tags_highway <> r.highway) THEN 1 END) AS highway_changed,
  COUNT(CASE WHEN p.osm_id IS NOT NULL AND p.osm_tags_surface IS NOT NULL
             AND (r.surface IS NULL OR p.osm_tags_surface <> r.surface) THEN 1 END) AS surface_changed,
  COUNT(CASE WHEN p.osm_id IS NOT NULL AND r.surface IS NULL AND p.osm_tags_surface IS NOT NULL THEN 1 END) AS surface_added
FROM roads r LEFT JOIN tokens p ON r.country = p.token AND r.road_id = p.osm_id
GROUP BY 1"""

ENRICHMENT_FANOUT_SQL = _MATCHED_SQL + """,
droads AS (SELECT DISTINCT ON (source_file, fid) * FROM roads)
SELECT r.source_file, r.fid, any_value(r.country) AS country, any_value(r.osm_id) AS road_osm_id,
       COUNT(*) AS matches, list_sort(list_distinct(list(split_part(p.osm_id_original, '/', 1)))) AS kinds
FROM droads r JOIN tokens p ON r.country = p.token AND r.road_id = p.osm_id
GROUP BY 1, 2 HAVING COUNT(*) > 1"""

UNMATCHED_ROADS_BY_COUNTRY_SQL = _MATCHED_SQL + """,
droads AS (SELECT DISTINCT ON (source_file, fid) * FROM roads),
flag AS (SELECT r.country, r.road_id IS NULL AS bad,
         EXISTS (SELECT 1 FROM tokens p WHERE p.token = r.country AND p.osm_id = r.road_id) AS hit
         FROM droads r)
SELECT country, COUNT(*) AS roads, COUNT(CASE WHEN bad THEN 1 END) AS bad_id,
       COUNT(CASE WHEN NOT bad AND NOT hit THEN 1 END) AS unmatched,
       (COUNT(CASE WHEN bad THEN 1 END) + COUNT(CASE WHEN NOT bad AND NOT hit THEN 1 END)) / COUNT(*) AS share_unmatched
FROM flag GROUP BY 1"""

_ORIGINAL_STATS = stats_sql(enriched_sql(staged_predictions_sql(r"^predictions_[0-9][^/]*\.parquet$")))
_UPDATED_STATS = stats_sql(ENRICHED_ROADS_SQL)

COUNTRY_STATS_DELTA_SQL = f"""
WITH o AS ({_ORIGINAL_STATS}), u AS ({_UPDATED_STATS})
SELECT u.country, o.total_paved_length AS paved_original, u.total_paved_length AS paved_updated,
       o.total_unpaved_length AS unpaved_original, u.total_unpaved_length AS unpaved_updated,
       o.total_missing_length AS missing_original, u.total_missing_length AS missing_updated
FROM u JOIN o ON u.country = o.country"""


SURFACE_GRID_KM_SQL = _over_enriched(f"""
SELECT CAST(floor(TRY_CAST(regexp_extract(geometry, '\\(\\s*([^\\s(),]+)\\s+([^\\s(),]+)', 1) AS DECIMAL(28, 18)) * 10) AS INTEGER)
           AS cell_x,
       CAST(floor(TRY_CAST(regexp_extract(geometry, '\\(\\s*([^\\s(),]+)\\s+([^\\s(),]+)', 2) AS DECIMAL(28, 18)) * 10) AS INTEGER)
           AS cell_y,
       {_km_if("combined_surface_DL_priority = 'paved'")} AS paved_km,
       {_km_if("combined_surface_DL_priority = 'unpaved'")} AS unpaved_km,
       {_km_if("combined_surface_DL_priority IS NULL OR combined_surface_DL_priority NOT IN ('paved', 'unpaved')")}
           AS unknown_km,
       COUNT(*) AS roads
FROM e GROUP BY 1, 2""")


# --- plans -------------------------------------------------------------------

def _matched(spark, data_dir, distinct_roads=False):
    roads = road_table(spark, data_dir)
    if distinct_roads:
        roads = roads.dropDuplicates(["source_file", "fid"])
    return match_roads(roads, staged(spark, data_dir))


def surface_km_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.surface_km_by_continent(enriched(spark, data_dir))


def surface_km_by_highway(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.surface_km_by_highway(enriched(spark, data_dir))


def smoothness_surface_km(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.smoothness_surface_km(enriched(spark, data_dir))


def surface_km_by_edit_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.surface_km_by_edit_year(enriched(spark, data_dir))


def urban_paved_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.urban_paved_share(enriched(spark, data_dir))


def label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.label_agreement(enriched(spark, data_dir))


def priority_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.priority_disagreement(enriched(spark, data_dir))


def prediction_coverage_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.prediction_coverage_share(enriched(spark, data_dir))


def top_unpaved_urban_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_unpaved_urban_areas(enriched(spark, data_dir))


def highway_paved_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.highway_paved_prior(enriched(spark, data_dir))


def surface_class_tag_conflict(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.surface_class_tag_conflict(enriched(spark, data_dir))


def road_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.road_length_quantiles(enriched(spark, data_dir))


def tag_override_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tag_override_report(_matched(spark, data_dir))


def enrichment_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.enrichment_fanout(_matched(spark, data_dir, distinct_roads=True))


def unmatched_roads_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unmatched_roads_by_country(_matched(spark, data_dir, distinct_roads=True))


def country_stats_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paved/unpaved/missing km per country under the original and updated predictions."""
    upd = country_stats(enriched(spark, data_dir))
    org = country_stats(enriched(spark, data_dir, ORIGINAL_PREDICTIONS))
    return upd.alias("u").join(org.alias("o"), "country").select(
        "country",
        F.col("o.total_paved_length").alias("paved_original"),
        F.col("u.total_paved_length").alias("paved_updated"),
        F.col("o.total_unpaved_length").alias("unpaved_original"),
        F.col("u.total_unpaved_length").alias("unpaved_updated"),
        F.col("o.total_missing_length").alias("missing_original"),
        F.col("u.total_missing_length").alias("missing_updated"),
    )


def pavedness_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on mapped classes and label roads with no class and no prediction."""
    from pavemap.operators.classifier import label_unknown, train

    rows = enriched(spark, data_dir)
    return label_unknown(train(rows), rows)


def surface_grid_km(spark: SparkSession, data_dir: str, size: str = "0.1") -> DataFrame:
    """Kilometres per surface class on a grid of `size` degrees, ready for mapping."""
    return R.surface_grid_km(enriched(spark, data_dir), size)
