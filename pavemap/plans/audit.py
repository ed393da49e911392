"""Audit jobs: prediction-store partitions, coverage audit and candidates."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavemap.operators.audit import AUDIT_LISTS, audit_lists
from pavemap.operators.catalog import latest_per_country, valid_resources
from pavemap.operators.coverage import IN_BOTH, enrichment_coverage
from pavemap.operators.stats import country_stats
from pavemap.plans.enrichment import (COUNTRY_ROAD_STATS_SQL, ENRICHMENT_COVERAGE_SQL, ROAD_ROWS_SQL,
                                      enriched, road_table, staged)
from pavemap.plans.catalog import LATEST_ROAD_RESOURCES_SQL
from pavemap.plans.workspace import job_dir
from pavemap.sinks.tables import materialize, write_lists
from pavemap.sources.catalog import catalog_resources
from pavemap.sources.partitions import partition_inventory as inventory_of
from pavemap.sources.predictions import select_version
from pavemap.sources.tables import Tables

# --- reference SQL (DuckDB) -------------------------------------------------

PARTITION_INVENTORY_SQL = """
WITH p AS (
  SELECT DISTINCT split_part(path, '/', 1) || '/' || split_part(path, '/', 2) AS path,
         split_part(path, '/', 1) AS continent, split_part(path, '/', 2) AS seg
  FROM prediction_files
  WHERE len(string_split(path, '/')) > 2 OR (len(string_split(path, '/')) = 2 AND is_dir))
SELECT p.path, p.continent, regexp_extract(p.seg, '([^=]*)$', 1) AS code, lower(c.alpha_3) AS alpha_3
FROM p LEFT JOIN (SELECT DISTINCT alpha_2, alpha_3 FROM country_codes) c
  ON upper(regexp_extract(p.seg, '([^=]*)$', 1)) = c.alpha_2"""

COVERAGE_AUDIT_SQL = f"""
WITH s AS ({COUNTRY_ROAD_STATS_SQL}),
p AS ({PARTITION_INVENTORY_SQL}),
k AS (SELECT DISTINCT lower(alpha_3) AS code FROM p WHERE alpha_3 IS NOT NULL)
SELECT DISTINCT 'countries_not_in_hotosm' AS list, country FROM s WHERE lower(country) NOT IN (SELECT code FROM k)
UNION ALL
SELECT DISTINCT 'countries_in_hotosm_wo_info', country FROM s
  WHERE total_road_length = 0.0 AND lower(country) IN (SELECT code FROM k)
UNION ALL
SELECT DISTINCT 'countries_wo_info', country FROM s WHERE total_road_length = 0.0
UNION ALL
SELECT 'countries_without_alpha3', lower(code) FROM p WHERE alpha_3 IS NULL"""

BACKFILL_CANDIDATES_SQL = f"""
WITH cur AS (SELECT * FROM surface_predictions
             WHERE regexp_matches(source_file, '^predictions_updated_[^/]*\\.parquet$')),
rc AS (SELECT DISTINCT country FROM ({ROAD_ROWS_SQL})),
l AS ({LATEST_ROAD_RESOURCES_SQL}),
cc AS (SELECT DISTINCT alpha_2, alpha_3 FROM country_codes),
c AS (SELECT country AS a2, COUNT(*) AS predictions,
             COALESCE(SUM(CASE WHEN isfinite(length) OR isinf(length) THEN length END), 0.0) / 1000.0 AS length_km
      FROM cur WHERE country IS NOT NULL GROUP BY 1)
SELECT c.a2 AS country_iso_a2, cc.alpha_3,
       COALESCE(cc.alpha_3 IN (SELECT upper(country) FROM l), false) AS in_catalog,
       c.predictions, c.length_km
FROM c LEFT JOIN cc ON c.a2 = cc.alpha_2
WHERE cc.alpha_3 IS NULL OR cc.alpha_3 NOT IN (SELECT country FROM rc)"""

CONTINENT_COVERAGE_SUMMARY_SQL = f"""
WITH cur AS (SELECT * FROM surface_predictions
             WHERE regexp_matches(source_file, '^predictions_updated_[^/]*\\.parquet$')),
cov AS (SELECT country_iso_a3 AS code FROM ({ENRICHMENT_COVERAGE_SQL}) WHERE list = '{IN_BOTH}'),
cc AS (SELECT DISTINCT alpha_2, alpha_3 FROM country_codes)
SELECT continent, COUNT(DISTINCT country) AS countries,
       COUNT(DISTINCT CASE WHEN cc.alpha_3 IN (SELECT code FROM cov) THEN country END) AS enriched,
       COALESCE(SUM(CASE WHEN isfinite(length) OR isinf(length) THEN length END), 0.0) / 1000.0 AS length_km,
       COALESCE(SUM(predicted_length), 0.0) / 1000.0 AS provided_km
FROM cur LEFT JOIN cc ON cur.country = cc.alpha_2
GROUP BY continent"""


# --- plans -------------------------------------------------------------------

def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return inventory_of(t.prediction_files, t.country_codes)


def run_audit(stats: DataFrame, partitions: DataFrame, out_dir: str,
              country_col: str = "country", total_col: str = "total_road_length") -> DataFrame:
    """Four audit lists, each also written as a sorted one-column CSV."""
    lists = materialize(audit_lists(stats, partitions, country_col, total_col), os.path.join(out_dir, "_lists"))
    write_lists(lists, out_dir, "list", "country", AUDIT_LISTS)
    return lists


def coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = country_stats(enriched(spark, data_dir))
    return run_audit(stats, partition_inventory(spark, data_dir), job_dir(spark, "coverage_audit", data_dir))


def read_stats_csv(spark: SparkSession, path: str, country_col: str, total_col: str) -> DataFrame:
    """Statistics CSV (header row) with configurable country and total column names."""
    raw = spark.read.option("header", True).csv(path)
    return raw.select(F.col(f"`{country_col}`").alias(country_col),
                      F.col(f"`{total_col}`").try_cast("double").alias(total_col))


def stats_file_audit(spark: SparkSession, data_dir: str, stats_csv: str,
                     country_col: str = "country", total_col: str = "total_road_length",
                     out_dir: str = None) -> DataFrame:
    """Coverage audit driven by a statistics CSV file instead of a DataFrame."""
    stats = read_stats_csv(spark, stats_csv, country_col, total_col)
    out = out_dir or job_dir(spark, "stats_file_audit", data_dir)
    return run_audit(stats, partition_inventory(spark, data_dir), out, country_col, total_col)


def backfill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction countries without a road export, with catalog availability."""
    t = Tables(spark, data_dir)
    cur = select_version(t.surface_predictions).where(F.col("country").isNotNull())
    ln = F.col("length")
    per = cur.groupBy(F.col("country").alias("country_iso_a2")).agg(
        F.count(F.lit(1)).alias("predictions"),
        (F.coalesce(F.sum(F.when(~F.isnan(ln), ln)), F.lit(0.0)) / 1000.0).alias("length_km"))
    codes = F.broadcast(t.country_codes.select(F.col("alpha_2").alias("country_iso_a2"), "alpha_3").distinct())
    roads = road_table(spark, data_dir).select(F.col("country").alias("_rc")).distinct()
    catalog = latest_per_country(valid_resources(catalog_resources(t.catalog_datasets))).select(
        F.upper("country").alias("_cat")).distinct()
    return (
        per.join(codes, "country_iso_a2", "left")
        .join(roads, F.col("alpha_3") == F.col("_rc"), "left")
        .where(F.col("alpha_3").isNull() | F.col("_rc").isNull())
        .join(catalog, F.col("alpha_3") == F.col("_cat"), "left")
        .select("country_iso_a2", "alpha_3", F.col("_cat").isNotNull().alias("in_catalog"),
                "predictions", "length_km")
    )


def continent_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries predicted and enriched, and kilometres, per continent."""
    t = Tables(spark, data_dir)
    cur = select_version(t.surface_predictions)
    cov = enrichment_coverage(road_table(spark, data_dir), staged(spark, data_dir))
    enriched_codes = cov.where(F.col("list") == IN_BOTH).select(F.col("country_iso_a3").alias("_code"))
    codes = F.broadcast(t.country_codes.select(F.col("alpha_2").alias("country"), "alpha_3").distinct())
    flagged = (
        cur.select("continent", "country").distinct()
        .join(codes, "country", "left")
        .join(enriched_codes, F.col("alpha_3") == F.col("_code"), "left")
        .groupBy("continent")
        .agg(F.countDistinct("country").alias("countries"),
             F.countDistinct(F.when(F.col("_code").isNotNull(), F.col("country"))).alias("enriched"))
    )
    ln = F.col("length")
    km = cur.groupBy("continent").agg(
        (F.coalesce(F.sum(F.when(~F.isnan(ln), ln)), F.lit(0.0)) / 1000.0).alias("length_km"),
        (F.coalesce(F.sum("predicted_length"), F.lit(0.0)) / 1000.0).alias("provided_km"))
    return km.join(flagged, km["continent"].eqNullSafe(flagged["continent"])).select(
        km["continent"], "countries", "enriched", "length_km", "provided_km")
