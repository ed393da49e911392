"""Catalog jobs: resource listing, validity, newest export per country."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavemap.operators import catalog as C
from pavemap.plans.workspace import job_dir
from pavemap.sources.catalog import catalog_resources
from pavemap.sources.manifest import road_archive_manifest
from pavemap.sources.tables import Tables

# --- reference SQL (DuckDB) -------------------------------------------------

CATALOG_RESOURCES_FLAT_SQL = """
SELECT dataset_id, search_rank, CAST(pos - 1 AS INTEGER) AS position,
       r.resource_id, r.name, r.format, r.created, r.download_url, r.size
FROM (SELECT dataset_id, search_rank, unnest(resources) AS r,
             unnest(range(1, len(resources) + 1)) AS pos FROM catalog_datasets)"""

_TIME_RE = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(\.[0-9]{1,6})?$"

CATALOG_RESOURCE_VALIDITY_SQL = f"""
WITH f AS ({CATALOG_RESOURCES_FLAT_SQL}),
c AS (
  SELECT *, CASE WHEN regexp_matches(name, '^hotosm_(.*?)_roads_lines_')
                 THEN regexp_extract(name, '^hotosm_(.*?)_roads_lines_', 1) END AS country,
         CASE WHEN regexp_matches(created, '{_TIME_RE}')
              AND CAST(regexp_extract(created, '{_TIME_RE}', 6) AS INTEGER) < 60
              THEN TRY(make_timestamp(
                     CAST(regexp_extract(created, '{_TIME_RE}', 1) AS BIGINT),
                     CAST(regexp_extract(created, '{_TIME_RE}', 2) AS BIGINT),
                     CAST(regexp_extract(created, '{_TIME_RE}', 3) AS BIGINT),
                     CAST(regexp_extract(created, '{_TIME_RE}', 4) AS BIGINT),
                     CAST(regexp_extract(created, '{_TIME_RE}', 5) AS BIGINT),
                     CAST(regexp_extract(created, '{_TIME_RE}', 6) AS DOUBLE)))
                   + to_microseconds(CAST(rpad(COALESCE(NULLIF(regexp_extract(created, '{_TIME_RE}', 7), ''), '.'), 7, '0')[2:] AS BIGINT))
              END AS parsed
  FROM f)
SELECT search_rank, position, name, country, parsed,
  CASE WHEN name IS NULL OR name = '' OR created IS NULL OR created = '' OR download_url IS NULL OR download_url = '' THEN 'missing'
       WHEN country IS NULL OR country = '' THEN 'no_country'
       WHEN parsed IS NULL THEN 'unparsable' END AS reason,
  dataset_id, download_url, format
FROM c"""

LATEST_ROAD_RESOURCES_SQL = f"""
WITH v AS (SELECT * FROM ({CATALOG_RESOURCE_VALIDITY_SQL}) WHERE reason IS NULL)
SELECT country, arg_max(download_url, (parsed, -search_rank, -position)) AS url,
       max(parsed) AS timestamp, arg_max(search_rank, (parsed, -search_rank, -position)) AS dataset,
       arg_max(position, (parsed, -search_rank, -position)) AS resources,
       arg_max(name, (parsed, -search_rank, -position)) AS name
FROM v GROUP BY country"""

FIRST_SELECTED_COUNTRIES_SQL = f"""
WITH v AS (SELECT * FROM ({CATALOG_RESOURCE_VALIDITY_SQL}) WHERE reason IS NULL),
l AS ({LATEST_ROAD_RESOURCES_SQL}),
f AS (SELECT country, min((search_rank, position)) AS first FROM v GROUP BY 1),
r AS (SELECT country, CAST(row_number() OVER (ORDER BY first, country) AS INTEGER) AS rank FROM f)
SELECT r.rank, r.country, l.url, l.name FROM r JOIN l USING (country) WHERE r.rank <= 2"""

CATALOG_RESOURCE_HISTORY_SQL = f"""
WITH v AS (SELECT * FROM ({CATALOG_RESOURCE_VALIDITY_SQL.replace('FROM catalog_datasets', 'FROM (SELECT DISTINCT ON (dataset_id) * FROM catalog_datasets)')}) WHERE reason IS NULL)
SELECT country, COUNT(*) AS resources, COUNT(DISTINCT dataset_id) AS datasets,
       min(parsed) AS first_created, max(parsed) AS last_created,
       list_sort(list_distinct(list(CASE WHEN trim(lower(format)) <> '' THEN trim(lower(format)) END))) AS formats
FROM v GROUP BY 1"""

DOWNLOAD_RECONCILIATION_SQL = f"""
WITH l AS ({LATEST_ROAD_RESOURCES_SQL}),
s AS (SELECT upper(country) AS country, max(timestamp) AS ts FROM l GROUP BY 1),
d AS (SELECT DISTINCT upper(regexp_extract(member_name, '^hotosm_(.*?)_roads_lines_', 1)) AS country
      FROM road_files
      WHERE member_name IS NOT NULL AND error IS NULL
        AND NOT suffix(member_name, '.txt') AND NOT suffix(member_name, '.zip')
        AND prefix(member_name, 'hotosm_')
        AND regexp_matches(lower(member_name), '\\.(geojson|gpkg|shp|kml)$')
        AND regexp_matches(member_name, '^hotosm_(.*?)_roads_lines_'))
SELECT COALESCE(s.country, d.country) AS country, s.country IS NOT NULL AS selected,
       d.country IS NOT NULL AS downloaded, s.ts AS selected_at
FROM s FULL OUTER JOIN d ON s.country = d.country"""


# --- plans -------------------------------------------------------------------

def _resources(spark, data_dir):
    return catalog_resources(Tables(spark, data_dir).catalog_datasets)


def _latest(spark, data_dir):
    return C.latest_per_country(C.valid_resources(_resources(spark, data_dir)))


def catalog_resources_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resources(spark, data_dir)


def catalog_resource_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.classify_resources(_resources(spark, data_dir)).select(
        "search_rank", "position", "name", "country", "parsed", "reason")


def latest_road_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest valid road export per country; also writes the JSON selection manifest."""
    latest = _latest(spark, data_dir)
    out = os.path.join(job_dir(spark, "latest_road_resources", data_dir), "selection")
    C.selection_manifest(latest).coalesce(1).write.mode("overwrite").text(out)
    return latest


def first_selected_countries(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    valid = C.valid_resources(_resources(spark, data_dir))
    return C.first_selected(valid, C.latest_per_country(valid), n)


def catalog_resource_history(spark: SparkSession, data_dir: str) -> DataFrame:
    datasets = Tables(spark, data_dir).catalog_datasets.dropDuplicates(["dataset_id"])
    return C.resource_history(C.valid_resources(catalog_resources(datasets)))


def download_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    selected = _latest(spark, data_dir).groupBy(F.upper("country").alias("country")).agg(
        F.max("timestamp").alias("selected_at"))
    man = road_archive_manifest(Tables(spark, data_dir).road_files)
    downloaded = man.where("readable").select("country").distinct()
    return (
        selected.withColumn("selected", F.lit(True))
        .join(downloaded.withColumn("downloaded", F.lit(True)), "country", "full")
        .select("country", F.coalesce("selected", F.lit(False)).alias("selected"),
                F.coalesce("downloaded", F.lit(False)).alias("downloaded"), "selected_at")
    )
