"""Ingest jobs: the archive manifest, validated road features, geometry text."""

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavemap.functions.wkt import normalise_wkt, point_count
from pavemap.operators.ingest import deduplicated, split_ingest
from pavemap.plans.workspace import job_dir
from pavemap.sinks.tables import read_back, write_table
from pavemap.sources.manifest import road_archive_manifest as manifest_of
from pavemap.sources.roads import road_rows
from pavemap.sources.tables import Tables

_ROAD_MEMBER = r"""member_name IS NOT NULL
  AND NOT suffix(member_name, '.txt') AND NOT suffix(member_name, '.zip')
  AND prefix(member_name, 'hotosm_')
  AND regexp_matches(lower(member_name), '\.(geojson|gpkg|shp|kml)$')
  AND regexp_matches(member_name, '^hotosm_(.*?)_roads_lines_')"""

ROAD_ARCHIVE_MANIFEST_SQL = f"""
SELECT file_id, member_name, archive_name,
       upper(regexp_extract(member_name, '^hotosm_(.*?)_roads_lines_', 1)) AS country,
       lower(regexp_extract(member_name, '\\.([A-Za-z]+)$', 1)) AS format,
       error IS NULL AS readable
FROM road_files WHERE {_ROAD_MEMBER}"""

ROAD_FEATURE_INGEST_SQL = f"""
SELECT upper(regexp_extract(source_file, '^hotosm_(.*?)_roads_lines_', 1)) AS country,
       source_file, fid, osm_id, road_id, osm_type, highway, surface, smoothness, tags, geometry
FROM (SELECT DISTINCT ON (source_file, fid) *,
        TRY_CAST(regexp_extract(trim(CAST(osm_id AS VARCHAR)), '^([0-9]+)(\\.0)?$', 1) AS BIGINT) AS road_id
      FROM road_features
      WHERE source_file IN (SELECT member_name FROM road_files WHERE error IS NULL AND {_ROAD_MEMBER}))
WHERE road_id IS NOT NULL AND geometry IS NOT NULL"""


def road_archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return manifest_of(Tables(spark, data_dir).road_files)


def run_ingest(roads: DataFrame, out_dir: str):
    """Write accepted rows by country and the quarantine; return both as written."""
    spark = roads.sparkSession
    # Both outputs come from one deduplicated pass, kept (spilling to disk) for
    # the second write instead of scanning and shuffling the features again.
    unique = deduplicated(roads).persist(StorageLevel.MEMORY_AND_DISK)
    accepted, quarantine = split_ingest(unique)
    write_table(accepted, os.path.join(out_dir, "roads"), partition_by=["country"])
    write_table(quarantine, os.path.join(out_dir, "quarantine"))
    unique.unpersist()
    return (read_back(spark, os.path.join(out_dir, "roads"), accepted),
            read_back(spark, os.path.join(out_dir, "quarantine"), quarantine))


def road_feature_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated features of readable road files; bad rows go to a quarantine.

    Output paths are fixed per input, and writes replace them, so a rerun after
    a stop yields each row exactly once.
    """
    t = Tables(spark, data_dir)
    roads = road_rows(t.road_features, t.road_files, readable_only=True)
    accepted, _ = run_ingest(roads, job_dir(spark, "road_feature_ingest", data_dir))
    return accepted


def road_geometry_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six-decimal WKT of every distinct feature with a geometry."""
    f = Tables(spark, data_dir).road_features
    return (
        f.where(F.col("geometry").isNotNull()).select("source_file", "fid", "geometry")
        .dropDuplicates(["source_file", "fid"])
        .select("source_file", "fid", normalise_wkt(F.col("geometry"), 6).alias("geometry"),
                point_count(F.col("geometry")).cast("int").alias("points"))
    )
