"""Export jobs: per-country GeoJSON / GeoPackage files and the wide table.

Each run writes to a folder of its own; `pavemap.sinks.files.latest_run` gives the current one.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavemap.operators.enrich import EXPORT_COLUMNS
from pavemap.plans.enrichment import ENRICHED_ROADS_SQL, enriched, road_table
from pavemap.plans.workspace import job_dir
from pavemap.sinks.files import export_run
from pavemap.sinks.geojson import export_countries
from pavemap.sinks.geopackage import export_geopackages

DEFAULT_PREFIX = "pavemap"

# Reference SQL (DuckDB): the files each export must produce.
ROAD_EXPORT_GEOJSON_SQL = f"""
SELECT lower(country) AS country,
       '{DEFAULT_PREFIX}_' || lower(country) || '_roadsurface_lines.geojson.zip' AS file_name,
       COUNT(*) AS features
FROM ({ENRICHED_ROADS_SQL}) GROUP BY 1"""

ROAD_EXPORT_PARTS_SQL = f"""
SELECT lower(country) AS country, CAST(NULL AS INTEGER) AS part,
       '{DEFAULT_PREFIX}_' || lower(country) || '_roadsurface_lines.geojson' AS file_name,
       COUNT(*) AS features
FROM ({ENRICHED_ROADS_SQL}) GROUP BY 1"""


def road_export_geojson(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One zipped GeoJSON per country; returns (country, file_name, features)."""
    out = os.path.join(job_dir(spark, "road_export_geojson", data_dir), "files")
    with export_run(out) as run:
        written = export_countries(enriched(spark, data_dir), run, prefix, zipped=True)
    return written.select("country", "file_name", "features")


def road_export_geopackage(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """One zipped GeoPackage per country; returns (country, file_name, features)."""
    out = os.path.join(job_dir(spark, "road_export_geopackage", data_dir), "files")
    with export_run(out) as run:
        written = export_geopackages(enriched(spark, data_dir), run, prefix, zipped=True)
    return written.select("country", "file_name", "features")


def road_export_parts(spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX,
                      max_features: int = 100_000) -> DataFrame:
    """GeoJSON files of at most `max_features` features, numbered per country."""
    out = os.path.join(job_dir(spark, "road_export_parts", data_dir), f"max{max_features}")
    with export_run(out) as run:
        return export_countries(enriched(spark, data_dir), run, prefix, zipped=False, max_features=max_features)


def tag_columns(keys, fixed=EXPORT_COLUMNS) -> dict:
    """Column name of each tag key, in order of the keys.

    Spark takes names that differ only in case for the same.  A key whose name is taken, by a fixed column or by an
    earlier key, becomes `tag:<key>`, with a number if that is taken too.
    """
    taken, names = {c.lower() for c in (*fixed, "country", "geometry")}, {}
    for key in sorted(keys):
        name = key if key.lower() not in taken else f"tag:{key}"
        number = 2
        while name.lower() in taken:
            name, number = f"tag:{key}:{number}", number + 1
        taken.add(name.lower())
        names[key] = name
    return names


def widen(rows: DataFrame, fixed=EXPORT_COLUMNS, roads: DataFrame = None) -> DataFrame:
    """One column per distinct tag key, after the fixed columns, before geometry.

    Where `rows` are the result of a join, `roads` should be the rows that their tags come from: the keys are then
    listed from one column, without running the join.  The list is as long as there are attribute names.
    """
    keys = [r[0] for r in (roads or rows).select(F.explode(F.map_keys("tags")).alias("k")).distinct().collect()]
    tags = [F.try_element_at("tags", F.lit(key)).alias(name) for key, name in tag_columns(keys, fixed).items()]
    return rows.select("country", *fixed, *tags, "geometry")


def enriched_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched rows with every road attribute key as its own column, in export order."""
    return widen(enriched(spark, data_dir), roads=road_table(spark, data_dir))
