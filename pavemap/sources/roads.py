"""Road rows: features of listed road files with their country and numeric id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavemap.functions.countries import road_file_country
from pavemap.functions.ids import road_id
from pavemap.sources.manifest import road_archive_manifest

ROAD_COLUMNS = ("source_file", "fid", "osm_id", "osm_type", "highway", "surface",
                "smoothness", "tags", "geometry")


def listed_road_files(road_files: DataFrame, readable_only: bool = False) -> DataFrame:
    """Distinct member names of road files in the listing (a file-count-sized table)."""
    man = road_archive_manifest(road_files)
    if readable_only:
        man = man.where("readable")
    return man.select(F.col("member_name").alias("source_file")).distinct()


def road_rows(road_features: DataFrame, road_files: DataFrame, readable_only: bool = False) -> DataFrame:
    """Road features of listed road files, repeats kept, plus `country` and `road_id`.

    The file listing holds one row per file, so it is broadcast, which spares the roads a shuffle.
    """
    files = listed_road_files(road_files, readable_only)
    return (
        road_features.select(*ROAD_COLUMNS)
        .join(F.broadcast(files), "source_file", "left_semi")
        .withColumn("country", road_file_country(F.col("source_file")))
        .withColumn("road_id", road_id(F.col("osm_id")))
    )


def file_road_rows(road_features: DataFrame) -> DataFrame:
    """Road features whose own file name marks them as a road export (no listing)."""
    return (
        road_features.withColumn("country", road_file_country(F.col("source_file")))
        .where(F.col("country").isNotNull())
        .withColumn("road_id", road_id(F.col("osm_id")))
    )
