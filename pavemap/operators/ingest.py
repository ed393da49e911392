"""Validation of road features on ingest: accepted rows and a quarantine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INGEST_COLUMNS = ("country", "source_file", "fid", "osm_id", "road_id", "osm_type", "highway",
                  "surface", "smoothness", "tags", "geometry")


def ingest_reason() -> F.Column:
    """First failing check of a road row, NULL when it is good."""
    return (F.when(F.col("road_id").isNull(), F.lit("bad_id"))
            .when(F.col("geometry").isNull(), F.lit("no_geometry")))


def deduplicated(roads: DataFrame) -> DataFrame:
    """Road rows kept once per (source_file, fid), with the failing check if any.

    The dedup is a hash aggregate keyed by (source_file, fid): copies collapse
    map-side, and one file's features spread over many tasks.
    """
    return roads.dropDuplicates(["source_file", "fid"]).withColumn("reason", ingest_reason())


def split_ingest(unique: DataFrame):
    """(accepted, quarantine) from `deduplicated` rows."""
    accepted = unique.where(F.col("reason").isNull()).select(*INGEST_COLUMNS)
    quarantine = unique.where(F.col("reason").isNotNull()).select(*INGEST_COLUMNS, "reason")
    return accepted, quarantine
