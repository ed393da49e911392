"""Data-catalog snapshot: one row per listed resource."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESOURCE_FIELDS = ("resource_id", "name", "format", "created", "download_url", "size")


def catalog_resources(datasets: DataFrame) -> DataFrame:
    """Flatten datasets to resources with 0-based list positions (repeats kept)."""
    return datasets.select(
        "dataset_id", "search_rank",
        F.posexplode("resources").alias("position", "r"),
    ).select(
        "dataset_id", "search_rank", F.col("position").cast("int").alias("position"),
        *[F.col("r")[f].alias(f) for f in RESOURCE_FIELDS],
    )


CATALOG_JSON_SCHEMA = (
    "dataset_id string, search_rank bigint, title string, organization string, "
    "resources array<struct<resource_id: string, name: string, format: string, created: string, "
    "download_url: string, size: bigint>>"
)


def read_catalog_json(spark, path: str) -> DataFrame:
    """A catalog snapshot stored as JSON lines (one dataset per line)."""
    return spark.read.schema(CATALOG_JSON_SCHEMA).json(path)
