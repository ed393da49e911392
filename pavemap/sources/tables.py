"""Access to the stored input tables (one Parquet file or folder per table)."""

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "road_features", "road_files", "surface_predictions", "osm_elements",
    "prediction_files", "catalog_datasets", "country_codes", "road_archives",
)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: `Tables(spark, dir).surface_predictions`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
