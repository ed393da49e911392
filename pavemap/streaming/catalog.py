"""Streaming selection of the newest valid road resource per country.

A streaming aggregation keeps one `max_by` state per country, so late rows
(a lower search rank arriving after higher ones) are merged with the same
tie rule as the batch job; each micro-batch upserts the changed countries.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from pavemap.operators.catalog import latest_per_country, valid_resources
from pavemap.sources.catalog import catalog_resources
from pavemap.streaming.sinks import overwrite_partitions

LATEST_SCHEMA = ("country string, url string, timestamp timestamp_ntz, dataset bigint, "
                 "resources int, name string")


def start_latest_resources_stream(spark: SparkSession, source_dir: str, schema, out_dir: str,
                                  checkpoint: str, trigger: dict = None, max_files: int = None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    latest = latest_per_country(valid_resources(catalog_resources(reader.parquet(source_dir))))
    path = os.path.join(out_dir, "latest")

    def write(batch: DataFrame, batch_id: int):
        overwrite_partitions(batch, path, ["country"])

    w = latest.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LATEST_SCHEMA).parquet(os.path.join(out_dir, "latest")).select(
        "country", "url", "timestamp", "dataset", "resources", "name")
