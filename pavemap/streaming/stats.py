"""Streaming country statistics over the enrichment change feed.

The feed carries each replaced enriched row with sign -1 and its replacement
with sign +1, so signed sums per country converge to the batch statistics.
The state is one row per country; each micro-batch upserts the countries it
changed (dynamic partition overwrite by country).
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavemap.operators.stats import METRICS
from pavemap.streaming.sinks import overwrite_partitions


def _val(c):
    return F.coalesce(F.when(~F.isnan(c), c), F.lit(0.0))


def start_country_stats_stream(spark: SparkSession, changes_dir: str, schema, out_dir: str,
                               checkpoint: str, trigger: dict = None, max_files: int = None):
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    feed = reader.parquet(changes_dir)
    sign = F.col("sign").cast("double")
    ln = _val(F.col("osm_length"))
    dl = F.col("combined_surface_DL_priority")
    contrib = {
        "total_road_length": ln,
        "total_unpaved_length": F.when(dl == "unpaved", ln).otherwise(0.0),
        "total_paved_length": F.when(dl == "paved", ln).otherwise(0.0),
        "total_missing_length": F.when(dl.isNull(), ln).otherwise(0.0),
        "provided_length": F.when(F.col("surface").isNull(), _val(F.col("predicted_length"))).otherwise(0.0),
    }
    agg = feed.groupBy(F.lower("country").alias("country")).agg(
        *[(F.sum(sign * contrib[m]) / 1000.0).alias(m) for m in METRICS])
    path = os.path.join(out_dir, "stats")

    def write(batch: DataFrame, batch_id: int):
        overwrite_partitions(batch, path, ["country"])

    w = agg.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


def read_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "country string, " + ", ".join(f"{m} double" for m in METRICS)
    return spark.read.schema(schema).parquet(os.path.join(out_dir, "stats")).select(
        "country", *METRICS)
