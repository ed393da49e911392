"""Streaming road-feature ingest with the batch ingest's validation."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavemap.functions.countries import road_file_country
from pavemap.functions.ids import road_id
from pavemap.operators.ingest import INGEST_COLUMNS, ingest_reason
from pavemap.sources.roads import ROAD_COLUMNS, listed_road_files
from pavemap.streaming.sinks import adaptive, append_batch


def start_road_ingest(spark: SparkSession, source_dir: str, schema, road_files: DataFrame,
                      out_dir: str, checkpoint: str, trigger: dict = None, max_files: int = None):
    """Start the stream: road feature files in `source_dir` -> accepted + quarantine.

    Repeats of a (source_file, fid) are dropped across batches by streaming
    deduplication state; each micro-batch is written idempotently (by batch id)
    into the accepted table, partitioned by country, and the quarantine.  Rows of a country are brought together
    first, since every task of the deduplication has some of each country and would write a file for it.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.parquet(source_dir).select(*ROAD_COLUMNS)
    files = listed_road_files(road_files, readable_only=True)
    rows = (
        stream.join(F.broadcast(files), "source_file", "left_semi")
        .dropDuplicates(["source_file", "fid"])
        .withColumn("country", road_file_country(F.col("source_file")))
        .withColumn("road_id", road_id(F.col("osm_id")))
        .withColumn("reason", ingest_reason())
    )
    accepted_path = os.path.join(out_dir, "roads")
    quarantine_path = os.path.join(out_dir, "quarantine")

    def write(batch: DataFrame, batch_id: int):
        batch.persist()
        with adaptive(batch.sparkSession):
            append_batch(batch.where(F.col("reason").isNull()).select(*INGEST_COLUMNS).hint("rebalance", "country"),
                         accepted_path, batch_id, ["country"])
            append_batch(batch.where(F.col("reason").isNotNull()).select(*INGEST_COLUMNS, "reason").hint("rebalance"),
                         quarantine_path, batch_id)
        batch.unpersist()

    w = rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or {"availableNow": True})).start()


INGEST_SCHEMA = ("country string, source_file string, fid bigint, osm_id string, road_id bigint, "
                 "osm_type string, highway string, surface string, smoothness string, "
                 "tags map<string,string>, geometry string, batch_id bigint")


def read_accepted(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(INGEST_SCHEMA).parquet(os.path.join(out_dir, "roads")).select(*INGEST_COLUMNS)
