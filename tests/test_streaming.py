"""Streaming jobs: final state equals the batch job, also across a restart."""

import datetime
import os
import shutil
import tempfile

import pytest
from pavemap.plans.catalog import latest_road_resources
from pavemap.plans.ingest import road_feature_ingest
from pavemap.sources.tables import Tables
from pavemap.streaming.catalog import read_latest, start_latest_resources_stream
from pavemap.streaming.ingest import read_accepted, start_road_ingest
from tests.compare import rows_of_spark


def same(a, b):
    key = repr
    assert sorted(rows_of_spark(a), key=key) == sorted(rows_of_spark(b), key=key)


def split_files(df, folder, pieces):
    """Write a table as `pieces` files, then return them one by one (arrivals)."""
    staging = tempfile.mkdtemp(dir="/tmp")
    df.repartition(pieces).write.mode("overwrite").parquet(staging)
    files = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    os.makedirs(folder, exist_ok=True)
    return [os.path.join(staging, f) for f in files]


def arrive(path, folder):
    shutil.copy(path, os.path.join(folder, os.path.basename(path)))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(dir="/tmp")


def test_road_ingest_stream_deduplicates_across_batches(spark, odd, work):
    feats = Tables(spark, odd).road_features
    arrivals = os.path.join(work, "arrivals")
    for f in split_files(feats, arrivals, 3):
        arrive(f, arrivals)
    out = os.path.join(work, "out")
    start_road_ingest(spark, arrivals, feats.schema, Tables(spark, odd).road_files, out,
                      os.path.join(work, "ckpt"), max_files=1).awaitTermination()
    same(read_accepted(spark, out), road_feature_ingest(spark, odd))


def test_latest_resources_stream_handles_late_rows(spark, odd, work):
    cat = Tables(spark, odd).catalog_datasets
    arrivals = os.path.join(work, "arrivals")
    # Highest search ranks first, so better resources can arrive late.
    staging = tempfile.mkdtemp(dir="/tmp")
    cat.orderBy(cat.search_rank.desc()).coalesce(1).write.mode("overwrite").parquet(staging)
    files = split_files(spark.read.parquet(staging), arrivals, 4)
    for f in files:
        arrive(f, arrivals)
    out = os.path.join(work, "out")
    start_latest_resources_stream(spark, arrivals, cat.schema, out, os.path.join(work, "ckpt"),
                                  max_files=1).awaitTermination()
    same(read_latest(spark, out), latest_road_resources(spark, odd))


def test_road_ingest_stream_writes_few_files(spark, work):
    """Made-up roads of two countries, whose deduplication is spread over all tasks."""
    files = [f"hotosm_{c}_roads_lines_t0_geojson.geojson" for c in ("ken", "nga")]
    feats = spark.createDataFrame(
        [(f, i, str(i), "ways_line", "track", None, None, {}, "LINESTRING (1 2, 3 4)") for f in files for i in range(200)],
        "source_file string, fid long, osm_id string, osm_type string, highway string, surface string, "
        "smoothness string, tags map<string,string>, geometry string")
    arrivals, out = os.path.join(work, "arrivals"), os.path.join(work, "out")
    feats.write.parquet(arrivals)
    listing = spark.createDataFrame([(i, f + ".zip", f, 9, datetime.datetime(2025, 1, 1), None) for i, f in enumerate(files)],
                                    "file_id long, archive_name string, member_name string, bytes long, "
                                    "modified timestamp_ntz, error string")
    start_road_ingest(spark, arrivals, feats.schema, listing, out, os.path.join(work, "ckpt")).awaitTermination()
    assert read_accepted(spark, out).count() == 400
    assert len(spark.read.parquet(os.path.join(out, "roads")).inputFiles()) == 2
