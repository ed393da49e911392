"""Values that exports must not lose or change.  Expected values are worked out by hand."""

import datetime
import glob
import json

from pyspark.sql import functions as F

from pavemap.functions.wkt import normalise_wkt
from pavemap.operators.catalog import iso_text
from pavemap.operators.quality import failing_rows, unknown_surface_values
from pavemap.plans.exports import widen
from pavemap.sinks.geojson import properties_json
from pavemap.sinks.tables import write_lists


def test_null_list_entry_is_written(spark, tmp_path):
    df = spark.createDataFrame([("a", None), ("a", "KEN"), ("b", "UGA")], "list string, country string")
    write_lists(df, str(tmp_path), "list", "country", ["a"])
    (path,) = glob.glob(f"{tmp_path}/a*/part-*.csv")
    with open(path) as f:
        assert f.read().splitlines() == ["country", '""', "KEN"]


def test_coordinates_are_rounded_once(spark):
    text = spark.range(1).select(normalise_wkt(F.lit("LINESTRING (1.0000004999999 2, 3.5 4)"))).first()[0]
    assert text == "LINESTRING (1 2, 3.5 4)"


def test_tags_named_like_columns_survive(spark):
    df = spark.createDataFrame([("KEN", True, {"urban": "yes", "name": "A1"}, "g")],
                               "country string, urban boolean, tags map<string,string>, geometry string")
    assert json.loads(df.select(properties_json(["urban"], F.col("tags"))).first()[0]) == {
        "urban": True, "name": "A1", "tag:urban": "yes"}
    assert widen(df, ["urban"]).first().asDict() == {
        "country": "KEN", "urban": True, "name": "A1", "tag:urban": "yes", "geometry": "g"}


def test_times_without_a_zone_do_not_move(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(datetime.datetime(2024, 3, 10, 2, 30),), (datetime.datetime(2024, 1, 1, 0, 0, 1, 500),),
                                    (None,)], "t timestamp_ntz")
        assert [r[0] for r in df.select(iso_text(F.col("t"))).collect()] == [
            "2024-03-10T02:30:00", "2024-01-01T00:00:01.000500", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_countries_without_tagged_surface_are_reported(spark):
    roads = spark.createDataFrame([("f", 1, "KEN", None), ("g", 1, "UGA", "lava")],
                                  "source_file string, fid long, country string, surface string")
    assert sorted(map(tuple, unknown_surface_values(roads).collect())) == [
        ("KEN", 0, 0, None, None), ("UGA", 1, 1, 1.0, "lava")]


def test_missing_length_is_no_bad_length(spark, small):
    preds = spark.read.parquet(f"{small}/surface_predictions.parquet").withColumn("length", F.lit(None).cast("double"))
    assert failing_rows(preds).where(F.array_contains("reasons", "bad_length")).count() == 0
