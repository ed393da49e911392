"""Hand-worked enrichment case: label precedence, NULL rules and country tokens.

All rows are made up for the test.
"""

import datetime

import pytest
from pyspark.sql import functions as F

from pavemap.operators.coverage import enrichment_coverage
from pavemap.operators.enrich import enrich_roads
from pavemap.sources.predictions import stage_predictions
from pavemap.sources.roads import file_road_rows

ROAD_SCHEMA = ("source_file string, fid bigint, osm_id string, osm_type string, highway string, surface string, "
               "smoothness string, tags map<string,string>, geometry string")
PRED_SCHEMA = ("osm_id string, source_file string, continent string, country string, country_iso_a3 string, "
               "urban boolean, urban_area string, osm_tags_highway string, osm_tags_surface string, "
               "osm_surface_class string, osm_surface string, pred_class string, pred_label int, "
               "combined_surface_osm_priority string, combined_surface_DL_priority string, "
               "changeset_timestamp timestamp_ntz, mean_timestamp timestamp_ntz, length double, "
               "predicted_length double, n_of_predictions_used bigint, geometry string")

KEN = "hotosm_ken_roads_lines_t0_geojson.geojson"
MLI = "hotosm_mli_roads_lines_t0_geojson.geojson"
ROADS = [
    (KEN, 1, "1", "residential", "asphalt"), (KEN, 2, "2", "track", "gravel"), (KEN, 3, "3", "path", None),
    (KEN, 4, "4", "primary", "sett"), (KEN, 5, "5", "service", "Asphalt"), (KEN, 6, "bad", "track", None),
    (KEN, 7, "7", "tertiary", "mud"), (KEN, 8, "8", "track", "dirt"), (MLI, 1, "9", "track", "sand"),
]
# osm_id, iso_a3, tag highway, tag surface, osm class, pred class, osm-first, dl-first, length, predicted
PREDS = [
    ("way/1", "KEN", "secondary", "concrete", "paved", "unpaved", "paved", "unpaved", 1000.0, 400.0),
    ("way/2", "KEN", None, None, None, "paved", None, None, 2000.0, 500.0),
    ("way/3", "ken, UGA", None, None, None, "unpaved", None, None, 3000.0, 1500.0),
    ("way/4", "KENYA", None, None, None, "unpaved", None, None, 900.0, 900.0),
    ("way/5", "KEN", None, None, None, None, None, "paved", 500.0, None),
    ("way/7", "KEN", None, "asphalt", None, None, "paved", None, 250.0, None),
    ("way/8", "KEN", None, None, None, "paved", None, None, 100.0, 100.0),
    ("relation/8", "KEN", None, None, None, "unpaved", None, None, 200.0, 50.0),
    ("way/9", "KEN", None, None, None, "paved", None, None, float("nan"), None),
]


@pytest.fixture(scope="module")
def golden(spark):
    roads = spark.createDataFrame(
        [(f, fid, oid, "ways_line", hw, sf, None, {}, "LINESTRING (1 2, 3 4)") for f, fid, oid, hw, sf in ROADS],
        ROAD_SCHEMA)
    ts = datetime.datetime(2024, 1, 1)
    preds = spark.createDataFrame(
        [(oid, "predictions_updated_000_0.parquet", "Africa", "KE", a3, False, None, th, tsurf, oc, None, pc,
          None, of, df, ts, ts, ln, pl, None, "LINESTRING (1 2, 3 4)")
         for oid, a3, th, tsurf, oc, pc, of, df, ln, pl in PREDS], PRED_SCHEMA)
    r = file_road_rows(roads)
    s = stage_predictions(preds)
    return enrich_roads(r, s), r, s


def _key(t):
    return tuple("" if v is None else str(v) for v in t)


def test_golden_enriched_rows(golden):
    enriched, _, _ = golden
    got = sorted(
        (r.road_osm_id, r.osm_id, r.highway, r.surface, r.osm_surface_class, r.combined_surface_osm_priority,
         r.combined_surface_DL_priority, r.osm_length)
        for r in enriched.collect())
    expected = sorted([
        ("1", 1, "secondary", "concrete", "paved", "paved", "unpaved", 1000.0),
        ("2", 2, "track", "gravel", "unpaved", "unpaved", "paved", 2000.0),
        ("3", 3, "path", None, None, "unpaved", "unpaved", 3000.0),
        ("4", None, "primary", "sett", "paved", "paved", "paved", None),
        ("5", 5, "service", "Asphalt", None, None, None, 500.0),
        ("bad", None, "track", None, None, None, None, None),
        ("7", 7, "tertiary", "asphalt", "unpaved", "paved", "unpaved", 250.0),
        ("8", 8, "track", "dirt", "unpaved", "unpaved", "paved", 100.0),
        ("8", 8, "track", "dirt", "unpaved", "unpaved", "unpaved", 200.0),
        ("9", 9, "track", "sand", None, None, None, None),
    ], key=_key)
    assert sorted(got, key=_key) == expected


def test_golden_coverage(golden):
    _, roads, staged = golden
    got = {(r.list, r.country_iso_a3) for r in enrichment_coverage(roads, staged).collect()}
    assert got == {("countries_in_both_data", "KEN"), ("countries_not_in_our_data", "MLI"),
                   ("countries_not_in_hots", "KENYA"), ("countries_not_in_hots", "ken, UGA")}


def test_enrichment_never_loses_a_road(spark, odd):
    from pavemap.plans.enrichment import enriched, road_table

    roads = road_table(spark, odd).select("source_file", "fid").distinct()
    out = enriched(spark, odd).select("source_file", "fid").distinct()
    assert roads.exceptAll(out).count() == 0 and out.exceptAll(roads).count() == 0


def test_a_hot_id_among_predictions_is_split_without_changing_the_result(spark, golden):
    from pavemap.operators.enrich import enrich_roads

    _, roads, staged = golden
    # Made-up hot id for the test: road 8 matched by thousands of predictions that differ in one column only.
    copies = 60_000
    hot = staged.where("osm_id = 8").crossJoin(spark.range(copies)).withColumn(
        "urban_area", F.sha2(F.col("id").cast("string"), 256)).drop("id")
    settings = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    usual = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = enrich_roads(roads, staged.unionByName(hot.repartition(8)))
        got = rows.drop("urban_area", "tags").groupBy(*[c for c in rows.columns if c not in ("urban_area", "tags")]).count()
        found = {repr(r[:-1]): r["count"] for r in got.collect()}
        plan = got._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    assert "skew=true" in plan
    plain = enrich_roads(roads, staged).drop("urban_area", "tags").collect()
    want = {}
    for row in plain:
        want[repr(tuple(row))] = want.get(repr(tuple(row)), 0) + (1 + copies if row.osm_id == 8 else 1)
    assert found == want
