"""Vector-format round trips on rows the tests build, and export layouts."""

import json
import os
import tempfile
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pavemap.functions.wkt import normalise_wkt
from pavemap.plans.exports import tag_columns
from pavemap.sinks import geojson as geojson_sink
from pavemap.sinks import geopackage as gpkg_sink
from pavemap.sources.roads import file_road_rows

SCHEMA = ("source_file string, fid bigint, osm_id string, osm_type string, highway string, surface string, "
          "smoothness string, tags map<string,string>, geometry string")
A = "hotosm_ken_roads_lines_t0_geojson.geojson"
B = "hotosm_nga_roads_lines_t0_kml.kml"
# Made-up road rows: non-ASCII names, keys with ':' and '_', markup characters,
# NULL fields and geometry, a multi-line geometry and an exact repeat.
ROWS = [
    (A, 1, "101", "ways_line", "primary", "asphalt", None, {"name": "Mũthaiga Rd", "name:en": "M <&> Rd"},
     "LINESTRING (36.8000001 -1.2500002, 36.8100003 -1.2600004)"),
    (A, 2, "102.0", "ways_line", "track", None, "bad", {"name_en": "x", "name:zh_pinyin": "lù"},
     "MULTILINESTRING ((1.1 2.2, 3.3 4.4), (5.5 6.6, 7.7 8.8))"),
    (A, 2, "102.0", "ways_line", "track", None, "bad", {"name_en": "x", "name:zh_pinyin": "lù"},
     "MULTILINESTRING ((1.1 2.2, 3.3 4.4), (5.5 6.6, 7.7 8.8))"),
    (B, 1, " 7", None, None, "gravel", None, {}, None),
    (B, 2, "bad", "ways_line", "residential", "Asphalt", None, {"lanes": "2"}, "LINESTRING (-0.1 0.2, 0.3 -0.4)"),
]


@pytest.fixture(scope="module")
def roads(spark):
    return file_road_rows(spark.createDataFrame(ROWS, SCHEMA))


def canon(df):
    cols = ["source_file", "fid", "osm_id", "osm_type", "highway", "surface", "smoothness"]
    rows = df.withColumn("g", normalise_wkt(F.col("geometry"), 7)).collect()
    out = [tuple(r[c] for c in cols) + (tuple(sorted(r["tags"].items())), r["g"]) for r in rows]
    return sorted(out, key=repr)


def test_zipped_country_export_holds_one_valid_collection(spark, small):
    from pavemap.plans.enrichment import enriched

    folder = tempfile.mkdtemp(dir="/tmp")
    rows = enriched(spark, small)
    manifest = {r.country: r for r in geojson_sink.export_countries(rows, folder, "t", zipped=True).collect()}
    counts = {r[0]: r[1] for r in rows.groupBy(F.lower("country")).count().collect()}
    assert {k: v.features for k, v in manifest.items()} == counts
    assert sorted(os.listdir(folder)) == sorted(f"t_{c}_roadsurface_lines.geojson.zip" for c in counts)
    with zipfile.ZipFile(os.path.join(folder, manifest["ken"].file_name)) as z:
        assert z.namelist() == ["t_ken_roadsurface_lines.geojson"]
        doc = json.loads(z.read(z.namelist()[0]))
    assert doc["type"] == "FeatureCollection" and len(doc["features"]) == counts["ken"]
    props = doc["features"][0]["properties"]
    assert list(props)[:3] == ["continent", "country_iso_a2", "country_iso_a3"]


def test_parts_never_exceed_the_limit_and_cover_every_row(spark, small):
    from pavemap.plans.enrichment import enriched

    folder = tempfile.mkdtemp(dir="/tmp")
    rows = enriched(spark, small)
    manifest = geojson_sink.export_countries(rows, folder, "t", zipped=False, max_features=4).collect()
    assert max(r.features for r in manifest) <= 4
    assert sum(r.features for r in manifest) == rows.count()
    total = 0
    for r in manifest:
        with open(os.path.join(folder, r.file_name)) as fh:
            total += len(json.load(fh)["features"])
    assert total == rows.count()
    split = [r for r in manifest if r.part is not None]
    assert split and all(r.file_name.endswith(f"_{r.part}.geojson") for r in split)


def test_archive_expansion_lists_members_and_flags_broken_archives(spark):
    from pavemap.sources.archives import road_files_listing
    from pavemap.sources.manifest import road_archive_manifest

    folder, out = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    # Made-up archives for the test: a road export with a metadata leftover,
    # a shapefile set, a nested zip and a file that is not a zip at all.
    with zipfile.ZipFile(os.path.join(folder, "hotosm_ken_roads_lines_geojson.zip"), "w") as z:
        z.writestr("hotosm_ken_roads_lines_geojson.geojson", '{"type":"FeatureCollection","features":[]}')
        z.writestr("hotosm_ken_roads_lines_geojson_metadata.txt", "about")
    with zipfile.ZipFile(os.path.join(folder, "hotosm_moz_roads_lines_shp.zip"), "w") as z:
        for ext in ("shp", "shx", "dbf", "prj"):
            z.writestr(f"hotosm_moz_roads_lines_shp.{ext}", b"x")
    with zipfile.ZipFile(os.path.join(folder, "hotosm_tza_roads_lines_kml.zip"), "w") as z:
        z.writestr("hotosm_tza_roads_lines_kml.kml.zip", b"PK")
    with open(os.path.join(folder, "hotosm_nga_roads_lines_geojson.zip"), "wb") as fh:
        fh.write(b"not a zip")
    listing = road_files_listing(spark, folder, extract_to=out)
    rows = {(r.archive_name, r.member_name): r for r in listing.collect()}
    assert len(rows) == 8
    broken = rows[("hotosm_nga_roads_lines_geojson.zip", None)]
    assert broken.error and broken.bytes is None
    manifest = {r.member_name: r.format for r in road_archive_manifest(listing).collect()}
    assert manifest == {"hotosm_ken_roads_lines_geojson.geojson": "geojson", "hotosm_moz_roads_lines_shp.shp": "shp"}
    assert "hotosm_ken_roads_lines_geojson.geojson" in os.listdir(out)
    assert not any(f.endswith((".txt", ".zip")) for f in os.listdir(out))


def test_folder_listings_feed_the_same_operators(spark):
    from pavemap.sources.manifest import road_archive_manifest, road_files_in_folder
    from pavemap.sources.partitions import partition_inventory, prediction_files_in_store

    folder = tempfile.mkdtemp(dir="/tmp")
    for name in ("hotosm_ken_roads_lines_a.geojson", "hotosm_ken_roads_lines_a.shx", "notes.txt"):
        with open(os.path.join(folder, name), "w") as fh:
            fh.write("x")
    man = road_archive_manifest(road_files_in_folder(spark, folder)).collect()
    assert [(r.member_name, r.country, r.format) for r in man] == [
        ("hotosm_ken_roads_lines_a.geojson", "KEN", "geojson")]

    store = tempfile.mkdtemp(dir="/tmp")
    for part in ("Africa/country=KE", "Africa/country=NA", "Europe/country=XK", "_tmp"):
        os.makedirs(os.path.join(store, part), exist_ok=True)
        with open(os.path.join(store, part, "part-0.parquet"), "w") as fh:
            fh.write("x")
    codes = spark.createDataFrame([("KE", "KEN"), ("NA", "NAM")], "alpha_2 string, alpha_3 string")
    inv = {r.path: (r.code, r.alpha_3) for r in partition_inventory(
        prediction_files_in_store(spark, store), codes).collect()}
    assert inv == {"Africa/country=KE": ("KE", "ken"), "Africa/country=NA": ("NA", "nam"),
                   "Europe/country=XK": ("XK", None)}


def test_attribute_names_that_differ_in_case_stay_apart():
    names = tag_columns(["width", "Width", "urban", "Urban", "tag:urban"], ["urban"])
    assert names == {"Urban": "tag:Urban", "Width": "Width", "tag:urban": "tag:tag:urban", "urban": "tag:urban:2",
                     "width": "tag:width"}
    assert len({n.lower() for n in names.values()}) == 5


def tasks_used(read):
    """Number of tasks that gave rows."""
    return read.select(F.spark_partition_id()).distinct().count()


def test_geopackage_shapes_need_no_text_when_inserted():
    """Binary and bounds are all that the task of a file gets of a geometry."""
    texts = ["LINESTRING (1 2, 3 0)", None, "", "POINT (5 6)", "LINESTRING EMPTY"]
    shapes = gpkg_sink._shapes(pa.array(texts)).to_pylist()
    assert [s["box"] for s in shapes] == [[1, 0, 3, 2], None, None, [5, 6, 5, 6], None]
    assert [s["geom"] for s in shapes] == [gpkg_sink.gpkg_geometry(t) if t else None for t in texts]
