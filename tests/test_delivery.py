"""Deliveries from hand-written archives to the enriched table.  All roads and predictions are made up."""

import datetime
import io
import json
import os
import zipfile

import pyarrow.parquet as pq
import pytest

from pavemap.operators.delivery import road_changes
from pavemap.sinks.files import export_run, latest_run
from pavemap.sinks.tables import write_table

NAME = "hotosm_{}_roads_lines_t0_{}"
KML = """<?xml version="1.0" encoding="UTF-8"?><kml xmlns="http://www.opengis.net/kml/2.2"><Document><Placemark>
<ExtendedData><SchemaData><SimpleData name="osm_id">31</SimpleData><SimpleData name="width">3 m</SimpleData></SchemaData>
</ExtendedData><LineString><coordinates>1.00,2 3,4</coordinates></LineString></Placemark></Document></kml>"""


def zipped(**members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def collection(ids, crs=None, indent=None):
    features = [{"type": "Feature", "properties": {"osm_id": i, "osm_type": "ways_line", "surface": "mud", "lanes": None,
                                                   "name": "é"},
                 "geometry": {"type": "MultiLineString", "coordinates": [[[1.5, 2], [3.123456789, 4]]]}} for i in ids]
    declared = {"crs": {"type": "name", "properties": {"name": f"urn:ogc:def:crs:EPSG::{crs}"}}} if crs else {}
    return json.dumps({"type": "FeatureCollection", **declared, "features": features}, indent=indent, ensure_ascii=False)


def archive(country, kind, text, folder=""):
    name = NAME.format(country, kind)
    return f"{name}.zip", zipped(**{f"{folder}{name}.{kind}": text, "README.txt": "about"})


@pytest.fixture(scope="module")
def archives(spark):
    rows = [
        archive("ken", "geojson", collection([11, 12, 12], indent=2)), archive("moz", "geojson", collection([21], 3857)),
        archive("tza", "kml", KML), archive("uga", "kml", KML[:-40]), archive("eth", "geojson", collection([1])[:-5]),
        archive("nga", "geojson", collection([1]), folder="old/"), archive("gha", "geojson", collection([])),
        (NAME.format("mli", "shp") + ".zip", b"no archive"), ("other.zip", b""), (NAME.format("ben", "kml") + ".zip", None),
        (NAME.format("moz", "gpkg") + ".zip", zipped(**{NAME.format("moz", "b") + ".gpkg": "no database"}))]
    return spark.createDataFrame(rows, "archive_name string, content binary")


@pytest.fixture(scope="module")
def predictions(spark, tmp_path_factory):
    """A folder with one current file and one of the older version."""
    folder = str(tmp_path_factory.mktemp("predictions"))
    now = datetime.datetime(2024, 1, 1)
    schema = ("osm_id string, continent string, country string, country_iso_a3 string, urban boolean, urban_area string, "
              "osm_tags_highway string, osm_tags_surface string, osm_surface string, osm_surface_class string, "
              "pred_class string, combined_surface_osm_priority string, combined_surface_DL_priority string, pred_label int, "
              "changeset_timestamp timestamp_ntz, mean_timestamp timestamp_ntz, length double, predicted_length double, "
              "n_of_predictions_used bigint, geometry string")

    def row(osm_id, country, pred):
        return (osm_id, "Africa", country[:2], country, False, None, "track", None, None, None, pred, None, pred, 0, now, now,
                1000.0, 500.0, 3, "LINESTRING (1 2, 3 4)")

    for name, rows in (("predictions_updated_1.parquet", [row("way/11", "KEN", "paved"), row("way/21", "MOZ", "paved")]),
                       ("predictions_1.parquet", [row("way/12", "KEN", "unpaved")])):
        pq.write_table(spark.createDataFrame(rows, schema).toArrow(), os.path.join(folder, name))
    return folder


def test_changed_roads(spark):
    schema = "country string, road_id long, highway string, surface string"
    old = [("KEN", 1, "a", "mud"), ("KEN", 1, "a ", " mud"), ("KEN", 2, "a", None), ("KEN", 3, "a", "x"), ("KEN", None, "a", "b")]
    new = [("KEN", 1, "a", "mud"), ("KEN", 2, "a", "é"), ("KEN", 2, "a", "z"), ("KEN", 4, "", ""), ("KEN", 5, None, "x")]
    got = sorted(tuple(r) for r in road_changes(*(spark.createDataFrame(rows, schema) for rows in (old, new))).collect())
    assert got == [("KEN", 2, "changed", [], ["z", "é"]), ("KEN", 3, "removed", ["x"], []), ("KEN", 4, "added", [], []),
                   ("KEN", 5, "added", [], ["x"])]


def test_a_stopped_run_is_never_current(tmp_path):
    folder = str(tmp_path / "exports")
    assert latest_run(folder) is None
    with export_run(folder) as first:
        for name in "abc":
            open(f"{first}/{name}", "w").close()
    with pytest.raises(RuntimeError):
        with export_run(folder) as stopped:
            open(f"{stopped}/a", "w").close()
            raise RuntimeError
    assert latest_run(folder) == first
    with export_run(folder) as second:
        open(f"{second}/a", "w").close()
    assert latest_run(folder) == second and sorted(os.listdir(second)) == ["_SUCCESS", "a"]


def test_a_dominant_country_is_written_by_several_tasks(spark, tmp_path):
    names = ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.minPartitionSize")
    usual = {n: spark.conf.get(n) for n in names}
    try:
        for name in names:
            spark.conf.set(name, "16k")
        rows = spark.range(0, 40000, 1, 8).selectExpr("if(id < 39000, 'NGA', 'KEN') AS country", "sha2(string(id), 256) AS value")
        write_table(rows, str(tmp_path / "table"), partition_by=["country"])
    finally:
        for name, value in usual.items():
            spark.conf.set(name, value)
    files = {d: len([f for f in os.listdir(tmp_path / "table" / d) if f.endswith(".parquet")])
             for d in ("country=NGA", "country=KEN")}
    assert files["country=NGA"] > 3 and files["country=KEN"] <= 2
