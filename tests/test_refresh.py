"""Measured lengths, refreshed labels, grid cells and zipped files, with values worked out by hand."""

import math
import zipfile

import pytest
from pyspark.sql import functions as F
from pavemap.operators.refresh import EARTH_RADIUS_M, line_length, refresh_labels
from pavemap.operators.reports import grid_cell

DEGREE = math.pi / 180 * EARTH_RADIUS_M


@pytest.mark.parametrize("wkt, degrees", [
    ("LINESTRING (0 0, 1 0)", 1), ("LINESTRING (1 0, 0 0, 0 2)", 3), ("LINESTRING (5 5)", 0),
    ("MULTILINESTRING ((0 0, 0 1), (50 0, 51 0))", 2),
    ("LINESTRING EMPTY", None), ("POINT (1 2)", None), ("POLYGON ((0 0, 1 0, 0 0))", None), ("", None), (None, None)])
def test_line_length(spark, wkt, degrees):
    (got,) = spark.createDataFrame([(wkt,)], "g string").select(line_length(F.col("g"))).first()
    assert got == (None if degrees is None else pytest.approx(degrees * DEGREE, abs=1e-3))


@pytest.mark.parametrize("text, size, cell", [
    ("12.3", "0.1", 123), ("-0.05", "0.1", -1), ("0.3", "0.1", 3), ("-0.3", "0.1", -3), ("7", "2.5", 2), ("-7", "10", -1),
    ("", "0.1", None), (None, "0.1", None)])
def test_grid_cells_are_exact(spark, text, size, cell):
    assert spark.createDataFrame([(text,)], "c string").select(grid_cell(F.col("c"), size)).first()[0] == cell


def test_a_second_refresh_changes_nothing(spark):
    predictions = spark.sql("""
        SELECT * FROM VALUES ('way/1', 'dirt', 'unpaved', 'paved', TIMESTAMP_NTZ'2024-01-01'),
                             ('way/1', 'dirt', 'unpaved', 'paved', TIMESTAMP_NTZ'2026-01-01'),
                             ('way/2', 'dirt', 'unpaved', NULL, TIMESTAMP_NTZ'2024-01-01')
        AS p(osm_id, osm_tags_surface, osm_surface_class, pred_class, changeset_timestamp)""").withColumns({
            "osm_tags_highway": F.lit("track"), "combined_surface_osm_priority": F.col("osm_surface_class"),
            "combined_surface_DL_priority": F.coalesce("pred_class", "osm_surface_class")})
    latest = spark.sql("SELECT 'way/1' osm_id, map('surface', 'asphalt') tags, TIMESTAMP_NTZ'2025-01-01' updated_at")
    once = refresh_labels(predictions, latest)
    twice = refresh_labels(once.drop("refreshed"), latest)
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)
    got = {(r.osm_id, r.changeset_timestamp.year): (r.osm_tags_highway, r.osm_tags_surface, r.osm_surface_class)
           for r in once.collect()}
    assert got == {("way/1", 2025): (None, "asphalt", "paved"), ("way/1", 2026): ("track", "dirt", "unpaved"),
                   ("way/2", 2024): ("track", "dirt", "unpaved")}
