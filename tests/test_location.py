"""Predictions found by location, against a search through all pairs with flat distances."""

import math

import pytest

from pavemap.operators.location import line_distance, match_by_location
from pavemap.operators.refresh import EARTH_RADIUS_M
from pavemap.plans.refresh import road_location_match
from tests.compare import duck

METRE = 180 / math.pi / EARTH_RADIUS_M


def wkt(*points, x=0.0, y=0.0):
    """A line near (x, y) from points in metres."""
    return "LINESTRING (" + ", ".join(
        f"{x + a * METRE / math.cos(math.radians(y)):.9f} {y + b * METRE:.9f}" for a, b in points) + ")"


@pytest.mark.parametrize("a, b, metres", [
    ([(0, 0), (100, 0)], [(100, 3), (0, 3)], 3),
    ([(0, 0), (100, 0)], [(0, 0), (50, 4), (100, 0)], 4),
    ([(0, 0), (100, 0)], [(0, 0), (60, 0)], 40),
    ([(0, 0), (100, 0)], [(50, 0)], 50),
    ([(0, 0), (0, 0)], [(3, 4)], 5)])
def test_distance_of_lines(a, b, metres):
    for x, y in ((0, 0), (179.9999, 60), (-70, -40)):
        assert line_distance(wkt(*a, x=x, y=y), wkt(*b, x=x, y=y)) == pytest.approx(metres, rel=1e-3)


def test_gaps_of_a_multi_line_are_no_line():
    whole = wkt((0, 0), (40, 0), (60, 0), (100, 0))
    points = whole[len("LINESTRING ("):-1].split(", ")
    parts = f"MULTILINESTRING (({', '.join(points[:2])}), ({', '.join(points[2:])}))"
    middle = wkt((0, 0), (50, 0), (100, 0))
    assert line_distance(whole, middle) < 0.01 and line_distance(parts, middle) == pytest.approx(10, rel=1e-3)


def test_nearest_prediction_within_the_limit(spark):
    def far(gap, y=50.0):
        return wkt((0, gap), (90_000, gap), y=y)
    line = [(0, 0), (70, 20), (100, 0)]
    near = [(0, 6), (70, 26), (100, 6)]
    roads = [(1, "AAA", wkt(*line)), (1, "AAA", wkt(*line)), (2, "BBB", wkt(*line)), (3, "AAA", wkt(*line, x=1)),
             (4, "AAA", far(0)), (5, "AAA", None), (6, "AAA", "POINT (0 0)"), (7, "AAA", "LINESTRING EMPTY"), (8, None, wkt(*line)),
             (9, "AAA", "LINESTRING (a b, 1 2)")]
    offers = [("AAA", "way/3", wkt(*near)), ("AAA", "way/2", wkt(*reversed(near))), ("AAA", "way/2", wkt(*reversed(near))),
              ("AAA", "way/1", wkt(*[(a, b + 9) for a, b in line])), ("AAA", "way/0", wkt(*[(a, b + 11) for a, b in line])),
              ("AAA", "way/7", far(8)), ("AAA", "way/6", far(12)), ("BBB", "way/8", wkt(*line, x=1)), ("AAA", "way/9", "POINT (0 0)")]
    found = match_by_location(spark.createDataFrame(roads, "fid long, country string, geometry string"), spark.createDataFrame(
        offers, "p_country string, p_osm_id_original string, p_geometry string"), 10.0).collect()
    assert sorted((r.fid, r.p_osm_id_original) for r in found) == [(1, "way/2"), (1, "way/2"), (4, "way/7")]


def test_job_finds_what_a_search_through_all_pairs_finds(spark, odd):
    got = {(r.source_file, r.fid): r.prediction_osm_id for r in road_location_match(spark, odd).collect()}
    rows = duck(odd).sql(r"""
        WITH p AS (SELECT DISTINCT t.token, osm_id, geometry, regexp_extract(osm_id, '/([0-9]+)$', 1) AS number
                   FROM surface_predictions, unnest(regexp_extract_all(upper(country_iso_a3), '[A-Z]+')) AS t(token)
                   WHERE source_file GLOB 'predictions_updated_*.parquet'),
             r AS (SELECT DISTINCT source_file, fid, geometry, upper(regexp_extract(source_file, '^hotosm_(.*?)_roads_lines_', 1)) AS c,
                          regexp_extract(trim(osm_id), '^([0-9]+)(\.0)?$', 1) AS number
                   FROM road_features WHERE source_file IN (SELECT member_name FROM road_files))
        SELECT r.source_file, r.fid, r.geometry, p.osm_id, p.geometry FROM r JOIN p ON r.c = p.token
        WHERE NOT EXISTS (FROM p q WHERE q.token = r.c AND q.number = r.number AND q.number <> '')
          AND r.geometry LIKE '%(%' AND p.geometry LIKE '%(%'""").fetchall()
    want = {}
    for source, fid, road, name, line in rows:
        first, other = (tuple(map(float, g[g.rindex("(") + 1:].split(",")[0].split())) for g in (road, line))
        if abs(first[1] - other[1]) > 0.5:
            continue
        distance = line_distance(road, line)
        if distance <= 10:
            want.setdefault((source, fid), []).append((distance if distance >= 0.01 else 0.0, name))
    assert got == {key: min(found)[1] for key, found in want.items()} and got
