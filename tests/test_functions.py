"""Column functions against plain-Python versions of the same rules."""

import json
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from pavemap.functions.countries import country_tokens, road_file_country
from pavemap.functions.globs import glob_to_regex
from pavemap.functions.ids import prediction_id, road_id
from pavemap.functions.timestamps import parse_catalog_time
from pavemap.functions.vocab import PAVED, UNPAVED, loose_surface_class, surface_class
from pavemap.functions.wkt import geojson_to_wkt, normalise_wkt, point_count, wkt_to_geojson, wkt_to_geojson_rounded


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_vocabularies_are_exact_and_disjoint(spark):
    assert len(PAVED) == 13 and len(UNPAVED) == 19 and not set(PAVED) & set(UNPAVED)
    got = one_col(spark, ["asphalt", "Asphalt", "asphalt ", "asphalt;gravel", "gravel", None, "concrete:plates"],
                  surface_class)
    assert got == ["paved", None, None, None, "unpaved", None, "paved"]
    assert one_col(spark, [" \tAsphalt ", "MUD", "x"], loose_surface_class) == ["paved", "unpaved", None]


def test_prediction_id(spark):
    vals = ["way/12", "relation/7", "node/5", "way/x", "way/", "way/12/", "12", None, "way/99999999999999999999",
            "way/12\n"]
    assert one_col(spark, vals, prediction_id) == [12, 7, 5, None, None, None, None, None, None, None]


def test_road_id(spark):
    vals = ["123", "123.0", " 123", "123 ", "bad", "", "-", "None", None, "12.5", "1e3", "0012"]
    assert one_col(spark, vals, road_id) == [123, 123, 123, 123, None, None, None, None, None, None, None, 12]


def test_country_tokens_are_maximal_letter_runs(spark):
    vals = ["KEN, UGA", "ken;uga", "KEN / UGA", "KENYA", "KENX", None, " nga ", "KEN,KEN"]
    got = one_col(spark, vals, country_tokens)
    expected = [sorted(set(re.findall("[A-Z]+", v.upper()))) if v else [] for v in vals]
    assert [sorted(g) for g in got] == expected


def test_road_file_country(spark):
    vals = ["hotosm_ken_roads_lines_t0_geojson.geojson", "hotosm_ken_roads_lines_t0_geojson.GEOJSON",
            "HOTOSM_COD_roads_lines_x_geojson.geojson", "hotosm_moz_roads_lines_t0_shp.shx",
            "hotosm_tza_roads_lines_x_kml.kml.zip", "hotosm_uga_buildings_polygons_x.geojson",
            "hotosm_usa_texas_roads_lines_a_gpkg.gpkg"]
    assert one_col(spark, vals, road_file_country) == ["KEN", "KEN", None, None, None, None, "USA_TEXAS"]


@pytest.mark.parametrize("glob,name,ok", [
    ("predictions_updated_*.parquet", "predictions_updated_000_1.parquet", True),
    ("predictions_updated_*.parquet", "predictions_000_1.parquet", False),
    ("predictions_*.parquet", "predictions_updated_000_1.parquet", True),
    ("predictions_[0-9]*.parquet", "predictions_updated_000_1.parquet", False),
    ("predictions_[0-9]*.parquet", "predictions_003_1.parquet", True),
    ("predictions_?.parquet", "predictions_1.parquet", True),
])
def test_glob(glob, name, ok):
    assert bool(re.match(glob_to_regex(glob).replace(r"\z", r"\Z"), name)) is ok


def test_catalog_time(spark):
    vals = ["2021-01-02T03:04:05", "2021-1-2T3:4:5.25", "2021-01-02T03:04:05.123456", "2021-01-02T03:04:05Z",
            "2021-01-02 03:04:05", "2021-01-02T03:04:05+00:00", "n/a", "", None, "2021-13-02T03:04:05",
            "2021-01-02T03:04:05.1234567"]
    got = [None if v is None else v.isoformat() for v in one_col(spark, vals, parse_catalog_time)]
    assert got == ["2021-01-02T03:04:05", "2021-01-02T03:04:05.250000", "2021-01-02T03:04:05.123456",
                   None, None, None, None, None, None, None, None]


def _python_normalise(wkt):
    def fmt(t):
        s = format(Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP), "f")
        s = s.rstrip("0").rstrip(".") if "." in s else s
        return "0" if s in ("-0", "") else s

    m = re.match(r"\s*([A-Za-z]+)\s*\((.*)\)\s*$", wkt)
    t, body = m.group(1).upper(), m.group(2)

    def pts(s):
        return ", ".join(" ".join(fmt(n) for n in p.split()) for p in s.split(","))

    if t.startswith("MULTI"):
        parts = re.findall(r"\(([^()]*)\)", body)
        return f"{t} (" + ", ".join("(" + pts(p) + ")" for p in parts) + ")"
    return f"{t} ({pts(body)})"


def test_normalise_wkt_matches_decimal_rounding(spark):
    # Made-up coordinates for the test, including half-way and negative-zero cases.
    vals = ["LINESTRING (1.0000005 -0.0000004, 2.1234565 3)", "MULTILINESTRING ((1 2, 3 4), (5.5 6, -7.1 8.25))",
            "LINESTRING(10.1000000 20.0000001,  30 40)", "LINESTRING (-1.2345675 0.0000005)"]
    assert one_col(spark, vals, lambda c: normalise_wkt(c, 6)) == [_python_normalise(v) for v in vals]
    assert one_col(spark, vals, point_count) == [2, 4, 2, 1]


def test_geojson_geometry_round_trip(spark):
    vals = ["LINESTRING (1 2, 3.5 -4)", "MULTILINESTRING ((1 2, 3 4), (5 6, 7 8))", "POINT (1 2)"]
    got = one_col(spark, vals, lambda c: geojson_to_wkt(wkt_to_geojson(c)))
    assert got == vals


def test_rounded_geojson_equals_normalised_wkt_converted(spark):
    from pavemap.functions.wkt import wkt_to_geojson_rounded

    vals = ["LINESTRING (1.0000005 -0.0000004, 2.1234565 3)", "MULTILINESTRING ((1 2, 3 4), (5.5 6, -7.1 8.25))",
            "POINT (1.00000049 2)", None, "LINESTRING EMPTY"]
    direct = one_col(spark, vals, lambda c: wkt_to_geojson_rounded(c, 6))
    two_pass = one_col(spark, vals, lambda c: wkt_to_geojson(normalise_wkt(c, 6)))
    assert direct == two_pass


def test_glob_prefix_reaches_the_parquet_scan(spark, small):
    from pavemap.plans.enrichment import staged

    plan = staged(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(source_file), StringStartsWith(source_file,predictions_updated_)" in plan


def test_token_membership_agrees_with_bounded_regex(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    texts = st.text(alphabet="KENUGAkenuga ,;/-X1é", max_size=12)
    codes = st.sampled_from(["KEN", "UGA", "KE", "GA"])
    samples = []

    @settings(max_examples=200, deadline=None, database=None)
    @given(texts, codes)
    def collect(text, code):
        samples.append((text, code))

    collect()
    df = spark.createDataFrame(samples, "text string, code string")
    got = df.select("text", "code", F.array_contains(country_tokens(F.col("text")), F.col("code"))).collect()
    for text, code, member in got:
        expected = re.search(rf"(?<![A-Z]){code}(?![A-Z])", text.upper()) is not None
        assert member == expected, (text, code)


@pytest.mark.parametrize("wkt, normalised, coordinates", [
    ("POLYGON((0 0,1.00000049 0, 1 1,0 0),(0.2 0.2, 0.3 0.2, 0.3 0.3, 0.2 0.2))",
     "POLYGON ((0 0, 1 0, 1 1, 0 0), (0.2 0.2, 0.3 0.2, 0.3 0.3, 0.2 0.2))",
     [[[0, 0], [1, 0], [1, 1], [0, 0]], [[0.2, 0.2], [0.3, 0.2], [0.3, 0.3], [0.2, 0.2]]]),
    ("MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0), (2 2, 3 2, 3 3, 2 2)), ((5 5, 6 5, 6 6, 5 5)))",
     "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 0), (2 2, 3 2, 3 3, 2 2)), ((5 5, 6 5, 6 6, 5 5)))",
     [[[[0, 0], [1, 0], [1, 1], [0, 0]], [[2, 2], [3, 2], [3, 3], [2, 2]]], [[[5, 5], [6, 5], [6, 6], [5, 5]]]]),
    ("MULTIPOINT ((1 2), (3 4))", "MULTIPOINT (1 2, 3 4)", [[1, 2], [3, 4]]),
])
def test_nested_geometries_keep_their_structure(spark, wkt, normalised, coordinates):
    row = spark.createDataFrame([(wkt,)], "w string").select(
        normalise_wkt(F.col("w")), wkt_to_geojson_rounded(F.col("w"))).first()
    assert row[0] == normalised
    assert json.loads(row[1])["coordinates"] == coordinates
