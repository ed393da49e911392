"""Repair and refresh of stored predictions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pavemap.functions.vocab import surface_class

EARTH_RADIUS_M = 6_371_008.8


def line_length(wkt: Column) -> Column:
    """Great-circle length in metres of a WKT line or multi-line in degrees; NULL for anything else.

    Gaps between the lines of a multi-line do not count.
    """
    def distance(a, b):
        lon_a, lat_a, lon_b, lat_b = a[0], a[1], b[0], b[1]
        h = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
             + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2))
        return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(h, F.lit(1.0))))

    def one_line(text):
        points = F.transform(F.split(F.trim(text), r"\s*,\s*"),
                             lambda p: F.transform(F.split(p, r"\s+"), lambda v: F.radians(v.try_cast("double"))))
        steps = F.zip_with(F.slice(points, 1, F.size(points) - 1), F.slice(points, 2, F.size(points) - 1), distance)
        return F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)

    lines = F.regexp_extract_all(wkt, F.lit(r"\(([^()]+)\)"), F.lit(1))
    total = F.aggregate(F.transform(lines, one_line), F.lit(0.0), lambda total, part: total + part)
    return F.when(wkt.rlike(r"^\s*(MULTI)?LINESTRING\b") & (F.size(lines) > 0), total)


def needs_length(predictions: DataFrame) -> DataFrame:
    """Rows whose stored length is NaN, zero or negative."""
    return predictions.where(F.isnan("length") | (F.col("length") <= 0))


def repair_lengths(predictions: DataFrame) -> DataFrame:
    """All rows, with the measured length of the geometry where the stored one is NaN, zero or negative."""
    broken = F.isnan("length") | (F.col("length") <= 0)
    return predictions.withColumn("length", F.when(broken, line_length(F.col("geometry"))).otherwise(F.col("length")))


def refresh_labels(predictions: DataFrame, latest_elements: DataFrame) -> DataFrame:
    """All rows, with tags, classes and edit time of the latest OSM element unless that is older; adds `refreshed`.

    `latest_elements` holds one row per osm_id.
    """
    tags = F.col("tags")
    elements = latest_elements.select(
        F.col("osm_id").alias("element_id"), "updated_at", F.try_element_at(tags, F.lit("highway")).alias("highway_now"),
        F.try_element_at(tags, F.lit("surface")).alias("surface_now"))
    joined = predictions.join(
        elements, (F.col("osm_id") == F.col("element_id")) & (F.col("updated_at") >= F.col("changeset_timestamp")), "left")
    mapped = surface_class(F.col("surface_now"))
    new = {
        "osm_tags_highway": F.col("highway_now"),
        "osm_tags_surface": F.col("surface_now"),
        "osm_surface_class": mapped,
        "combined_surface_osm_priority": F.coalesce(mapped, "pred_class"),
        "combined_surface_DL_priority": F.coalesce("pred_class", mapped),
        "changeset_timestamp": F.col("updated_at"),
    }
    matched = F.col("element_id").isNotNull()
    values = [F.when(matched, new[c]).otherwise(F.col(c)).alias(c) if c in new else F.col(c) for c in predictions.columns]
    return joined.select(*values, matched.alias("refreshed"))
