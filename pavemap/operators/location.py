"""Find predictions by location, for roads whose id finds none.

Two lines lie within a limit of each other if every listed point of either is that close to the other.  Then
their bounding boxes, taken in metres along three axes through the centre of the earth, have nearly the same
corners and size.  So lines meet in an equi-join on the grid cell of one corner, in a grid as coarse as the
lines are long, and only then is their distance measured.  Equal lines take part once.
"""

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType
from pyspark.sql.window import Window

from pavemap.operators.refresh import EARTH_RADIUS_M
from pavemap.runtime import ensure_on_executors
from pavemap.sinks.tables import stored

SHORT = 1000.0  # metres; lines up to this length share the finest grid
EXACT = 0.01  # metres; lines closer than this are taken to be equal


def _sphere(lon, lat):
    lon, lat = np.radians(lon), np.radians(lat)
    return EARTH_RADIUS_M * np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1)


def _segments(wkt):
    """(starts, ends) of the segments of a WKT line; a line of one point is a segment without length."""
    starts, ends = [], []
    for part in re.findall(r"\(([^()]+)\)", wkt):
        points = np.array([p.split()[:2] for p in part.split(",")], float)
        line = _sphere(points[:, 0], points[:, 1])
        starts.append(line[:-1] if len(line) > 1 else line)
        ends.append(line[1:] if len(line) > 1 else line)
    return np.concatenate(starts), np.concatenate(ends)


def _farthest(points, starts, ends, block=1_000_000):
    """Greatest distance in metres from a point to the nearest place on the segments."""
    along = ends - starts
    normal = np.cross(starts, along)
    size = np.linalg.norm(normal, axis=1)
    unit = normal / np.where(size > 0, size, 1.0)[:, None]
    worst, step = 0.0, max(1, block // len(starts))
    for at in range(0, len(points), step):
        p = points[at:at + step, None, :]
        chord = np.minimum(np.linalg.norm(p - starts, axis=2), np.linalg.norm(p - ends, axis=2))
        nearest = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(chord / (2 * EARTH_RADIUS_M), 1.0))
        # The foot of a point lies on the arc if the point is between the planes through its ends.
        beside = ((np.cross(unit, starts) * (p - starts)).sum(2) >= 0) & ((np.cross(unit, ends) * (p - ends)).sum(2) <= 0)
        height = np.abs(((p - starts) * unit).sum(2)) / EARTH_RADIUS_M
        across = EARTH_RADIUS_M * np.arcsin(np.minimum(height, 1.0))
        nearest = np.where(beside & (size > 0), np.minimum(across, nearest), nearest)
        worst = max(worst, float(nearest.min(axis=1).max()))
    return worst


def line_distance(a, b):
    """Greatest distance in metres from a point listed in either WKT line to the nearest place on the other.

    Gaps between the lines of a multi-line are no line, and directions don't matter.
    """
    (a1, a2), (b1, b2) = _segments(a), _segments(b)
    return max(_farthest(np.concatenate([a1, a2]), b1, b2), _farthest(np.concatenate([b1, b2]), a1, a2))


@F.pandas_udf(DoubleType())
def _distances(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([line_distance(x, y) for x, y in zip(a, b)], dtype=float)


def _sag(length):
    """How far an arc rises above the straight line between its ends, at most."""
    half = F.least(length / 2, F.lit(EARTH_RADIUS_M))
    return F.lit(EARTH_RADIUS_M) - F.sqrt(F.lit(EARTH_RADIUS_M ** 2) - half * half)


def _level(length):
    return F.greatest(F.ceil(F.log2(F.greatest(length, F.lit(SHORT)) / SHORT)), F.lit(0)).cast("int")


def _boxed(lines):
    """Add low and high (corners of the bounding box in metres), length (its diagonal) and sag.

    Rows that aren't lines, or hold anything but numbers, are left out.
    """
    numbers = F.transform(
        F.regexp_extract_all("geometry", F.lit(r"([^\s(),]+\s+[^\s(),]+)[^(),]*(?=[,)])"), F.lit(1)),
        lambda p: F.transform(F.split(p, r"\s+"), lambda v: F.radians(v.try_cast("double"))))
    points = lines.where(F.col("geometry").rlike(r"^\s*(MULTI)?LINESTRING[^(]*\(")).withColumn("points", numbers).where(
        (F.size("points") > 0) & F.forall("points", lambda p: (F.abs(p[0]) < 10) & (F.abs(p[1]) < 2)))
    axes = [lambda p: F.cos(p[1]) * F.cos(p[0]), lambda p: F.cos(p[1]) * F.sin(p[0]), lambda p: F.sin(p[1])]
    placed = points.withColumn("axes", F.array(*[F.transform("points", axis) for axis in axes])).drop("points")
    corners = placed.withColumns({
        "low": F.transform("axes", lambda v: F.array_min(v) * EARTH_RADIUS_M),
        "high": F.transform("axes", lambda v: F.array_max(v) * EARTH_RADIUS_M)}).drop("axes")
    length = F.sqrt(sum((F.pow(F.col("high")[i] - F.col("low")[i], 2) for i in range(3)), F.lit(0.0)))
    return corners.withColumn("length", length).withColumn("sag", _sag(F.col("length")))


def _pairs(lines, others, limit):
    """Lines and others of one country whose bounding boxes allow a distance within the limit."""
    reach = F.lit(float(limit))
    coarse = _sag(SHORT * F.pow(F.lit(2.0), F.col("level")))
    size = 4 * reach + coarse
    held = _boxed(others).withColumn("level", _level(F.col("length"))).select(
        "country", "level", *[F.floor(F.col("low")[i] / size).alias(f"cell{i}") for i in range(3)],
        F.col("geometry").alias("other"), F.col("low").alias("other_low"), F.col("high").alias("other_high"),
        F.col("sag").alias("other_sag"))
    slack = 3.5 * (reach + F.col("sag"))
    asking = _boxed(lines).withColumn(
        "level", F.explode(F.sequence(_level(F.col("length") - slack), _level(F.col("length") + slack))))
    margin = reach + F.greatest("sag", coarse)
    for i in range(3):
        asking = asking.withColumn(f"cell{i}", F.explode(F.sequence(
            F.floor((F.col("low")[i] - margin) / size), F.floor((F.col("low")[i] + margin) / size))))
    met = asking.join(held, ["country", "level", "cell0", "cell1", "cell2"])
    allowed = reach + F.greatest("sag", "other_sag")
    for i in range(3):
        for side in ("low", "high"):
            met = met.where(F.abs(F.col(side)[i] - F.col(f"other_{side}")[i]) <= allowed)
    return met.select("country", "geometry", "other")


def match_by_location(roads: DataFrame, predictions: DataFrame, limit: float = 10.0) -> DataFrame:
    """Roads joined to the nearest prediction of their country within `limit` metres.

    `roads` has country and geometry, `predictions` p_country, p_osm_id_original and p_geometry.  Of equally near
    predictions, that with the smallest id text is taken; distances below 1 cm count as 0.  Roads without such a
    prediction, or that are no line, are left out; repeated roads are all returned.
    """
    ensure_on_executors(roads.sparkSession)
    shapes = predictions.groupBy(F.col("p_country").alias("country"), F.col("p_geometry").alias("geometry")).agg(
        F.min("p_osm_id_original").alias("id"))
    lines = roads.select("country", "geometry").where("geometry is not null").distinct()
    measured = _pairs(lines, shapes.drop("id"), limit).withColumn("distance", _distances("geometry", "other")).where(
        F.col("distance") <= limit)
    named = measured.join(shapes.withColumnRenamed("geometry", "other"), ["country", "other"])
    near = F.when(F.col("distance") < EXACT, 0.0).otherwise(F.col("distance"))
    # Stored, distances are measured once and the small result can be broadcast.
    best = stored(named.groupBy("country", "geometry").agg(
        F.min(F.struct(near.alias("distance"), "id", "other")).alias("best")), "nearest")
    wanted = best.select(F.col("country").alias("_country"), F.col("best.id").alias("_id"), F.col("best.other").alias("_other"))
    # Repeated predictions have one id and one line; the first by its values stands for all.
    ordered = Window.partitionBy("p_country", "p_osm_id_original", "p_geometry").orderBy("_order")
    chosen = predictions.join(wanted.distinct(), (F.col("p_country") == F.col("_country")) & (
        F.col("p_osm_id_original") == F.col("_id")) & (F.col("p_geometry") == F.col("_other")), "left_semi")
    chosen = chosen.withColumn("_order", F.xxhash64(*predictions.columns)).withColumn(
        "_rank", F.row_number().over(ordered)).where("_rank = 1").drop("_rank", "_order")
    found = best.select("country", "geometry", F.col("best.id").alias("_id"), F.col("best.other").alias("_other"))
    return roads.join(found, ["country", "geometry"]).join(chosen, (F.col("country") == F.col("p_country")) & (
        F.col("_id") == F.col("p_osm_id_original")) & (F.col("_other") == F.col("p_geometry"))).drop("_id", "_other")
