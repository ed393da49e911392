"""Kilometre and count reports over enriched road rows.

All are hash aggregates with partial (map-side) aggregation, so a country or
class holding a large share of rows only adds work to the final merge of a
few partial sums, never a large group in one task.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pavemap.functions.ids import id_kind
from pavemap.functions.vocab import surface_class

DL = "combined_surface_DL_priority"


def km(length: str = "osm_length") -> Column:
    """Kilometres of the length column; NULL and NaN add nothing."""
    c = F.col(length)
    return F.when(~F.isnan(c), c) / 1000.0


def sum_km(cond: Column = None, length: str = "osm_length") -> Column:
    v = km(length) if cond is None else F.when(cond, km(length))
    return F.coalesce(F.sum(v), F.lit(0.0))


def _share(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def surface_km_by(enriched: DataFrame, *keys) -> DataFrame:
    """km and rows per grouping keys plus the DL-priority class."""
    return (
        enriched.groupBy(*keys, F.col(DL).alias("surface_class"))
        .agg(sum_km().alias("km"), F.count(F.lit(1)).alias("rows"))
    )


def surface_km_by_continent(enriched: DataFrame) -> DataFrame:
    return surface_km_by(enriched, "continent")


def surface_km_by_highway(enriched: DataFrame) -> DataFrame:
    return surface_km_by(enriched, F.upper("country").alias("country"), "highway")


def smoothness_surface_km(enriched: DataFrame) -> DataFrame:
    return surface_km_by(enriched, "smoothness")


def surface_km_by_edit_year(enriched: DataFrame) -> DataFrame:
    matched = enriched.where(F.col("osm_changeset_timestamp").isNotNull())
    return surface_km_by(matched, "country", F.year("osm_changeset_timestamp").alias("year"))


def urban_paved_share(enriched: DataFrame) -> DataFrame:
    paved = sum_km(F.col(DL) == "paved")
    unpaved = sum_km(F.col(DL) == "unpaved")
    return (
        enriched.where(F.col("urban").isNotNull())
        .groupBy("country", "urban")
        .agg(paved.alias("paved_km"), unpaved.alias("unpaved_km"))
        .withColumn("paved_share", _share(F.col("paved_km"), F.col("paved_km") + F.col("unpaved_km")))
    )


def label_agreement(enriched: DataFrame) -> DataFrame:
    both = enriched.where(F.col("osm_surface_class").isNotNull() & F.col("pred_class").isNotNull())
    return (
        both.groupBy("country", F.col("osm_surface_class").alias("osm_class"), "pred_class")
        .agg(F.count(F.lit(1)).alias("rows"), sum_km().alias("km"))
    )


def priority_disagreement(enriched: DataFrame) -> DataFrame:
    o, d = F.col("combined_surface_osm_priority"), F.col(DL)
    return enriched.where(o.isNotNull() & d.isNotNull() & (o != d)).select(
        "country", "source_file", "fid", "osm_id", o.alias("osm_first"), d.alias("dl_first"),
        "osm_length",
    )


def prediction_coverage_share(enriched: DataFrame) -> DataFrame:
    return (
        enriched.groupBy(F.upper("country").alias("country"))
        .agg(sum_km().alias("total_km"), sum_km(F.col("pred_class").isNotNull()).alias("predicted_km"))
        .withColumn("share", _share(F.col("predicted_km"), F.col("total_km")))
    )


def top_unpaved_urban_areas(enriched: DataFrame, top: int = 5) -> DataFrame:
    """Top urban areas by unpaved km per country (a top-k report by design).

    The window runs over per-area sums, one row per (country, area), which is
    bounded by the number of urban areas, not by road rows.
    """
    per_area = (
        enriched.where(F.col("urban_area").isNotNull() & (F.col(DL) == "unpaved"))
        .groupBy("country", "urban_area").agg(sum_km().alias("unpaved_km"))
    )
    w = Window.partitionBy("country").orderBy(F.col("unpaved_km").desc(), F.col("urban_area"))
    return (
        per_area.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= top)
        .select("country", "rank", "urban_area", "unpaved_km")
    )


def highway_paved_prior(enriched: DataFrame) -> DataFrame:
    return (
        enriched.where(F.col("osm_surface_class").isNotNull())
        .groupBy("highway")
        .agg(sum_km().alias("labelled_km"), sum_km(F.col("osm_surface_class") == "paved").alias("paved_km"),
             F.count(F.lit(1)).alias("rows"))
        .withColumn("paved_share", _share(F.col("paved_km"), F.col("labelled_km")))
        .select("highway", "labelled_km", "paved_km", "paved_share", "rows")
    )


def surface_class_tag_conflict(enriched: DataFrame) -> DataFrame:
    tag_class = surface_class(F.col("surface"))
    return (
        enriched.withColumn("tag_class", tag_class)
        .where(F.col("tag_class").isNotNull() & F.col("osm_surface_class").isNotNull()
               & (F.col("tag_class") != F.col("osm_surface_class")))
        .select("country", "source_file", "fid", "surface", "tag_class", "osm_surface_class")
    )


def road_length_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90 of segment length (Greenwald-Khanna sketches, mergeable)."""
    ln = F.col("osm_length")
    return (
        enriched.where(ln.isNotNull())
        .groupBy("country", F.col(DL).alias("surface_class"))
        .agg(F.count(F.lit(1)).alias("rows"),
             F.percentile_approx(ln, [0.5, 0.9], accuracy).alias("q"))
        .select("country", "surface_class", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


# --- reports on the join before fusion -------------------------------------

def tag_override_report(matched: DataFrame) -> DataFrame:
    """Per road country: matched rows and how often prediction tags override."""
    hit = F.col("p_id").isNotNull()
    ph, ps = F.col("p_osm_tags_highway"), F.col("p_osm_tags_surface")
    rh, rs = F.col("highway"), F.col("surface")

    def count_if(c):
        return F.count(F.when(hit & c, 1))

    return matched.groupBy("country").agg(
        count_if(F.lit(True)).alias("matched"),
        count_if(ph.isNotNull() & (rh.isNull() | (ph != rh))).alias("highway_changed"),
        count_if(ps.isNotNull() & (rs.isNull() | (ps != rs))).alias("surface_changed"),
        count_if(rs.isNull() & ps.isNotNull()).alias("surface_added"),
    )


def enrichment_fanout(matched_distinct: DataFrame) -> DataFrame:
    """Road features (deduplicated) matched by more than one prediction row."""
    return (
        matched_distinct.where(F.col("p_id").isNotNull())
        .groupBy("source_file", "fid")
        .agg(F.first("country").alias("country"), F.first("osm_id").alias("road_osm_id"),
             F.count(F.lit(1)).alias("matches"),
             F.sort_array(F.collect_set(id_kind(F.col("p_osm_id_original")))).alias("kinds"))
        .where(F.col("matches") > 1)
    )


def unmatched_roads_by_country(matched_distinct: DataFrame) -> DataFrame:
    """Per country: distinct features, bad ids and valid ids with no prediction."""
    per_road = matched_distinct.groupBy("source_file", "fid").agg(
        F.first("country").alias("country"),
        F.max(F.col("road_id").isNull().cast("int")).alias("bad"),
        F.max(F.col("p_id").isNotNull().cast("int")).alias("hit"),
    )
    return (
        per_road.groupBy("country")
        .agg(F.count(F.lit(1)).alias("roads"),
             F.count(F.when(F.col("bad") == 1, 1)).alias("bad_id"),
             F.count(F.when((F.col("bad") == 0) & (F.col("hit") == 0), 1)).alias("unmatched"))
        .withColumn("share_unmatched", (F.col("bad_id") + F.col("unmatched")) / F.col("roads"))
    )


def grid_cell(coordinate: Column, size: str) -> Column:
    """floor(coordinate / size) of a coordinate given as text, without binary rounding.

    With size = steps / 10^places, the coordinate is shifted by that many places and
    then divided as a whole number.
    """
    places = max(0, -Decimal(size).normalize().as_tuple().exponent)
    steps = F.lit(int(Decimal(size).scaleb(places))).cast("long")
    shifted = F.floor(coordinate.try_cast("decimal(28,20)") * F.lit(10 ** places)).cast("long")
    return ((shifted - F.pmod(shifted, steps)) / steps).cast("int")


def surface_grid_km(enriched: DataFrame, size: str = "0.1") -> DataFrame:
    """Kilometres per surface class and grid cell of `size` degrees, by the first point of each road.

    Rows without a point form the cell (NULL, NULL).
    """
    first_point = r"\(\s*([^\s(),]+)\s+([^\s(),]+)"
    cells = enriched.select(
        grid_cell(F.regexp_extract("geometry", first_point, 1), size).alias("cell_x"),
        grid_cell(F.regexp_extract("geometry", first_point, 2), size).alias("cell_y"), DL, "osm_length")
    paved, unpaved = F.col(DL) == "paved", F.col(DL) == "unpaved"
    return cells.groupBy("cell_x", "cell_y").agg(
        sum_km(paved).alias("paved_km"), sum_km(unpaved).alias("unpaved_km"),
        sum_km(F.coalesce(~(paved | unpaved), F.lit(True))).alias("unknown_km"), F.count(F.lit(1)).alias("roads"))
