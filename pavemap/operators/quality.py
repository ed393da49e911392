"""Data-quality profiles of predictions, road exports and OSM elements."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavemap.functions.countries import country_tokens
from pavemap.functions.ids import id_kind, prediction_id
from pavemap.functions.vocab import CLASSES, loose_surface_class, surface_class

_CLASS_COLUMNS = ("osm_surface_class", "pred_class", "combined_surface_osm_priority",
                  "combined_surface_DL_priority")


# --- predictions -----------------------------------------------------------

def prediction_country_tokens(current: DataFrame) -> DataFrame:
    """Rows and distinct raw texts per country token of the free-text field."""
    per_text = current.groupBy("country_iso_a3").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_text.select(F.explode(country_tokens(F.col("country_iso_a3"))).alias("token"),
                        "country_iso_a3", "n")
        .groupBy("token")
        .agg(F.sum("n").alias("rows"), F.count("country_iso_a3").alias("texts"))
    )


def _failed_checks(predictions: DataFrame):
    """Array of the reasons a prediction row fails (NULL entries removed)."""
    oid = F.col("osm_id")
    tokens = country_tokens(F.col("country_iso_a3"))
    ln = F.col("length")
    bad_class = reduce(lambda a, b: a | b, [
        (F.col(c).isNotNull() & ~F.col(c).isin(*CLASSES)) for c in _CLASS_COLUMNS])
    pc, pl = F.col("pred_class"), F.col("pred_label")
    label_bad = (
        F.when(pc == "paved", ~F.coalesce(pl == 0, F.lit(False)))
        .when(pc == "unpaved", ~F.coalesce(pl == 1, F.lit(False)))
        .when(pc.isNull(), pl.isNotNull())
        .otherwise(F.lit(False))
    )
    checks = F.array(
        F.when(prediction_id(oid).isNull() | ~(oid.startswith("way/") | oid.startswith("relation/")),
               F.lit("bad_id")),
        F.when(~F.exists(tokens, lambda t: F.length(t) == 3), F.lit("no_country")),
        F.when(F.isnan(ln) | (ln < 0), F.lit("bad_length")),
        F.when(bad_class, F.lit("bad_class")),
        F.when(label_bad, F.lit("label_mismatch")),
    )
    return F.filter(checks, lambda r: r.isNotNull())


def failing_rows(predictions: DataFrame) -> DataFrame:
    """Whole rows that fail a check, with the array of their reasons."""
    return predictions.withColumn("reasons", _failed_checks(predictions)).where(F.size("reasons") > 0)


def validation_failures(failing: DataFrame) -> DataFrame:
    """(source_file, osm_id, reason) for every failing check of every row of failing_rows()."""
    return failing.select("source_file", "osm_id", F.explode("reasons").alias("reason"))


def passes_validation(predictions: DataFrame) -> DataFrame:
    """Rows that fail no check."""
    return predictions.where(F.size(_failed_checks(predictions)) == 0)


def _row_digest(rows: DataFrame):
    """SHA-256 of a row's values as text: equal for copies, and all that a comparison needs to move."""
    values = [(F.col(c) + F.lit(0.0) if t == "double" else F.col(c)).cast("string") for c, t in rows.dtypes]
    return F.sha2(F.to_json(F.array(*values)), 256)


def duplicate_prediction_ids(current: DataFrame) -> DataFrame:
    """Numeric ids carried by more than one current prediction row."""
    rows = current.select(prediction_id(F.col("osm_id")).alias("prediction_id"), id_kind(F.col("osm_id")).alias("kind"),
                          _row_digest(current).alias("digest"))
    return (
        rows.where(F.col("prediction_id").isNotNull())
        .groupBy("prediction_id", "kind", "digest").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("prediction_id")
        .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
             F.sort_array(F.collect_set("kind")).alias("kinds"))
        .where(F.col("rows") > 1)
    )


def country_code_mismatch(current: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Predictions whose alpha-2 disagrees with the codes in the free-text field.

    The code table is the ISO 3166-1 list (a few hundred rows), so it is
    broadcast explicitly.
    """
    codes = F.broadcast(country_codes.select(F.col("alpha_2").alias("country"), "alpha_3").distinct())
    rows = current.where(F.col("country").isNotNull()).groupBy("country", "country_iso_a3").agg(
        F.count(F.lit(1)).alias("rows"))
    joined = rows.join(codes, "country", "left")
    reason = (
        F.when(F.col("alpha_3").isNull(), F.lit("not_iso"))
        .when(~F.array_contains(country_tokens(F.col("country_iso_a3")), F.col("alpha_3")), F.lit("mismatch"))
    )
    return (
        joined.withColumn("reason", reason).where(F.col("reason").isNotNull())
        .groupBy("country", "country_iso_a3", "reason").agg(F.sum("rows").alias("rows"))
    )


def prediction_freshness(current: DataFrame) -> DataFrame:
    return current.groupBy("country").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("changeset_timestamp").alias("last_edit"),
        F.min("mean_timestamp").alias("first_imagery"),
        F.max("mean_timestamp").alias("last_imagery"),
        F.count("pred_class").alias("predicted"),
    )


def imagery_before_edit(current: DataFrame) -> DataFrame:
    stale = F.col("mean_timestamp") < F.col("changeset_timestamp")
    ln = F.col("length")
    return (
        current.where(F.col("mean_timestamp").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("predicted"), F.count(F.when(stale, 1)).alias("stale"),
             (F.coalesce(F.sum(F.when(stale & ~F.isnan(ln), ln)), F.lit(0.0)) / 1000.0).alias("stale_km"))
        .withColumn("share", F.col("stale") / F.col("predicted"))
    )


def prediction_confidence_agreement(current: DataFrame) -> DataFrame:
    n = F.col("n_of_predictions_used")
    bucket = (
        F.when(n == 1, "1").when((n >= 2) & (n <= 4), "2-4").when((n >= 5) & (n <= 9), "5-9")
        .when((n >= 10) & (n <= 19), "10-19").when(n >= 20, "20+")
    )
    both = current.where(F.col("osm_surface_class").isNotNull() & F.col("pred_class").isNotNull())
    return (
        both.withColumn("bucket", bucket).where(F.col("bucket").isNotNull())
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count(F.when(F.col("osm_surface_class") == F.col("pred_class"), 1)).alias("agree"))
        .withColumn("agreement", F.col("agree") / F.col("rows"))
    )


def prediction_changes(original: DataFrame, updated: DataFrame) -> DataFrame:
    """Elements present once in both versions whose predicted class changed."""
    def single(rows):
        # All rows of an element are copies exactly if the least and greatest digests agree.
        kept = rows.select("osm_id", "country", "pred_class", "mean_timestamp", _row_digest(rows).alias("digest"))
        return kept.groupBy("osm_id").agg(
            F.min("digest").alias("low"), F.max("digest").alias("high"),
            *[F.first(c).alias(c) for c in ("country", "pred_class", "mean_timestamp")]).where("low = high")

    o = single(original).select("osm_id", F.col("pred_class").alias("pred_class_original"),
                                F.col("mean_timestamp").alias("mean_timestamp_original"))
    u = single(updated).select("osm_id", "country", F.col("pred_class").alias("pred_class_updated"),
                               F.col("mean_timestamp").alias("mean_timestamp_updated"))
    return (
        o.join(u, "osm_id")
        .where(~F.col("pred_class_original").eqNullSafe(F.col("pred_class_updated")))
        .select("osm_id", "country", "pred_class_original", "pred_class_updated",
                "mean_timestamp_original", "mean_timestamp_updated")
    )


# --- road exports ----------------------------------------------------------

def road_surface_class(road_features: DataFrame) -> DataFrame:
    return (
        road_features.select("source_file", "fid", "surface").dropDuplicates(["source_file", "fid"])
        .withColumn("osm_surface_class", surface_class(F.col("surface")))
    )


def surface_tag_vocabulary(road_features: DataFrame) -> DataFrame:
    return (
        road_features.where(F.col("surface").isNotNull())
        .groupBy("surface").agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("strict_class", surface_class(F.col("surface")))
        .withColumn("loose_class", loose_surface_class(F.col("surface")))
    )


def unknown_surface_values(roads: DataFrame) -> DataFrame:
    """Per country: tagged features, unknown surfaces and the top unknown value.

    A country without tagged features has counts of 0 and a NULL share.
    """
    feats = roads.dropDuplicates(["source_file", "fid"])
    per_value = (
        feats.groupBy("country", "surface").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("known", F.col("surface").isNull() | surface_class(F.col("surface")).isNotNull())
    )
    unknown_rank = F.struct(-F.col("n"), F.col("surface"))
    return (
        per_value.groupBy("country")
        .agg(F.coalesce(F.sum(F.when(F.col("surface").isNotNull(), F.col("n"))), F.lit(0)).alias("tagged"),
             F.coalesce(F.sum(F.when(~F.col("known"), F.col("n"))), F.lit(0)).alias("unknown"),
             F.min_by(F.when(~F.col("known"), F.col("surface")),
                      F.when(~F.col("known"), unknown_rank)).alias("top_unknown"))
        .withColumn("share", F.try_divide("unknown", "tagged"))
        .select("country", F.col("tagged").cast("bigint"), F.col("unknown").cast("bigint"), "share",
                "top_unknown")
    )


def duplicate_road_features(roads: DataFrame) -> DataFrame:
    per_feature = (
        roads.where(F.col("road_id").isNotNull())
        .groupBy("country", "road_id", "source_file", "fid").agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_feature.groupBy("country", "road_id")
        .agg(F.sum("n").alias("rows"), F.countDistinct("source_file").alias("files"),
             (F.sum("n") - F.count(F.lit(1))).alias("exact_repeats"))
        .where(F.col("rows") > 1)
    )


def approx_distinct_roads(roads: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact row count and an HLL estimate of distinct road ids per country.

    DataSketches HLL keeps exact coupon lists for small sets and has about
    1.04 / sqrt(2^lg_k) relative error (0.8% at lg_k=14) beyond; sketches are
    merged across partitions, never a per-country set.
    """
    return roads.groupBy("country").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(F.col("road_id"), lg_k)), F.lit(0))
        .cast("bigint").alias("approx_roads"),
    )


# --- OSM elements ----------------------------------------------------------

ELEMENT_TAG_KEYS = ("name", "smoothness", "width", "lanes", "oneway", "bridge", "layer", "source")


def osm_element_tags(elements: DataFrame) -> DataFrame:
    return elements.select(
        "osm_id", "osm_type",
        *[F.try_element_at(F.col("tags"), F.lit(k)).alias(k) for k in ELEMENT_TAG_KEYS])


def element_latest_version(elements: DataFrame) -> DataFrame:
    """Latest version per element; a partial max_by, no per-id row sets."""
    latest = F.max_by(F.struct("osm_type", "tags", "updated_at"), F.col("updated_at"))
    return (
        elements.groupBy("osm_id")
        .agg(latest.alias("v"), F.countDistinct("updated_at").alias("versions"))
        .select("osm_id", "v.osm_type", "v.tags", "v.updated_at", "versions")
    )


def element_tag_keys(latest: DataFrame) -> DataFrame:
    return (
        latest.select("osm_id", F.explode("tags").alias("tag_key", "value"))
        .groupBy("tag_key")
        .agg(F.count(F.lit(1)).alias("elements"), F.countDistinct("value").alias("values"))
    )


def mapping_tasks(latest: DataFrame, predictions: DataFrame) -> DataFrame:
    """Elements whose surface tag is missing or contradicts the model: osm_id, reason, highway, surface, pred_class, images.

    `latest` holds one row per element.  Elements predicted as both paved and unpaved are left out, as are surface
    values outside both vocabularies.  images is the greatest number of images behind a prediction.
    """
    predicted = predictions.where(F.col("pred_class").isin("paved", "unpaved")).groupBy("osm_id").agg(
        F.min("pred_class").alias("pred_class"), F.max("pred_class").alias("other"),
        F.max("n_of_predictions_used").cast("bigint").alias("images")).where("pred_class = other")
    highway, surface = (F.try_element_at("tags", F.lit(k)) for k in ("highway", "surface"))
    tagged = latest.select("osm_id", highway.alias("highway"), surface.alias("surface")).join(predicted, "osm_id")
    mapped = surface_class(F.col("surface"))
    reason = F.when(F.col("surface").isNull(), "missing").when(mapped != F.col("pred_class"), "conflict")
    return tagged.select("osm_id", reason.alias("reason"), "highway", "surface", "pred_class", "images").where(
        "reason is not null")
