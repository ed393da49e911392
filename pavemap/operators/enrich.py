"""Enrichment: roads left-joined to predictions, with fused surface labels.

A prediction belongs to every country whose code appears as a maximal A-Z
token of its free-text `country_iso_a3`; roads get their country from the
export file name.  The join is an equi-join on (country, numeric id), so the
whole world is one shuffle join instead of one prediction scan per country.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavemap.functions.countries import country_tokens
from pavemap.functions.vocab import surface_class

ENRICHED_COLUMNS = (
    "country", "source_file", "fid", "road_osm_id", "continent", "country_iso_a2",
    "country_iso_a3", "urban", "urban_area", "osm_id", "osm_type", "highway", "surface",
    "smoothness", "osm_surface_class", "pred_class", "pred_label",
    "combined_surface_osm_priority", "combined_surface_DL_priority",
    "osm_changeset_timestamp", "DL_mean_timestamp", "osm_length", "predicted_length",
    "n_of_predictions_used", "tags", "geometry",
)

# The twenty columns every export carries, in export order.
EXPORT_COLUMNS = ENRICHED_COLUMNS[4:24]

_PRED_CARRIED = (
    "continent", "country_iso_a2", "country_iso_a3", "urban", "urban_area",
    "osm_tags_highway", "osm_tags_surface", "osm_surface_class", "pred_class", "pred_label",
    "combined_surface_osm_priority", "combined_surface_DL_priority",
    "osm_changeset_timestamp", "DL_mean_timestamp", "osm_length", "predicted_length",
    "n_of_predictions_used", "osm_id_original",
)

# Columns that predictions_by_country() gives and fuse() takes.
PREDICTION_COLUMNS = ("p_country", "p_id", *("p_" + c for c in _PRED_CARRIED))

# Spread of the join keys given to roads without a match.  Prediction ids are
# non-negative, so a negative key derived from the row keeps such roads apart from
# all others and out of a single hot partition.
_NULL_KEY_SPREAD = 1 << 16


def covered_countries(staged: DataFrame) -> DataFrame:
    """Country tokens carried by at least one staged prediction (ids need not match).

    Deduplicates the free text before tokenising, so the result is bounded by
    the number of distinct country texts, not by the prediction count.
    """
    return (
        staged.select("country_iso_a3").distinct()
        .select(F.explode(country_tokens(F.col("country_iso_a3"))).alias("country"))
        .distinct()
    )


def predictions_by_country(staged: DataFrame, keep_unidentified: bool = False, also=()) -> DataFrame:
    """One row per (country token, prediction); by default only predictions with an id.

    `also` names prediction columns to keep besides those of the enriched table.
    """
    rows = staged if keep_unidentified else staged.where(F.col("osm_id").isNotNull())
    return (
        rows
        .select(
            F.explode(country_tokens(F.col("country_iso_a3"))).alias("p_country"),
            F.col("osm_id").alias("p_id"),
            *[F.col(c).alias("p_" + c) for c in (*_PRED_CARRIED, *also)],
        )
    )


def match_roads(roads: DataFrame, staged: DataFrame) -> DataFrame:
    """Roads left-joined to their predictions; one row per road if none match.

    `roads` needs country, road_id and the road columns; `staged` comes from
    `stage_predictions`.  Duplicated predictions fan out, as they should.
    """
    return match_exploded(roads, predictions_by_country(staged))


def match_exploded(roads: DataFrame, preds: DataFrame) -> DataFrame:
    """`match_roads` for predictions already exploded by `predictions_by_country`.

    An outer join can't split a hot id among the predictions over several tasks; an inner join can, on both
    sides.  So roads first learn from the distinct keys whether they have a match.  Those without one get the
    key of a blank prediction, of which there are many, and one inner join then serves all roads.
    """
    spread = -1 - F.pmod(F.xxhash64("source_file", "fid", "osm_id"), F.lit(_NULL_KEY_SPREAD))
    keys = preds.select(F.col("p_country").alias("_country"), F.col("p_id").alias("_id")).distinct()
    keyed = roads.withColumn("_key", F.coalesce("road_id", spread))
    found = keyed.join(keys, (F.col("country") == F.col("_country")) & (F.col("_key") == F.col("_id")), "left")
    known = F.col("_id").isNotNull()
    found = found.withColumns({"_country": F.when(known, F.col("country")).otherwise(""), "_key": F.when(
        known, F.col("_key")).otherwise(spread)}).drop("_id")
    blank = roads.sparkSession.range(_NULL_KEY_SPREAD).select(F.lit("").alias("_p_country"), (-1 - F.col("id")).alias("_p_key"))
    offered = preds.withColumns({"_p_country": F.col("p_country"), "_p_key": F.col("p_id")}).unionByName(
        blank, allowMissingColumns=True)
    joined = found.join(offered, (F.col("_country") == F.col("_p_country")) & (F.col("_key") == F.col("_p_key")))
    return joined.drop("_country", "_key", "_p_country", "_p_key")


def fuse(matched: DataFrame, covered: DataFrame, also=()) -> DataFrame:
    """Fused labels and output columns; `covered` lists countries with predictions.

    That list is short, so it is broadcast, which spares the roads a shuffle.  `also` names road columns to keep after the others.
    """
    flagged = matched.join(F.broadcast(covered.withColumn("covered", F.lit(True))), "country", "left")
    cov = F.coalesce(F.col("covered"), F.lit(False))
    osm_class = F.coalesce(F.col("p_osm_surface_class"), surface_class(F.col("surface")))
    osm_class = F.when(cov, osm_class)
    pred = F.col("p_pred_class")
    return flagged.select(
        "country",
        "source_file",
        "fid",
        F.col("osm_id").alias("road_osm_id"),
        F.col("p_continent").alias("continent"),
        F.col("p_country_iso_a2").alias("country_iso_a2"),
        F.col("p_country_iso_a3").alias("country_iso_a3"),
        F.col("p_urban").alias("urban"),
        F.col("p_urban_area").alias("urban_area"),
        F.when(cov, F.col("p_id")).otherwise(F.col("road_id")).alias("osm_id"),
        "osm_type",
        F.coalesce(F.col("p_osm_tags_highway"), F.col("highway")).alias("highway"),
        F.coalesce(F.col("p_osm_tags_surface"), F.col("surface")).alias("surface"),
        "smoothness",
        osm_class.alias("osm_surface_class"),
        pred.alias("pred_class"),
        F.col("p_pred_label").alias("pred_label"),
        F.when(cov, F.coalesce(F.col("p_combined_surface_osm_priority"), osm_class, pred))
        .alias("combined_surface_osm_priority"),
        F.when(cov, F.coalesce(pred, osm_class)).alias("combined_surface_DL_priority"),
        F.col("p_osm_changeset_timestamp").alias("osm_changeset_timestamp"),
        F.col("p_DL_mean_timestamp").alias("DL_mean_timestamp"),
        F.col("p_osm_length").alias("osm_length"),
        F.col("p_predicted_length").alias("predicted_length"),
        F.col("p_n_of_predictions_used").alias("n_of_predictions_used"),
        "tags",
        "geometry",
        *also,
    )


def enrich_roads(roads: DataFrame, staged: DataFrame, also=()) -> DataFrame:
    """Every road row joined to its predictions, with fused surface labels."""
    return fuse(match_roads(roads, staged), covered_countries(staged), also)
