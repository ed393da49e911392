"""Backfill: export-format road rows built from predictions and OSM tags for
countries that have predictions but no road export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavemap.functions.ids import way_key
from pavemap.operators.quality import ELEMENT_TAG_KEYS

DEFAULT_MAPPING = {"TJ": "TJK", "XK": "XKK"}
USA_MAPPING = {"US": "USA"}

BACKFILL_COLUMNS = (
    "country", "continent", "country_iso_a2", "country_iso_a3", "urban", "urban_area", "osm_id",
    "osm_type", "highway", "surface", "smoothness", "osm_surface_class", "pred_class", "pred_label",
    "combined_surface_osm_priority", "combined_surface_DL_priority", "osm_changeset_timestamp",
    "dl_mean_timestamp", "osm_length", "predicted_length", "n_of_predictions_used", "name",
    "width", "lanes", "oneway", "bridge", "layer", "source", "geometry",
)


def mapping_frame(spark: SparkSession, mapping: dict) -> DataFrame:
    """The configured alpha-2 -> output code map (configuration-sized)."""
    rows = sorted(mapping.items())
    return spark.createDataFrame(rows, "country_iso_a2 string, out_country string")


def backfill_rows(staged: DataFrame, elements: DataFrame, mapping: DataFrame) -> DataFrame:
    """Predictions of mapped countries left-joined to element versions.

    A prediction takes the tags of elements whose id equals both its stored id
    and `way/<numeric id>`, so relations and malformed ids get none.  The
    mapping is tiny and broadcast; the element join is a shuffle join keyed
    by id, with the prediction side reduced to the mapped countries first.
    """
    preds = staged.join(F.broadcast(mapping), "country_iso_a2")
    key = F.when(F.col("osm_id_original") == way_key(F.col("osm_id")), F.col("osm_id_original"))
    # Predictions of anything but ways find no element; keys of their own, which aren't ids, spread them over tasks.
    none = F.concat(F.lit("none/"), F.xxhash64("osm_id_original", "geometry").cast("string"))
    preds = preds.withColumn("_key", F.coalesce(key, none))
    tags = elements.select(F.col("osm_id").alias("_key"), F.col("osm_type").alias("_osm_type"), "tags")
    # Semi-join reduction: only element versions whose id some mapped
    # prediction asks for take part in the (shuffled) left join, instead of
    # the whole OSM snapshot.
    wanted = preds.where(~F.col("_key").startswith("none/")).select("_key").distinct()
    joined = preds.join(tags.join(wanted, "_key", "left_semi"), "_key", "left")
    tag = {k: F.try_element_at(F.col("tags"), F.lit(k)) for k in ELEMENT_TAG_KEYS}
    return joined.select(
        F.col("out_country").alias("country"), "continent", "country_iso_a2", "country_iso_a3",
        "urban", "urban_area", "osm_id", F.col("_osm_type").alias("osm_type"),
        F.col("osm_tags_highway").alias("highway"), F.col("osm_tags_surface").alias("surface"),
        tag["smoothness"].alias("smoothness"), "osm_surface_class", "pred_class", "pred_label",
        "combined_surface_osm_priority", "combined_surface_DL_priority", "osm_changeset_timestamp",
        F.col("DL_mean_timestamp").alias("dl_mean_timestamp"), "osm_length", "predicted_length",
        "n_of_predictions_used",
        *[tag[k].alias(k) for k in ("name", "width", "lanes", "oneway", "bridge", "layer", "source")],
        "geometry",
    )
