"""Prediction staging: select a file version and rename to project columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavemap.functions.globs import CURRENT_PREDICTIONS, matches_glob
from pavemap.functions.ids import prediction_id

STAGED_COLUMNS = (
    "continent", "country_iso_a2", "country_iso_a3", "urban", "urban_area", "osm_id",
    "osm_id_original", "osm_tags_highway", "osm_tags_surface", "osm_surface_class",
    "osm_surface", "pred_class", "pred_label", "combined_surface_osm_priority",
    "combined_surface_DL_priority", "osm_changeset_timestamp", "DL_mean_timestamp",
    "osm_length", "predicted_length", "n_of_predictions_used", "geometry",
)


def select_version(predictions: DataFrame, glob: str = CURRENT_PREDICTIONS) -> DataFrame:
    """Rows of prediction files whose name matches the glob, repeats kept."""
    return predictions.where(matches_glob(F.col("source_file"), glob))


def nan_to_null(c):
    return F.when(~F.isnan(c), c)


def stage_predictions(predictions: DataFrame, glob: str = CURRENT_PREDICTIONS) -> DataFrame:
    """Project prediction rows of one file version onto the project's column names."""
    p = select_version(predictions, glob)
    return p.select(
        "continent",
        F.col("country").alias("country_iso_a2"),
        "country_iso_a3",
        "urban",
        "urban_area",
        prediction_id(F.col("osm_id")).alias("osm_id"),
        F.col("osm_id").alias("osm_id_original"),
        "osm_tags_highway",
        "osm_tags_surface",
        "osm_surface_class",
        "osm_surface",
        "pred_class",
        F.col("pred_label").cast("int").alias("pred_label"),
        "combined_surface_osm_priority",
        "combined_surface_DL_priority",
        F.col("changeset_timestamp").alias("osm_changeset_timestamp"),
        F.col("mean_timestamp").alias("DL_mean_timestamp"),
        nan_to_null(F.col("length")).alias("osm_length"),
        "predicted_length",
        F.col("n_of_predictions_used").cast("bigint").alias("n_of_predictions_used"),
        "geometry",
    )


def read_prediction_folder(spark: SparkSession, folder: str, glob: str = CURRENT_PREDICTIONS) -> DataFrame:
    """Prediction rows of the Parquet files in a folder whose name matches the glob.

    Other files aren't opened.  `source_file` is the name of the file a row comes from, which is the only place
    that tells the version of a prediction.
    """
    files = spark.read.option("pathGlobFilter", glob).parquet(folder)
    return files.withColumn("source_file", F.col("_metadata.file_name"))
