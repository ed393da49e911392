"""Catalog selection: valid road-export resources and the newest per country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pavemap.functions.timestamps import parse_catalog_time

RESOURCE_NAME = r"^hotosm_(.*?)_roads_lines_"


def classify_resources(resources: DataFrame) -> DataFrame:
    """Add country, parsed time and the first failing check (`reason`)."""
    name, created, url = F.col("name"), F.col("created"), F.col("download_url")
    matches = name.rlike(RESOURCE_NAME)
    country = F.when(matches, F.regexp_extract(name, RESOURCE_NAME, 1))
    parsed = parse_catalog_time(created)

    def blank(c):
        return c.isNull() | (c == "")

    reason = (
        F.when(blank(name) | blank(created) | blank(url), F.lit("missing"))
        .when(country.isNull() | (country == ""), F.lit("no_country"))
        .when(parsed.isNull(), F.lit("unparsable"))
    )
    return resources.withColumn("country", country).withColumn("parsed", parsed).withColumn("reason", reason)


def valid_resources(resources: DataFrame) -> DataFrame:
    return classify_resources(resources).where(F.col("reason").isNull())


def latest_per_country(valid: DataFrame) -> DataFrame:
    """Newest valid resource per country; ties go to the earliest in dataset order."""
    order = F.struct(F.col("parsed"), -F.col("search_rank"), -F.col("position"))
    pick = F.max_by(F.struct("download_url", "parsed", "search_rank", "position", "name"), order)
    return valid.groupBy("country").agg(pick.alias("p")).select(
        "country",
        F.col("p.download_url").alias("url"),
        F.col("p.parsed").alias("timestamp"),
        F.col("p.search_rank").cast("bigint").alias("dataset"),
        F.col("p.position").cast("int").alias("resources"),
        F.col("p.name").alias("name"),
    )


def first_selected(valid: DataFrame, latest: DataFrame, n: int = 2) -> DataFrame:
    """First `n` countries in order of their first valid resource (a top-n list).

    The ranking window runs over one row per country.
    """
    first = valid.groupBy("country").agg(F.min(F.struct("search_rank", "position")).alias("first"))
    ranked = first.withColumn("rank", F.row_number().over(Window.orderBy("first", "country")).cast("int"))
    return (
        ranked.where(F.col("rank") <= n).join(latest, "country")
        .select("rank", "country", "url", "name")
    )


def resource_history(valid_unique: DataFrame) -> DataFrame:
    fmt = F.lower(F.trim(F.col("format")))
    return valid_unique.groupBy("country").agg(
        F.count(F.lit(1)).alias("resources"),
        F.countDistinct("dataset_id").alias("datasets"),
        F.min("parsed").alias("first_created"),
        F.max("parsed").alias("last_created"),
        F.sort_array(F.collect_set(F.when(fmt != "", fmt))).alias("formats"),
    )


def iso_text(ts):
    """ISO-8601 text; the fraction is written only when it is non-zero."""
    # Cast to text, a time without a zone stays as it is; date_format would move it into the session's zone.
    text = F.replace(ts.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def selection_manifest(latest: DataFrame) -> DataFrame:
    """A single JSON object keyed by country (one row; report-sized)."""
    entry = F.struct(F.col("url"), iso_text(F.col("timestamp")).alias("timestamp"),
                     F.col("dataset"), F.col("resources"), F.col("name"))
    return latest.agg(F.to_json(F.map_from_entries(F.sort_array(F.collect_list(
        F.struct(F.col("country"), entry))))).alias("manifest"))
