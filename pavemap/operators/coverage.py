"""Coverage lists: which countries have roads, predictions, or both."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavemap.operators.enrich import covered_countries

IN_BOTH = "countries_in_both_data"
NOT_IN_OUR_DATA = "countries_not_in_our_data"
NOT_IN_HOTS = "countries_not_in_hots"


def road_countries(roads: DataFrame) -> DataFrame:
    """Distinct upper-case countries of road files that hold at least one row."""
    return roads.select("country").distinct()


def enrichment_coverage(roads: DataFrame, staged: DataFrame) -> DataFrame:
    """(list, country_iso_a3) rows of the three enrichment coverage lists."""
    countries = road_countries(roads)
    covered = covered_countries(staged).withColumn("covered", F.lit(True))
    status = countries.join(covered, "country", "left")
    in_both = status.where(F.col("covered").isNotNull()).select("country")
    not_ours = status.where(F.col("covered").isNull()).select("country")
    texts = staged.select("country_iso_a3").distinct()
    not_hots = texts.join(in_both, texts["country_iso_a3"] == in_both["country"], "left_anti")
    parts = [
        in_both.select(F.lit(IN_BOTH).alias("list"), F.col("country").alias("country_iso_a3")),
        not_ours.select(F.lit(NOT_IN_OUR_DATA).alias("list"), F.col("country").alias("country_iso_a3")),
        not_hots.select(F.lit(NOT_IN_HOTS).alias("list"), "country_iso_a3"),
    ]
    return reduce(DataFrame.unionByName, parts)
