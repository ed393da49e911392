"""What a new delivery of road archives changes: countries to replace, and roads that differ."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kept_back(problems: DataFrame) -> DataFrame:
    """Countries with an archive or road file that can't be read, and each one's file and reason."""
    return problems.where("country is not null").select("country", "archive_name", "source_file", "error")


def replaced_countries(roads: DataFrame, problems: DataFrame) -> DataFrame:
    """Countries whose new roads replace the old ones: those with roads and without problems."""
    return roads.select("country").distinct().join(kept_back(problems), "country", "left_anti")


def road_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Roads (country, road_id) that only one side has, or whose highway and surface tags differ.

    Tags are compared without spaces at their ends, and empty ones as NULL.  Each road's distinct pairs of
    tags are compared, so repeated rows change nothing.
    """
    def tags(roads, side):
        highway, surface = (F.nullif(F.trim(c), F.lit("")).alias(c) for c in ("highway", "surface"))
        return roads.where("road_id is not null").select("country", "road_id", highway, surface).distinct().withColumn(
            "side", F.lit(side))

    def on(side, value):
        return F.array_sort(F.collect_set(F.when(F.col("side") == side, value)))

    pair = F.struct("highway", "surface")
    roads = tags(old, "old").unionByName(tags(new, "new")).groupBy("country", "road_id").agg(
        on("old", pair).alias("old"), on("new", pair).alias("new"),
        on("old", F.col("surface")).alias("surfaces_old"), on("new", F.col("surface")).alias("surfaces_new"))
    change = F.when(F.size("old") == 0, "added").when(F.size("new") == 0, "removed").when(
        F.col("old") != F.col("new"), "changed")
    return roads.withColumn("change", change).where("change is not null").select(
        "country", "road_id", "change", "surfaces_old", "surfaces_new")
