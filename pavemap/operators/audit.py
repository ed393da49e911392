"""Coverage audit of country statistics against the prediction store."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_IN_HOTOSM = "countries_not_in_hotosm"
IN_HOTOSM_WO_INFO = "countries_in_hotosm_wo_info"
WO_INFO = "countries_wo_info"
WITHOUT_ALPHA3 = "countries_without_alpha3"
AUDIT_LISTS = (NOT_IN_HOTOSM, IN_HOTOSM_WO_INFO, WO_INFO, WITHOUT_ALPHA3)


def audit_lists(stats: DataFrame, partitions: DataFrame,
                country_col: str = "country", total_col: str = "total_road_length") -> DataFrame:
    """(list, country) rows of the four audit lists.

    `stats` has one row per country; `partitions` comes from
    `partition_inventory`.  Both are country-sized.
    """
    s = stats.select(F.col(country_col).alias("country"),
                     F.col(total_col).cast("double").alias("total"))
    known = partitions.where(F.col("alpha_3").isNotNull()).select(
        F.lower("alpha_3").alias("_known")).distinct()
    flagged = s.join(known, F.lower(s["country"]) == known["_known"], "left").withColumn(
        "known", F.col("_known").isNotNull())
    empty = F.col("total") == 0.0
    parts = [
        flagged.where(~F.col("known")).select(F.lit(NOT_IN_HOTOSM).alias("list"), "country").distinct(),
        flagged.where(empty & F.col("known")).select(F.lit(IN_HOTOSM_WO_INFO).alias("list"), "country").distinct(),
        flagged.where(empty).select(F.lit(WO_INFO).alias("list"), "country").distinct(),
        partitions.where(F.col("alpha_3").isNull()).select(F.lit(WITHOUT_ALPHA3).alias("list"),
                                                           F.lower("code").alias("country")),
    ]
    return reduce(DataFrame.unionByName, parts)
