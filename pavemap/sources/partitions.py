"""Partition inventory of the country-partitioned prediction store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_inventory(prediction_files: DataFrame, country_codes: DataFrame) -> DataFrame:
    """One row per second-level directory (`<continent>/country=<code>`).

    Parsed from the listing's relative paths rather than by partition
    discovery, which rejects folders without `=` and drops empty ones.
    """
    segs = F.split(F.col("path"), "/")
    n = F.size(segs)
    parts = prediction_files.where((n > 2) | ((n == 2) & F.col("is_dir"))).select(
        F.concat_ws("/", F.slice(segs, 1, 2)).alias("path"),
        segs[0].alias("continent"),
        segs[1].alias("seg"),
    ).distinct()
    code = F.regexp_extract(F.col("seg"), "([^=]*)$", 1)
    # ISO 3166-1 has a few hundred codes: a broadcast dimension of known size.
    codes = F.broadcast(country_codes.select(F.col("alpha_2").alias("_a2"),
                                             F.lower("alpha_3").alias("alpha_3")).distinct())
    with_code = parts.select("path", "continent", code.alias("code"))
    return (
        with_code.join(codes, F.upper(with_code["code"]) == codes["_a2"], "left")
        .select("path", "continent", "code", "alpha_3")
    )


def prediction_files_in_store(spark, root: str) -> DataFrame:
    """Listing of a prediction store folder, in the shape of `prediction_files`.

    Files are found recursively and paths made relative to `root`; each file's
    parent folders are added as directory entries, so partitions holding files
    are all visible (an empty partition folder cannot be seen this way).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    base = root.rstrip("/")
    rel = F.regexp_replace(F.regexp_replace("path", r"^file:", ""), "^" + _quote(base) + "/", "")
    listed = files.select(rel.alias("path"), F.lit(False).alias("is_dir"), F.col("length").alias("bytes"),
                          F.col("modificationTime").cast("timestamp_ntz").alias("modified"))
    segs = F.split(F.col("path"), "/")
    dirs = listed.select(F.explode(F.sequence(F.lit(1), F.size(segs) - 1)).alias("n"), segs.alias("segs"),
                         "modified").select(
        F.concat_ws("/", F.slice("segs", 1, F.col("n"))).alias("path"), F.lit(True).alias("is_dir"),
        F.lit(None).cast("bigint").alias("bytes"), "modified",
    ).groupBy("path", "is_dir", "bytes").agg(F.max("modified").alias("modified"))
    return listed.unionByName(dirs)


def _quote(text: str) -> str:
    import re

    return re.escape(text)
