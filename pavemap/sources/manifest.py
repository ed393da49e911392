"""Road archive manifest: which extracted members are road-export inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pavemap.functions.countries import is_road_file, road_file_country, road_file_format


def road_archive_manifest(road_files: DataFrame) -> DataFrame:
    """One row per road-file member of the archive listing.

    Broken archives (NULL member), `.txt`/`.zip` leftovers, sidecars and
    non-road names drop out.  `readable` is true when extraction raised no error.
    """
    m = F.col("member_name")
    return (
        road_files
        .where(m.isNotNull() & ~m.endswith(".txt") & ~m.endswith(".zip") & is_road_file(m))
        .select(
            F.col("file_id").cast("bigint").alias("file_id"),
            m.alias("member_name"),
            F.col("archive_name"),
            road_file_country(m).alias("country"),
            road_file_format(m).alias("format"),
            F.col("error").isNull().alias("readable"),
        )
    )


def road_files_in_folder(spark, folder: str) -> DataFrame:
    """Listing of the files directly in `folder`, in the shape of `road_files`.

    Only paths are read (the `binaryFile` content column is pruned), so the
    listing costs a directory scan, not the file bytes.  Empty files are not
    listed by the file source.  Feed it to
    `road_archive_manifest` to keep the road exports.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "false").load(folder)
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.lit(None).cast("string").alias("archive_name"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("member_name"),
        F.col("length").alias("bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified"),
        F.lit(None).cast("string").alias("error"),
    )
