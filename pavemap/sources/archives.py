"""Archive expansion: downloaded ZIP payloads to a member listing (and files).

Archives are read with Spark's `binaryFile` source (one archive per row, so an
archive must stay under 2 GB) and opened inside tasks.  Every archive yields
one row per member, or a single row with `member_name` NULL and the reader's
message when it is not a readable ZIP, the shape of the `road_files` listing.
With `extract_to`, members are also written out (leftover `.txt` and `.zip`
members excepted) to a shared folder, each under an attempt-specific
temporary name renamed on completion.
"""

import datetime
import io
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pavemap.runtime import ensure_on_executors
from pavemap.sinks.files import AtomicFile, filesystem, task_attempt_tag

LISTING_SCHEMA = ("archive_name string, member_name string, bytes bigint, modified timestamp_ntz, "
                  "error string")
_ARROW = pa.schema([("archive_name", pa.string()), ("member_name", pa.string()), ("bytes", pa.int64()),
                    ("modified", pa.timestamp("us")), ("error", pa.string())])

LEFTOVER_SUFFIXES = (".txt", ".zip")


def _expander(extract_to):
    def expand(batches):
        fs = base = None
        if extract_to:
            fs, base = filesystem(extract_to)
            fs.create_dir(base, recursive=True)
        attempt = task_attempt_tag()
        for batch in batches:
            out = []
            for path, content, mtime in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist(),
                                            batch.column("modificationTime").to_pylist()):
                name = path.rsplit("/", 1)[-1]
                try:
                    zf = zipfile.ZipFile(io.BytesIO(content))
                    infos = zf.infolist()
                except Exception as exc:
                    out.append({"archive_name": name, "member_name": None, "bytes": None, "modified": mtime,
                                "error": str(exc)})
                    continue
                for info in infos:
                    if info.is_dir():
                        continue
                    error = None
                    try:
                        if extract_to and not info.filename.endswith(LEFTOVER_SUFFIXES):
                            target = AtomicFile(fs, f"{base}/{info.filename.rsplit('/', 1)[-1]}", attempt)
                            with zf.open(info) as src:
                                while True:
                                    chunk = src.read(1 << 20)
                                    if not chunk:
                                        break
                                    target.stream.write(chunk)
                            target.commit()
                        else:
                            with zf.open(info) as src:
                                while src.read(1 << 20):
                                    pass
                    except Exception as exc:
                        error = str(exc)
                    out.append({"archive_name": name, "member_name": info.filename, "bytes": info.file_size,
                                "modified": datetime.datetime(*info.date_time), "error": error})
            yield pa.RecordBatch.from_pylist(out, schema=_ARROW)

    return expand


def expand_archives(spark: SparkSession, folder: str, glob: str = "*.zip", extract_to: str = None) -> DataFrame:
    """Member listing (archive_name, member_name, bytes, modified, error) of every archive."""
    ensure_on_executors(spark)
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return files.select("path", "content", "modificationTime").mapInArrow(_expander(extract_to), LISTING_SCHEMA)


def road_files_listing(spark: SparkSession, folder: str, glob: str = "*.zip", extract_to: str = None) -> DataFrame:
    """The listing with a `file_id`, ready for `road_archive_manifest`."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    listing = expand_archives(spark, folder, glob, extract_to)
    # Numbering runs over the listing (one row per member), not over road rows.
    order = Window.orderBy("archive_name", F.col("member_name").asc_nulls_first())
    return listing.withColumn("file_id", F.row_number().over(order).cast("bigint")).select(
        "file_id", "archive_name", "member_name", "bytes", "modified", "error")
