"""Batch-idempotent table writes used from `foreachBatch`."""

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavemap.sinks.files import filesystem


@contextmanager
def adaptive(session: SparkSession):
    """Adaptive execution, which rebalancing needs, for the writes of a batch.

    Streams with state switch it off in their session, as their own plan must keep its partitions.
    """
    name = "spark.sql.adaptive.enabled"
    before = session.conf.get(name)
    session.conf.set(name, "true")
    try:
        yield
    finally:
        session.conf.set(name, before)


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace exactly the partitions present in `df` (dynamic overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
     .partitionBy(*partition_by).parquet(path))


def append_batch(df: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Append a micro-batch so that replaying the same batch id replaces it."""
    overwrite_partitions(df.withColumn("batch_id", F.lit(batch_id).cast("bigint")), path,
                         [*partition_by, "batch_id"])


def publish_batch_once(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch folder `batch_id=<n>` atomically, once.

    Written under a hidden temporary name (ignored by file-stream sources),
    then renamed.  A replay finds the folder present and leaves it alone, so a
    downstream file stream never sees the batch twice.
    """
    fs, base = filesystem(path)
    target = f"{base}/batch_id={batch_id}"
    if fs.get_file_info(target).type.name != "NotFound":
        return
    name = f"_tmp-{batch_id}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{path}/{name}")
    tmp = f"{base}/{name}"
    try:
        fs.move(tmp, target)
    except Exception:
        if fs.get_file_info(target).type.name == "NotFound":
            raise
        fs.delete_dir(tmp)


def exists(path: str) -> bool:
    fs, base = filesystem(path)
    return fs.get_file_info(f"{base}/_SUCCESS").type.name != "NotFound"


def create_folder(path: str) -> None:
    """Make a folder, so that a table without rows can be read."""
    fs, base = filesystem(path)
    fs.create_dir(base, recursive=True)


def read_setting(path: str, name: str):
    fs, base = filesystem(path)
    target = f"{base}/{name}"
    if fs.get_file_info(target).type.name == "NotFound":
        return None
    with fs.open_input_stream(target) as fh:
        return fh.read().decode().strip()


def write_setting(path: str, name: str, value) -> None:
    fs, base = filesystem(path)
    fs.create_dir(base, recursive=True)
    with fs.open_output_stream(f"{base}/{name}") as fh:
        fh.write(str(value).encode())
