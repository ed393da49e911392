"""Table and report writers.

Outputs go below a shared folder given by the caller.  Writes use Spark's
committers (overwrite mode), so a rerun replaces earlier output instead of
adding to it.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pavemap.plans.workspace import output_root


def write_table(df: DataFrame, path: str, partition_by=None) -> None:
    """Write a table; rows of a partition come from few tasks, but those of a large one from several."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the schema and column order of `like`.

    Passing the schema keeps partition values as strings (no `NA` -> NULL or
    number inference) and restores the original column order.
    """
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_single_csv(df: DataFrame, path: str, order_by=None) -> None:
    """One CSV file with a header and no index column.

    Only for report-sized results (per-country tables and lists): the final
    sort and single output partition are deliberate.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.coalesce(1).write.mode("overwrite").option("header", True)
     .option("nullValue", "").option("emptyValue", '""').csv(path))


def write_lists(df: DataFrame, base: str, list_col: str, value_col: str, names) -> None:
    """One single-file CSV per list name, holding the sorted value column.

    A NULL entry is written as a quoted empty value, since a bare one is no row.
    """
    for name in names:
        part = df.where(df[list_col] == name).select(F.coalesce(df[value_col], F.lit("")).alias(value_col))
        write_single_csv(part, os.path.join(base, name), order_by=[value_col])


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a result once and return the written table.

    Reports that are both returned and written as several files are computed
    once this way; reading the written table also cuts the lineage.
    """
    write_table(df, path)
    return read_back(df.sparkSession, path, df)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to a new folder of the shared workspace and return it as read back."""
    path = os.path.join(output_root(df.sparkSession), "pavemap", "intermediate", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
