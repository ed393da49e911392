"""Intermediate tables in the folder that all executors share.

Writing a table cuts the lineage: a lost executor never forces earlier steps to
run again.  The folder is the session's `spark.checkpoint.dir` (or
`spark.pavemap.outputDir`); each table gets a new folder of its own.
"""

import uuid

from pavemap.plans.workspace import output_root


def stored(df, name):
    """Write df as Parquet in the shared folder and return it as read back."""
    spark = df.sparkSession
    path = f"{output_root(spark).rstrip('/')}/pavemap/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
