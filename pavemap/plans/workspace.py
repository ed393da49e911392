"""Where jobs write their outputs and streaming checkpoints.

The root is the session's `spark.pavemap.outputDir`, else the shared
checkpoint folder the cluster names in `spark.checkpoint.dir` (read from the
session).  Each job writes under `<root>/pavemap/<job>/<input key>`, where the
key is derived from the input folder, so a rerun on the same input replaces
or resumes the same output and different inputs never collide.
"""

import hashlib
import os

from pyspark.sql import SparkSession


class WorkspaceError(RuntimeError):
    pass


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.pavemap.outputDir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        raise WorkspaceError(
            "set spark.pavemap.outputDir or spark.checkpoint.dir to a shared folder"
        )
    return root


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    key = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), "pavemap", job, key)
