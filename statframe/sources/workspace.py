"""Where jobs put the tables, models and stream checkpoints they write.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor and any restarted driver can see
it. Without that setting a job on a cluster refuses to run. In local mode, where
all of Spark is one process, it gets a temporary folder.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="spark-jobs-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure it to a folder that "
            "every executor and the Spark driver can reach"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``, named by start time and a random suffix."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{checkpoint_root(spark)}/statframe/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return it reread: computed once, and of a size that Spark knows when it plans joins."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def timestamped_name(prefix: str, when: float | None = None) -> str:
    """``<prefix>_<UTC time to the millisecond>``, used to name saved models."""
    t = time.time() if when is None else when
    millis = int(round((t - int(t)) * 1000)) % 1000
    return f"{prefix}_{time.strftime('%Y%m%dT%H%M%S', time.gmtime(t))}{millis:03d}Z"
