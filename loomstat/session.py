"""Session settings and the shared work folder.

Jobs that write tables put them under the folder the cluster names in `spark.checkpoint.dir`
(the shared, fault-tolerant storage every executor can reach).  Only when a session has no
such folder, as in a local test session, is a private one created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketches of several hundred groups are aggregated by hash; beyond 128, Spark would sort.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "5000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(app: str = "loomstat", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session for tests and command-line runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = (builder.config("spark.sql.shuffle.partitions", str(partitions))
               .config("spark.driver.memory", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint folder; a private temporary one only when none is set.

    The folder is also registered with the SparkContext, so `DataFrame.checkpoint` can use it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="loomstat-")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    return os.path.join(shared_dir(spark), "loomstat", f"{job}-{uuid.uuid4().hex[:12]}")


def materialize(df, name: str = "stage"):
    """Write `df` once as Parquet in the shared folder and read it back, cutting its lineage.

    Used where a job makes several passes over an expensive intermediate (such as the
    de-duplicated documents): each pass then scans the written copy, a lost executor costs a
    re-read rather than a recomputation, and the optimizer sees the copy's real size.
    """
    spark = df.sparkSession
    path = os.path.join(run_dir(spark, name), "data")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
