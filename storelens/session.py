"""Session helpers: a scale-minded SparkSession and the shared work folder.

Jobs that write (publishing, exports, streaming) put their files under the
folder the cluster names in ``spark.checkpoint.dir``, which must be shared
storage visible to every executor (HDFS, object storage).  It is read from the
running session and never invented by the library.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and
# shuffle sizes at runtime, splits skewed join partitions and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "storelens", conf: dict | None = None) -> SparkSession:
    """A SparkSession with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir`` (or the context's checkpoint dir)."""
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return d.rstrip("/")


def published_dir(spark: SparkSession, name: str, folder: str) -> str:
    """Where job ``name`` publishes what it makes of the tables in ``folder``: the same place on every run."""
    return f"{shared_dir(spark)}/storelens/{name}/{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/storelens/{name}/{uuid.uuid4().hex}"
