"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for. AQE re-plans joins at runtime: it turns
# a sort-merge join into a broadcast once the real size of a side is known,
# splits skewed partitions (a hot terminal) and coalesces small ones. Request
# bodies keep the last value of a repeated JSON name. Partitioned writes pass
# dynamic overwrite as a writer option, so the session default is left alone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings the jobs rely on to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    created and registered as the checkpoint folder. On a cluster the setting
    is required, since executors must all see the folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir must name a folder shared by the cluster"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txrisk-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run's output."""
    return f"{work_root(spark)}/txrisk/{name}-{uuid.uuid4().hex[:12]}"
