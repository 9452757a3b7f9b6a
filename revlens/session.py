"""Session helpers shared by jobs, tests and command-line runs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings every revlens session wants: ANSI arithmetic (money overflow is an
#: error, never a silent wrap), UTC wall clock, and adaptive execution so the
#: shuffle width follows the data.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "revlens",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage tables write below it, because a folder on
    one machine is not visible to the other executors of a cluster.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below :func:`shared_dir` for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "revlens", f"{label}-{uuid.uuid4().hex[:12]}")
