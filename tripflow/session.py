"""Session helpers: a local session for development and the shared work folder.

Jobs write intermediate and output tables under the folder the cluster names
in ``spark.checkpoint.dir``, which every executor can reach.  Only when that
setting is absent from a local session (a laptop, a test) is a fresh local
folder created and set.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

LOCAL_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def local_session(cores: int | str = "*", app: str = "tripflow", **conf: str) -> SparkSession:
    """A local session with settings sized for a single machine."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in {**LOCAL_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder from ``spark.checkpoint.dir``.

    A local session that names none gets a new local folder, which is also set
    as its checkpoint folder, so that later calls and ``DataFrame.checkpoint``
    agree.  Any other session without the setting is an error: its executors
    would each write to a disk of their own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if spark.conf.get("spark.master", "").partition("[")[0] != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tripflow-"))
    return context.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/tripflow/{name}/{uuid.uuid4().hex}"
