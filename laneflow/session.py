"""Session settings and scratch locations.

Work that must survive the loss of an executor (checkpoints, streaming state,
job outputs of the registered queries) is written below the folder named by
``spark.checkpoint.dir``.  On a cluster that setting names shared storage; the
library reads it and never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the queries are tuned for.  AQE re-plans joins and coalesces small
# shuffle partitions at run time; skew-join splitting covers hot keys that
# reach a join.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply RECOMMENDED_CONF to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to a checkpoint folder already set on the SparkContext
    (``SparkContext.setCheckpointDir``).  Registers the folder as the
    SparkContext checkpoint folder so that ``DataFrame.checkpoint()`` writes
    there.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(checkpoints and streaming state are written below it)"
        )
    root = root.rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/laneflow/{name}/{uuid.uuid4().hex}"
