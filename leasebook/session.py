"""Spark session settings for ledger jobs.

The jobs are written for a large cluster: adaptive execution re-plans joins and
coalesces shuffle partitions from runtime sizes, skewed join partitions are split,
and the session time zone is pinned to UTC so that every timestamp is an instant and
business days are derived explicitly at +07:00.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings every ledger job relies on, whatever the cluster size.
LEDGER_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "leasebook", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the ledger settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so that one
    shuffle partition holds roughly 128-256 MB; locally a small number is right.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in LEDGER_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local session may leave that
    unset and gets a fresh private folder; elsewhere executors could not share one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="leasebook-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
