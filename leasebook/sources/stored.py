"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leasebook.session import checkpoint_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder name in the shared checkpoint folder, removed when the application ends."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return the table read back.

    Unlike ``checkpoint()`` this computes the rows a single time, keeps columns prunable
    and gives later joins real sizes. A lost executor loses nothing that was written. Spark
    removes the shuffle files behind the table at once, as nothing reads them again.
    """
    spark = df.sparkSession
    path, before = new_folder(spark, name), spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_for_now(df: DataFrame, name: str, use: Callable[[DataFrame], DataFrame], result: str) -> DataFrame:
    """Store what ``use`` makes of the stored ``df``, then remove the folder of ``df``, which nothing else reads."""
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(new_folder(spark, name))
    df.write.option("compression", "zstd").parquet(path.toString())
    made = stored(use(spark.read.schema(df.schema).parquet(path.toString())), result)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return made
