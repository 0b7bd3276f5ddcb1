"""Intermediate tables leave no shuffle files behind."""

from __future__ import annotations

import time

from leasebook.sources.stored import SHUFFLE_CLEANUP, stored


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {path for path in files.mkString("\n").split("\n") if "/shuffle_" in path}


def test_shuffle_files_of_a_stored_table_are_removed(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    counts = spark.range(10_000).selectExpr("id % 700 as key").groupBy("key").count()
    table = stored(counts, "counts")
    for _ in range(50):
        if left := shuffle_files(spark) - before:
            time.sleep(0.2)
    assert not left
    assert table.count() == 700 and spark.conf.get(SHUFFLE_CLEANUP) == setting
