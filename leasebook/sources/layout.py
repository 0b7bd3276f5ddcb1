"""Physical layout of a ledger folder for large portfolios.

Monthly records are stored partitioned by billing period, so jobs that pick one
period (reports, audits, generation, listings) read only that period's files:
the filtered billing periods are broadcast and Spark's dynamic partition pruning
turns the join into a partition filter on the record scan. Payments and posting
requests are clustered by invoice so the per-invoice aggregates read sorted files.
Every other table is written as one plain folder of parts.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from leasebook.schemas import SCHEMAS
from leasebook.sources.ledger import Ledger

# Partition column per table (tables not listed are written unpartitioned).
PARTITION_BY = {"monthly_room_records": "billing_period_id"}
# Columns each table's files are sorted by within a partition.
CLUSTER_BY = {"payments": "invoice_id", "invoices": "record_id", "payment_batches": "invoice_id"}


def write_ledger(spark: SparkSession, source, target: str, files_per_partition: int = 1) -> Ledger:
    """Write every table of ``source`` (folder or Ledger) under ``target`` in the layout.

    Returns the ledger reading the new folder. ``target`` must be a new folder; the
    source is never modified.
    """
    led = Ledger.of(spark, source)
    for name, schema in SCHEMAS.items():
        df = getattr(led, name)
        path = os.path.join(target, f"{name}.parquet")
        part = PARTITION_BY.get(name)
        if part:
            df = df.repartition(part).sortWithinPartitions(part, "id")
            df.write.mode("errorifexists").partitionBy(part).parquet(path)
        elif name in CLUSTER_BY:
            key = CLUSTER_BY[name]
            df.repartitionByRange(max(1, files_per_partition), F.col(key)).sortWithinPartitions(key) \
                .write.mode("errorifexists").parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
    return Ledger(spark, target)
