"""Structured Streaming jobs over the payment and posting-request streams. Posting itself is in ``postings``.

Sources are Parquet folders read as file streams in arrival order. Every job writes
through ``foreachBatch`` into folders keyed by the micro-batch id: a batch that is
re-run after a failure overwrites its own folder with the same rows, so restarts
never count a row twice, and the query checkpoint decides which batches are done.
Final results are views over those folders (the latest row per key wins).

Redelivered copies of a row are dropped by id, however late they come. The ids seen are
kept as stream state without a time limit, so a row that lands late or out of order is
never taken for an old one and lost.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasebook.functions import rules as R
from leasebook.schemas import SCHEMAS
from leasebook.session import checkpoint_root
from leasebook.sources.ledger import Ledger, is_directory, path_exists, table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_table(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A ledger table (one file, or a folder of parts landing over time) as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def run_folder(spark: SparkSession, job: str, run_dir: str | None) -> str:
    return run_dir or os.path.join(checkpoint_root(spark), f"{job}-{uuid.uuid4().hex}")


def _attempt_path(folder: str, batch_id: int) -> str:
    """A fresh folder for one attempt at writing micro-batch ``batch_id``."""
    return os.path.join(folder, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}")


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> str:
    path = _attempt_path(folder, batch_id)
    df.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("errorifexists").parquet(path)
    return path


def _batch_writer(folder: str):
    """foreachBatch sink writing each micro-batch attempt to its own folder.

    A batch re-run after a failure writes a new attempt next to the old one (nothing
    is deleted); readers take one committed attempt per batch, and attempts of the
    same batch hold the same rows.
    """
    def write(df: DataFrame, batch_id: int) -> None:
        _write_batch(df, folder, batch_id)
    return write


def _committed_attempts(spark: SparkSession, folder: str) -> list[str]:
    """One committed attempt folder per batch (the write left ``_SUCCESS``)."""
    if not path_exists(spark, folder):
        return []
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    chosen = []
    for batch in fs.listStatus(root):
        if not (batch.isDirectory() and batch.getPath().getName().startswith("batch=")):
            continue
        done = sorted(a.getPath().toString() for a in fs.listStatus(batch.getPath())
                      if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS")))
        if done:
            chosen.append(done[-1])
    return chosen


def _read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    paths = _committed_attempts(spark, folder)
    if not paths:
        return spark.createDataFrame([], schema + ", _batch bigint")
    return spark.read.option("basePath", folder).parquet(*paths).drop("batch", "attempt")


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("_batch").desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn", "_batch")


@contextmanager
def state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings of the state of streams that are started inside.

    State lies in RocksDB, so its size isn't bounded by memory. A new stream divides it into as many
    parts as ``leasebook.streaming.partitions`` says, else one per core; the checkpoint keeps that number,
    so set it for the largest cluster that the stream will need. A stream copies the session's settings at
    its start, so they are put back right after.
    """
    parts = spark.conf.get("leasebook.streaming.partitions", str(max(1, spark.sparkContext.defaultParallelism)))
    settings = {"spark.sql.shuffle.partitions": parts, "spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _run(query_df: DataFrame, mode: str, sink, checkpoint: str) -> None:
    """Run a stream until everything that has landed is processed."""
    with state_settings(query_df.sparkSession):
        q = (query_df.writeStream.outputMode(mode).foreachBatch(sink)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# ---------------------------------------------------------------- cash received per month

CASH_SCHEMA = ("property_id string, month string, paid decimal(18,2), payments bigint, "
               "cash decimal(18,2), transfer decimal(18,2)")


def cash_by_month_query(spark: SparkSession, payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Streaming aggregate of cash received per building and business month."""
    pay = payments.dropDuplicates(["id"])
    inv = invoices.select(F.col("id").alias("invoice_id"), "property_id")
    return (pay.join(inv, "invoice_id", "left")
            .groupBy("property_id", R.business_month("paid_at").alias("month"))
            .agg(R.total(F.sum("amount")).alias("paid"), F.count(F.lit(1)).alias("payments"),
                 R.total(F.sum(F.when(F.col("method") == "cash", F.col("amount")).otherwise(0))).alias("cash"),
                 R.total(F.sum(F.when(F.col("method") == "transfer", F.col("amount")).otherwise(0))).alias("transfer")))


def run_cash_by_month(spark: SparkSession, source: str, root: str, run_dir: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the monthly cash stream; returns the current result."""
    payments = stream_table(spark, source, "payments", files_per_trigger)
    q = cash_by_month_query(spark, payments, Ledger.of(spark, root).invoices)
    out = os.path.join(run_dir, "updates")
    _run(q, "update", _batch_writer(out), os.path.join(run_dir, "checkpoint"))
    return _latest_per_key(_read_batches(spark, out, CASH_SCHEMA), ["property_id", "month"])


def cash_by_month_stream(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Cash received per building and +07:00 month, late-recorded payments in their paid month."""
    return run_cash_by_month(spark, table_path(root, "payments"), root, run_folder(spark, "cash-by-month", run_dir))


# ---------------------------------------------------------------- invoice paid sync

PAID_SCHEMA = "invoice_id string, paid decimal(14,2), locked_at timestamp"


def paid_sync_query(payments: DataFrame, invoices: DataFrame) -> DataFrame:
    """Streaming paid amount and first payment time per existing invoice."""
    pay = payments.dropDuplicates(["id"])
    known = invoices.select(F.col("id").alias("invoice_id"))
    return (pay.join(known, "invoice_id", "left_semi").groupBy("invoice_id")
            .agg(R.money(F.sum("amount")).alias("paid"), F.min("paid_at").alias("locked_at")))


def merge_paid_into_invoices(invoices: DataFrame, paid: DataFrame) -> DataFrame:
    """Invoices with paid amount, status and lock time taken from the payment stream."""
    p = paid.withColumnRenamed("invoice_id", "id").withColumnRenamed("paid", "_paid") \
        .withColumnRenamed("locked_at", "_locked")
    merged = invoices.join(p, "id", "left")
    has = F.col("_paid").isNotNull()
    status = F.when(F.col("status") == "cancelled", F.col("status")).otherwise(R.posting_status("_paid", "total_amount"))
    return (merged.withColumn("paid_amount", F.when(has, F.col("_paid")).otherwise(F.col("paid_amount")))
            .withColumn("status", F.when(has, status).otherwise(F.col("status")))
            .withColumn("locked_at", F.when(has, F.col("_locked")).otherwise(F.col("locked_at")))
            .drop("_paid", "_locked"))


def run_paid_sync(spark: SparkSession, source: str, root: str, run_dir: str,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the paid-amount sync; returns the merged invoice state."""
    payments = stream_table(spark, source, "payments", files_per_trigger)
    invoices = Ledger.of(spark, root).invoices
    out = os.path.join(run_dir, "updates")
    _run(paid_sync_query(payments, invoices), "update", _batch_writer(out), os.path.join(run_dir, "checkpoint"))
    paid = _latest_per_key(_read_batches(spark, out, PAID_SCHEMA), ["invoice_id"])
    merged = merge_paid_into_invoices(invoices.join(paid.select(F.col("invoice_id").alias("id")), "id", "left_semi"),
                                      paid)
    return merged.select(F.col("id").alias("invoice_id"), F.col("paid_amount").alias("paid"), "status", "locked_at")


def invoice_paid_sync_stream(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Invoice paid amount and status kept in step with the payment stream."""
    return run_paid_sync(spark, table_path(root, "payments"), root, run_folder(spark, "paid-sync", run_dir))


# ---------------------------------------------------------------- request de-duplication

DEDUPE_SCHEMA = ("request_key string, first_batch_id string, cash_amount decimal(14,2), "
                 "transfer_amount decimal(14,2), paid_at timestamp, arrivals bigint, distinct_ids bigint")


def dedupe_query(requests: DataFrame) -> DataFrame:
    """Streaming first arrival, arrivals and distinct ids per request key."""
    key = F.coalesce("idempotency_key", "id")
    first = F.min(F.struct("created_at", "id", "cash_amount", "transfer_amount", "paid_at"))
    return (requests.groupBy(key.alias("request_key"))
            .agg(first.alias("f"), F.count(F.lit(1)).alias("arrivals"), F.collect_set("id").alias("ids"))
            .select("request_key", F.col("f.id").alias("first_batch_id"), F.col("f.cash_amount").alias("cash_amount"),
                    F.col("f.transfer_amount").alias("transfer_amount"), F.col("f.paid_at").alias("paid_at"),
                    "arrivals", F.size("ids").cast("bigint").alias("distinct_ids")))


def run_request_dedupe(spark: SparkSession, source: str, run_dir: str,
                       files_per_trigger: int | None = None) -> DataFrame:
    """Run (or resume) the request de-duplication; returns one row per key."""
    requests = stream_table(spark, source, "payment_batches", files_per_trigger)
    out = os.path.join(run_dir, "updates")
    _run(dedupe_query(requests), "update", _batch_writer(out), os.path.join(run_dir, "checkpoint"))
    return _latest_per_key(_read_batches(spark, out, DEDUPE_SCHEMA), ["request_key"])


def payment_request_dedupe_stream(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """One row per request key: its first arrival, arrivals and distinct ids."""
    return run_request_dedupe(spark, table_path(root, "payment_batches"),
                              run_folder(spark, "request-dedupe", run_dir))
