"""Reading the ledger tables.

Every table is read with its declared schema so that a drifted file fails loudly
instead of silently changing a money column to double. Filters and projections
applied downstream are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a ledger folder (a file or a folder of parts)."""
    return os.path.join(root, f"{name}.parquet")


def _hadoop_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the cluster file system (local, HDFS or object store)."""
    return _hadoop_status(spark, path) is not None


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder on the cluster file system."""
    status = _hadoop_status(spark, path)
    return status is not None and status.isDirectory()


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one ledger table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def file_name(uri: str) -> str:
    """A file's address as Spark takes it, from either of the two forms in which it reports one."""
    return unquote(uri).replace(":///", ":/", 1)


class Ledger:
    """Lazy accessors for the tables of one version of a ledger.

    ``Ledger.of(spark, root).invoices`` is a plain DataFrame; nothing is read until an
    action runs, and each access builds a fresh scan so Catalyst prunes it per use.
    ``versions`` maps the tables that were changed since to their parts: each a folder, and
    those of its files that still count (none given: all of them). A new version so shares
    all files with the one before, except those with changed rows.
    """

    def __init__(self, spark: SparkSession, root: str, versions: dict[str, list[tuple[str, list[str] | None]]] | None = None):
        self.spark = spark
        self.root = root
        self.versions = dict(versions or {})
        # instants are UTC; business days are derived explicitly at +07:00
        if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.rows_of(name, self.parts(name))
        raise AttributeError(name)

    @classmethod
    def of(cls, spark: SparkSession, root) -> "Ledger":
        """The ledger of a folder path, or ``root`` itself when it already is a Ledger."""
        return root if isinstance(root, Ledger) else cls(spark, root)

    def parts(self, name: str) -> list[tuple[str, list[str] | None]]:
        """The folders that table ``name`` consists of, with the files that count."""
        return self.versions.get(name, [(table_path(self.root, name), None)])

    def rows_of(self, name: str, parts: list[tuple[str, list[str] | None]]) -> DataFrame:
        """The rows of some parts of a table."""
        def read(folder: str, files: list[str] | None) -> DataFrame:
            reader = self.spark.read.schema(SCHEMAS[name])
            return reader.parquet(folder) if files is None else reader.option("basePath", folder).parquet(*files)

        if not parts:
            return self.spark.createDataFrame([], SCHEMAS[name])
        return reduce(DataFrame.unionByName, [read(*part) for part in parts])

    def with_version(self, name: str, df: DataFrame, path: str) -> "Ledger":
        """Write ``df`` as the next version of table ``name`` at ``path``; return the new ledger."""
        df.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields]) \
            .write.mode("errorifexists").parquet(path)
        return Ledger(self.spark, self.root, {**self.versions, name: [(path, None)]})

    def with_changes(self, name: str, rows: DataFrame, path: str) -> "Ledger":
        """The ledger in which ``rows`` are new in table ``name``, or replace those of the same ids.

        Columns that ``rows`` lacks are null in new rows and stay as they are in others. Only files
        with a replaced row are written anew, under ``path``; all others are shared with this version.
        """
        table = [f for f in SCHEMAS[name].fields]
        given = set(rows.columns)
        before = getattr(self, name).select("id", F.struct(*[f.name for f in table]).alias("_before"))
        values = [F.col(f.name) if f.name in given else F.col(f"_before.{f.name}") for f in table]
        whole = rows if given >= {f.name for f in table} else rows.join(before, "id", "left")
        whole.select(*[v.cast(f.dataType).alias(f.name) for v, f in zip(values, table)]) \
            .write.mode("errorifexists").option("compression", "zstd").parquet(f"{path}/changed")
        changed = self.spark.read.schema(SCHEMAS[name]).parquet(f"{path}/changed").select("id")
        kept, replaced = [], []
        for folder, files in self.parts(name):
            part = self.rows_of(name, [(folder, files)])
            touched = part.select("id", F.col("_metadata.file_path").alias("file")).join(changed, "id", "left_semi")
            touched = {file_name(r.file) for r in touched.select("file").distinct().collect()}  # names only, as many as files
            if not touched:
                kept.append((folder, files))
                continue
            every = [file_name(f) for f in part.inputFiles()]
            rest = [f for f in every if f not in touched]
            kept += [(folder, rest)] if rest else []
            replaced.append((folder, sorted(touched) if rest else files))
        if replaced:
            self.rows_of(name, replaced).join(changed, "id", "left_anti").write.mode("errorifexists").option("compression", "zstd").parquet(f"{path}/kept")
            kept.append((f"{path}/kept", None))
        return Ledger(self.spark, self.root, {**self.versions, name: [*kept, (f"{path}/changed", None)]})

    def unshared(self, name: str, other: "Ledger") -> DataFrame:
        """Rows of table ``name`` in files that the ledger ``other`` doesn't have."""
        if self.parts(name) == other.parts(name):
            return self.rows_of(name, [])
        theirs = {file_name(f) for f in getattr(other, name).inputFiles()}
        found = []
        for folder, files in self.parts(name):
            every = [file_name(f) for f in self.rows_of(name, [(folder, files)]).inputFiles()]
            own = [f for f in every if f not in theirs]
            found += [(folder, files if len(own) == len(every) else own)] if own else []
        return self.rows_of(name, found)

    def unique_payments(self) -> DataFrame:
        """Posted payments with redelivered copies removed (copies share their id)."""
        return unique_payments(self.payments)

    def unique_requests(self) -> DataFrame:
        """Posting requests with redelivered copies removed (copies share their id)."""
        return self.payment_batches.dropDuplicates(["id"])


def update_by_key(table: DataFrame, changes: DataFrame, key: str = "id") -> DataFrame:
    """The table with the columns of ``changes`` taken over where the key matches; nulls change nothing."""
    columns = [c for c in changes.columns if c != key]
    new = changes.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns])
    return table.join(new, key, "left").select(
        *[F.coalesce(f"_new_{c}", c).alias(c) if c in columns else F.col(c) for c in table.columns])


def unique_payments(payments: DataFrame) -> DataFrame:
    """Drop repeated payment rows.

    Copies are identical, so they share ``invoice_id``; de-duplicating on
    ``(invoice_id, id)`` after hashing on ``invoice_id`` lets the per-invoice
    aggregate that always follows reuse the same partitioning (one shuffle, not two).
    """
    return payments.repartition("invoice_id").dropDuplicates(["invoice_id", "id"])


def payment_totals(payments: DataFrame, invoices: DataFrame | None = None) -> DataFrame:
    """Per invoice: sum of distinct payments, count, last paid_at and method split.

    Given ``invoices`` (any table with ``invoice_id``), payments of all others are dropped
    before the shuffle, so a report on one period does not move every payment ever made.
    """
    if invoices is not None:
        payments = payments.join(invoices.select("invoice_id"), "invoice_id", "left_semi")
    pay = unique_payments(payments)
    return pay.groupBy("invoice_id").agg(
        F.sum("amount").alias("pay_sum"),
        F.count(F.lit(1)).alias("pay_count"),
        F.max("paid_at").alias("last_paid_at"),
        F.sum(F.when(F.col("method") == "transfer", F.col("amount"))).alias("pay_transfer"),
        F.sum(F.when(F.col("method") == "cash", F.col("amount"))).alias("pay_cash"),
        F.sort_array(F.collect_set("method")).alias("methods"),
    )
