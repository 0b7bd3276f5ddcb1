"""Posting payment requests as a stream while the invoices change.

Requests arrive as a stream; invoices and stored credit are read anew by every run, each lease's
in one row. Two steps keep keyed state: the keys know which request was accepted under an
idempotency key, and the accounts hold the invoices and the unused credit of each lease that had
a request. So a request is judged and posted against the ledger as it is at that moment, and
invoices that nobody pays cost a join and no state. State lies in RocksDB on the executors' disks.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from decimal import Decimal

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor
from pyspark.sql.types import StructType

from leasebook.functions import rules as R
from leasebook.schemas import SCHEMAS
from leasebook.sources.ledger import Ledger, table_path
from leasebook.sources.stored import stored
from leasebook.streaming.streams import run_folder, state_settings, stream_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this library installed

ZERO = Decimal("0.00")

JUDGED = """id string, created_at timestamp, arrived bigint, group_id string, by_lease boolean, status string, reason string,
cash_amount decimal(14,2), transfer_amount decimal(14,2), paid_at timestamp, idempotency_key string"""
POSTED = """batch_id string, idempotency_key string, status string, reason string, group_id string, by_lease boolean, created_at timestamp,
paid_at timestamp, allocated decimal(14,2), credit_applied decimal(14,2), excess decimal(14,2), remaining decimal(14,2), credit decimal(14,2),
payments array<struct<invoice_id:string,method:string,credit_id:string,amount:decimal(14,2)>>"""
# Times are microseconds, as they only order the rows.
INVOICES = "array<struct<due_key:date,issued_at:bigint,created_at:bigint,id:string,total:decimal(14,2),paid:decimal(14,2),status:string>>"
CREDITS = "array<struct<created_at:bigint,id:string,left:decimal(14,2)>>"
ACCOUNT = f"invoices {INVOICES}, credits {CREDITS}"


def in_order(rows: Iterator[Row]) -> list[Row]:
    """Requests by time of arrival."""
    return sorted(rows, key=lambda r: (r.created_at, r.id))


def changed(row: Row, **values) -> Row:
    return Row(**(row.asDict() | values))


class Keys(StatefulProcessor):
    """Per idempotency key: a request is a replay once one with its key was accepted."""

    def init(self, handle) -> None:
        self.accepted = handle.getValueState("accepted", "id string")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        taken = self.accepted.exists()
        for row in in_order(rows):
            if taken and row.idempotency_key is not None and row.reason != "no_money":
                yield changed(row, status="replay", reason=None)
            elif row.reason:
                yield changed(row, status="rejected")
            else:
                if row.idempotency_key is not None:
                    self.accepted.update((row.id,))
                    taken = True
                yield changed(row, status="accepted")

    def close(self) -> None:
        pass


class Account:
    """Invoices, oldest first, and unused credit of one lease, or of an invoice without a lease."""

    def __init__(self, invoices: list, credits: list):
        self.invoices, self.credits = [list(i) for i in invoices], [list(c) for c in credits]

    def take_invoices(self, rows: list[dict]) -> None:
        """Take in the invoices as they are now; what was paid here counts even if their rows lack it."""
        known = {i[3]: i for i in self.invoices}
        for row in (list(r.values()) for r in rows):
            before = known.get(row[3])
            known[row[3]] = [*row[:5], max(row[5], before[5]) if before else row[5], row[6]]
        self.invoices = sorted(known.values(), key=lambda i: i[:4])

    def take_credits(self, rows: list[dict]) -> None:
        """Take in credit of earlier overpayments, each once."""
        known = {c[1] for c in self.credits}
        self.credits = sorted(self.credits + [list(row.values()) for row in rows if row["id"] not in known])

    def owed(self) -> Decimal:
        return sum((max(ZERO, i[4] - i[5]) for i in self.invoices if i[6] != "cancelled"), ZERO)

    def pay(self, money: Decimal) -> Iterator[tuple[str, Decimal]]:
        """Pay the oldest open invoices: each invoice and what it gets."""
        for invoice in self.invoices:
            part = min(money, invoice[4] - invoice[5]) if invoice[6] != "cancelled" else ZERO
            if part > 0:
                invoice[5] += part
                money -= part
                yield invoice[3], part

    def post(self, row: Row) -> Row:
        """Post an accepted request: first the lease's credit, then its cash, then its transfer."""
        payments = []
        for credit in self.credits if row.by_lease else []:
            for invoice_id, part in self.pay(credit[2]):
                credit[2] -= part
                payments.append((invoice_id, "other", credit[1], part))
        spent = sum((p[3] for p in payments), ZERO)
        cash = row.cash_amount
        for invoice_id, part in self.pay(row.cash_amount + row.transfer_amount):
            split = {"cash": min(cash, part), "transfer": part - min(cash, part)}
            cash -= split["cash"]
            payments += [(invoice_id, method, None, amount) for method, amount in split.items() if amount > 0]
        allocated = sum((p[3] for p in payments), ZERO) - spent
        excess = row.cash_amount + row.transfer_amount - allocated
        if excess > 0:
            self.credits.append([row.arrived, row.id, excess])
        return self.summary(row, allocated, spent, excess, payments)

    def summary(self, row: Row, allocated=ZERO, spent=ZERO, excess=ZERO, payments=()) -> Row:
        known = row.group_id is not None
        return Row(batch_id=row.id, idempotency_key=row.idempotency_key, status=row.status, reason=row.reason, group_id=row.group_id,
                   by_lease=row.by_lease, created_at=row.created_at, paid_at=row.paid_at, allocated=allocated, credit_applied=spent, excess=excess,
                   remaining=self.owed() if known else None, credit=sum((c[2] for c in self.credits), ZERO) if known else None, payments=list(payments))


class Accounts(StatefulProcessor):
    """Per lease: posts requests against its invoices as they are now, and the credit left so far."""

    def init(self, handle) -> None:
        self.state = handle.getValueState("account", ACCOUNT)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        requests = in_order(rows)
        if requests[0].group_id is None:  # nothing to post to, and nothing to remember
            yield from map(Account([], []).summary, requests)
            return
        account = Account(*self.state.get()) if self.state.exists() else Account([], [])
        account.take_invoices(requests[0].invoices or [])
        account.take_credits(requests[0].credits or [])
        for row in requests:
            yield account.post(row) if row.status == "accepted" else account.summary(row)
        self.state.update((list(map(tuple, account.invoices)), list(map(tuple, account.credits))))

    def close(self) -> None:
        pass


def latest(rows: DataFrame) -> DataFrame:
    """The version of each row that landed last, as ``row``, with the most that any version has as paid."""
    landed = F.struct(F.col("_metadata.file_modification_time"), "created_at")
    return rows.groupBy("id").agg(F.max_by(F.struct(*rows.columns), landed).alias("row"), F.max("paid_amount").alias("paid"))


def invoices_with_lease(invoices: DataFrame, records: DataFrame) -> DataFrame:
    """Each invoice with its lease, or itself if it has none, and its place in the queue to be paid."""
    of = records.select(F.col("id").alias("record_id"), "lease_id", F.col("due_date").alias("record_due"), "period_start")
    due = R.due_key("due_date", "record_due", "coverage_start", "period_start", "issued_at")
    return latest(invoices).select("row.*", "paid").join(of, "record_id", "left").select(
        F.col("id").alias("invoice_id"), F.coalesce("lease_id", "id").alias("group_id"), F.col("lease_id").isNotNull().alias("by_lease"),
        F.struct(due.alias("due_key"), F.unix_micros("issued_at").alias("issued_at"), F.unix_micros("created_at").alias("created_at"), "id", F.col("total_amount").alias("total"), "paid", "status").alias("invoice"))


def unused_credits(payables: DataFrame) -> DataFrame:
    """Per lease: the unused credit of earlier overpayments."""
    left = F.greatest(R.zero_money(), F.col("amount") - F.col("paid_amount")).cast("decimal(14,2)")
    return (latest(payables).select("row.*").where("payable_type = 'credit' and lease_id is not null")
            .groupBy(F.col("lease_id").alias("group_id")).agg(F.collect_list(F.struct(F.unix_micros("created_at").alias("created_at"), "id", left.alias("left"))).alias("credits")))


def judged(requests: DataFrame, anchors: DataFrame) -> DataFrame:
    """Requests, each id once, with the lease of the invoice that they name and what speaks against them."""
    money = (F.col("cash_amount") >= 0) & (F.col("transfer_amount") >= 0) & (F.col("cash_amount") + F.col("transfer_amount") > 0)
    reason = (F.when(~money, "no_money").when(F.col("group_id").isNull(), "anchor_missing")
              .when(F.col("invoice.status") == "cancelled", "anchor_cancelled"))
    rows = requests.dropDuplicates(["id"]).join(anchors, "invoice_id", "left").withColumns(
        {"reason": reason, "status": F.lit(None), "arrived": F.unix_micros("created_at")})
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(JUDGED).fields])


def posted(requests: DataFrame, anchors: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per request of a stream: its verdict and the payments it made."""
    def step(rows: DataFrame, key, processor: StatefulProcessor, schema: str) -> DataFrame:
        return rows.withColumn("key", key).groupBy("key").transformWithState(processor, StructType.fromDDL(schema), "append", "none")

    keyed = step(judged(requests, anchors), F.coalesce("idempotency_key", "id"), Keys(), JUDGED)
    return step(keyed.join(accounts, "group_id", "left"), F.coalesce("group_id", "id"), Accounts(), POSTED)


class PostingStream:
    """Posts the payment requests that land in a folder, and keeps the balance of every lease.

    ``run_dir`` holds the checkpoint and the posted requests; a new stream on the same folder goes on
    where the last one stopped, and no request is posted twice.
    """

    def __init__(self, spark: SparkSession, root: str, run_dir: str):
        self.spark, self.led, self.run_dir = spark, Ledger.of(spark, root), run_dir
        self.out = os.path.join(run_dir, "posted")

    def run(self, requests: str, files_per_trigger: int | None = None, invoices: str | None = None, payables: str | None = None) -> None:
        """Process all that has landed: ``requests``, against the ``invoices`` there are now (by default the ledger's own).

        A folder of invoices may hold several versions of one. Credit counts if the folder of ``payables`` is given.
        """
        def table(path: str, name: str) -> DataFrame:
            return self.spark.read.schema(SCHEMAS[name]).parquet(path)

        now = stored(invoices_with_lease(table(invoices or table_path(self.led.root, "invoices"), "invoices"), self.led.monthly_room_records),
                     "invoices-with-lease")
        accounts = now.groupBy("group_id").agg(F.collect_list("invoice").alias("invoices"))
        credits = unused_credits(table(payables, "payables")) if payables else self.spark.createDataFrame([], f"group_id string, credits {CREDITS}")
        accounts = stored(accounts.join(credits, "group_id", "left"), "accounts")
        landed = stream_table(self.spark, requests, "payment_batches", files_per_trigger)
        with state_settings(self.spark):
            query = (posted(landed, now, accounts).writeStream.outputMode("append").format("parquet").option("path", self.out)
                     .option("checkpointLocation", os.path.join(self.run_dir, "checkpoint")).trigger(availableNow=True).start())
        query.awaitTermination()

    def requests(self) -> DataFrame:
        """Every distinct request so far with its verdict, reason and payments."""
        return self.spark.read.schema(POSTED).parquet(self.out)

    def summary(self) -> DataFrame:
        """One row per distinct request, as the batch posting reports it."""
        return self.requests().select("batch_id", "idempotency_key", "status", "allocated", "credit_applied", "excess", "remaining")

    def payments(self) -> DataFrame:
        """Payments made so far; ``credit_id`` is set where credit was spent."""
        return self.requests().select("batch_id", "paid_at", F.inline("payments"))

    def allocations(self) -> DataFrame:
        """What each invoice got from each request, by method."""
        return self.payments().groupBy("batch_id", "invoice_id", "method").agg(R.money(F.sum("amount")).alias("allocated_amount"))

    def invoice_state(self) -> DataFrame:
        """The ledger's invoices with paid amount, status and lock time after everything posted so far."""
        moved = self.payments().groupBy(F.col("invoice_id").alias("id")).agg(F.sum("amount").alias("moved"), F.min("paid_at").alias("first"))
        paid = F.col("paid_amount") + F.coalesce("moved", R.zero_money())
        status = F.when(F.col("moved").isNull(), F.col("status")).otherwise(R.posting_status(paid, "total_amount"))
        return self.led.invoices.join(moved, "id", "left").withColumns(
            {"status": status, "locked_at": F.coalesce("locked_at", "first"), "paid_amount": R.money(paid)}).drop("moved", "first")

    def balances(self) -> DataFrame:
        """Open balance and unused credit of each lease with an accepted request, after the last of them."""
        last = F.struct("created_at", "batch_id")
        return self.requests().where("status = 'accepted'").groupBy("group_id").agg(
            F.max_by("remaining", last).alias("open"), F.max_by("credit", last).alias("credit"), F.count(F.lit(1)).alias("requests"),
            F.max("paid_at").alias("last_paid_at"))


def live_lease_balance_stream(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Balance per lease maintained while posting requests stream in (final state)."""
    stream = PostingStream(spark, root, run_folder(spark, "posting", run_dir))
    stream.run(table_path(root, "payment_batches"))
    return stream.balances()


def payment_batch_posting_stream(spark: SparkSession, root: str, run_dir: str | None = None) -> DataFrame:
    """Posting requests posted as a stream; one summary per distinct request."""
    stream = PostingStream(spark, root, run_folder(spark, "posting", run_dir))
    stream.run(table_path(root, "payment_batches"))
    return stream.summary()
