"""Posting of payment requests that first spends the credit of earlier overpayments.

Credit that a lease has left is money that arrived before all requests. So the credits stand
first in the lease's stream of money, oldest first, followed by the requests, and the queue of
open invoices is paid from that stream as in ``allocation``. Both queues are intervals of
running sums, so no lease is replayed request by request. The first accepted request of a lease
spends all its credit, as far as invoices are open; what it can't spend then has no invoice to
pay later either.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.functions import rules as R
from leasebook.functions.plan import running_within
from leasebook.operators import allocation
from leasebook.operators.allocation import ACC
from leasebook.operators.audits import change_log
from leasebook.session import checkpoint_root
from leasebook.sources.ledger import Ledger

GROUP = ["group_type", "group_id"]


def unused_credit(led: Ledger, classified: DataFrame) -> DataFrame:
    """Credits with money left, of leases with an accepted request, as intervals of the lease's money.

    ``first`` is the request that spends them. Credits without a lease are never spent.
    """
    accepted = classified.where((F.col("status") == "accepted") & (F.col("group_type") == "lease"))
    first = accepted.groupBy(*GROUP).agg(F.min(F.struct("created_at", "batch_id", "paid_at")).alias("first"))
    held = (led.payables.where(F.col("payable_type") == "credit")
            .select(F.col("id").alias("credit_id"), F.col("lease_id").alias("group_id"), "created_at",
                    (F.col("amount") - F.col("paid_amount")).cast(ACC).alias("held"))
            .where(F.col("held") > 0).join(first, "group_id"))
    return (running_within(held, GROUP, [F.col("created_at"), F.col("credit_id")], {"m_hi": F.col("held")})
            .withColumn("m_hi", F.col("m_hi").cast(ACC)).withColumn("m_lo", (F.col("m_hi") - F.col("held")).cast(ACC)))


def credit_uses(credits: DataFrame, queue: DataFrame) -> DataFrame:
    """Which credit paid which invoice: one row per request, credit and invoice, with what the credit still holds."""
    pieces = credits.select(*GROUP, F.col("credit_id").alias("batch_id"), F.col("held").alias("cash_amount"),
                            F.lit(0).cast(ACC).alias("transfer_amount"), "m_lo", "m_hi")
    paid = allocation.fifo_allocations(queue, pieces).select(F.col("batch_id").alias("credit_id"), "invoice_id",
                                                             F.col("allocated_amount").alias("amount"))
    used = paid.groupBy("credit_id").agg(F.sum("amount").alias("used"))
    return (paid.join(used, "credit_id").join(credits.select("credit_id", "held", "first"), "credit_id")
            .select(F.col("first.batch_id").alias("batch_id"), "credit_id", "invoice_id", "amount",
                    R.money(F.col("held") - F.col("used")).alias("credit_left"), F.col("first.paid_at").alias("paid_at")))


def credit_application(spark: SparkSession, root: str) -> DataFrame:
    """Post all payment requests and return which credit paid which invoice.

    The ledger afterwards is written to a new folder under the shared checkpoint folder.
    """
    out = f"{checkpoint_root(spark)}/credit-posting-{uuid.uuid4().hex}"
    post_requests(Ledger.of(spark, root), out)
    return spark.read.parquet(f"{out}/credit_uses").drop("paid_at")


def posted_summary(classified: DataFrame, queue: DataFrame, credits: DataFrame) -> DataFrame:
    """One row per request: its verdict and the credit and money it moved."""
    held = credits.groupBy(*GROUP).agg(F.sum("held").cast(ACC).alias("credit"), F.first("first.batch_id").alias("first_id"))
    open_ = queue.groupBy(*GROUP).agg(F.sum("open").cast(ACC).alias("open"))
    zero = F.lit(0).cast(ACC)
    accepted = F.col("status") == "accepted"
    rows = (classified.withColumn("spread", F.coalesce("group_id", F.concat(F.lit("request:"), F.col("batch_id"))))
            .join(held, GROUP, "left").join(open_, GROUP, "left").fillna({"credit": 0, "open": 0}))
    rows = running_within(rows, ["group_type", "spread"], [F.col("created_at"), F.col("batch_id")],
                          {"came": F.when(accepted, F.col("money")).otherwise(zero)})
    spent = F.when(F.col("batch_id") == F.col("first_id"), F.least("credit", "open")).otherwise(zero)
    due = F.when(F.col("came") > 0, F.greatest(zero, F.col("open") - F.col("credit"))).otherwise(F.col("open"))
    excess = F.when(accepted, F.greatest(zero, F.col("came") - F.greatest(F.col("came") - F.col("money"), due))).otherwise(zero)
    return rows.select("batch_id", "idempotency_key", "status", "reason", "invoice_id", "group_type", "group_id", "created_at",
                       R.money(F.when(accepted, F.col("money")).otherwise(zero) - excess).alias("allocated"),
                       R.money(spent).alias("credit_applied"), R.money(excess).alias("excess"),
                       R.money(F.when(F.col("group_id").isNotNull(), F.greatest(zero, due - F.col("came")))).alias("remaining"))


def post_requests(led: Ledger, out: str) -> Ledger:
    """Post all payment requests under the new folder ``out``; returns the ledger afterwards.

    Writes payments (credit as method other), the credits' spent amounts and new credits for
    money left over, the invoices' paid amount, status and lock time, a change log, a summary and
    the rejected requests with their reason. Ids follow from the rows' keys, so a repeated run
    writes the same.
    """
    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").option("compression", "zstd").parquet(f"{out}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{out}/{name}")

    classified = written(allocation.classify_requests(led), "judged_requests")
    queue = written(allocation.invoice_queue(led, allocation.request_groups(classified)), "invoice_queue")
    credits = written(unused_credit(led, classified), "unused_credit")
    uses = written(credit_uses(credits, queue), "credit_uses")
    summary = written(posted_summary(classified, queue, credits), "posting_summary")
    written(summary.where(F.col("status") == "rejected").select("batch_id", "reason"), "rejected_requests")

    start = credits.groupBy(*GROUP).agg(F.sum("held").cast(ACC).alias("start"))
    posted = allocation.posted_intervals(classified).join(start, GROUP, "left").fillna({"start": 0})
    posted = posted.withColumns({c: (F.col(c) + F.col("start")).cast(ACC) for c in ("m_lo", "m_hi")})
    money = allocation.fifo_allocations(queue, posted, start).join(classified.select("batch_id", "paid_at"), "batch_id").select(
        "batch_id", F.col("method").alias("source"), "invoice_id", F.col("allocated_amount").alias("amount"), "method", "paid_at")
    spent = uses.select("batch_id", F.col("credit_id").alias("source"), "invoice_id", "amount", F.lit("other").alias("method"), "paid_at")
    payments = written(money.unionByName(spent).select(
        F.sha2(F.concat_ws("|", "batch_id", "invoice_id", "source"), 256).alias("id"), "invoice_id", "batch_id", "amount", "paid_at",
        "method", F.col("paid_at").alias("created_at")), "posted_payments")

    moved = payments.groupBy(F.col("invoice_id").alias("id")).agg(F.sum("amount").alias("moved"), F.min("paid_at").alias("first"))
    paid = F.col("paid_amount") + F.col("moved")
    invoices = led.invoices.join(moved, "id").select("id", R.money(paid).alias("paid_amount"), R.posting_status(paid, "total_amount").alias("status"),
                                                     F.coalesce("locked_at", "first").alias("locked_at"))
    used = uses.groupBy(F.col("credit_id").alias("id")).agg(F.min("credit_left").alias("left"))
    old = led.payables.join(used, "id").withColumn("paid_amount", R.money(F.col("amount") - F.col("left"))).withColumn(
        "status", F.when(F.col("left") == 0, F.lit("paid")).otherwise(F.lit("partially_paid"))).drop("left")
    anchors = led.invoices.select(F.col("id").alias("invoice_id"), "property_id")
    new = summary.where(F.col("excess") > 0).join(anchors, "invoice_id").select(
        F.sha2(F.concat_ws("|", F.lit("credit"), "batch_id"), 256).alias("id"), F.lit("credit").alias("payable_type"), "property_id",
        F.when(F.col("group_type") == "lease", F.col("group_id")).alias("lease_id"), F.col("excess").alias("amount"),
        R.zero_money().alias("paid_amount"), F.lit("pending").alias("status"), "created_at", F.col("batch_id").alias("payment_batch_id"))
    after = (led.with_changes("payments", payments, f"{out}/payments").with_changes("invoices", invoices, f"{out}/invoices")
             .with_changes("payables", old.unionByName(new, allowMissingColumns=True), f"{out}/payables"))
    written(change_log(led, after, "payment.post"), "change_log")
    return after
