"""Requests on agents' commissions: paying, cancelling and recalculating them.

Each request is judged by what earlier ones left, so the requests on a lease's commissions are
replayed in order of arrival, and leases side by side.
"""

from __future__ import annotations

import sys
import uuid
from decimal import ROUND_HALF_UP, Decimal

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.functions.plan import broadcast_if_small
from leasebook.functions.replay import known, replayed
from leasebook.operators.audits import change_log
from leasebook.operators.commissions import DAYS_PER_COMMISSION_MONTH, RATE_SNAPSHOT
from leasebook.session import checkpoint_root
from leasebook.sources.ledger import Ledger

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have this library installed

ZERO, CENT, MONTHS_A_YEAR = Decimal("0.00"), Decimal("0.01"), 12

# What a recalculation decides, and what other requests may change.
BOOKED = ["sales_agent_id", "monthly_rent_snapshot", "commission_months", "commission_base_amount", "amount"]
RESULT = """request_id string, created_at timestamp, action string, reason string, commission_id string, lease_id string, property_id string,
sales_agent_id string, monthly_rent_snapshot decimal(14,2), commission_months int, commission_base_amount decimal(14,2),
amount decimal(14,2), paid_amount decimal(14,2), status string, booked_at timestamp"""


class Commissions:
    """The commissions of one lease, as the requests so far have left them."""

    def __init__(self):
        self.booked: dict[str, dict] = {}

    def take(self, row) -> dict | None:
        """Judge a request, or learn of a commission, which come before all requests."""
        if not known(row.request_id):
            self.booked[row.commission_id] = {c: getattr(row, c) for c in (*BOOKED, "paid_amount", "status")} | {"booked_at": row.created_at}
            return None
        found = self.booked.get(row.commission_id)
        judge = {"payment": self.pay, "cancel": self.cancel, "recalculate": self.recalculate}.get(row.action)
        reason = "unknown_commission" if found is None else "unknown_action" if judge is None else None
        changed_id = row.commission_id
        if not reason:
            reason, changed_id = judge(row, found)
        result = {"request_id": row.request_id, "created_at": row.created_at, "action": row.action, "reason": reason, "commission_id": changed_id}
        return result if reason else result | self.booked[changed_id] | {"lease_id": row.lease_id, "property_id": row.property_id}

    def pay(self, row, found: dict) -> tuple[str | None, str]:
        money = row.requested if known(row.requested) else ZERO
        if found["status"] == "cancelled":
            return "cancelled", row.commission_id
        if money <= 0 or money > found["amount"] - found["paid_amount"]:
            return "bad_amount", row.commission_id
        found["paid_amount"] += money
        found["status"] = status_of(found)
        return None, row.commission_id

    def cancel(self, row, found: dict) -> tuple[str | None, str]:
        if not known(row.why) or not row.why.strip():
            return "no_reason", row.commission_id
        if found["status"] == "paid":
            return "paid_in_full", row.commission_id
        found["status"] = "cancelled"
        return None, row.commission_id

    def recalculate(self, row, found: dict) -> tuple[str | None, str]:
        """Book the lease's commission anew by today's rule. That is the latest not cancelled; without one, a new one is booked."""
        if not known(row.lease_agent):
            return "no_agent", row.commission_id
        if not known(row.lease_days) or row.lease_days < 0:
            return "bad_dates", row.commission_id
        live = [(c["booked_at"], i) for i, c in self.booked.items() if c["status"] != "cancelled"]
        current_id = max(live)[1] if live else f"after {row.request_id}"
        current = self.booked.get(current_id, {"paid_amount": ZERO, "status": "pending", "booked_at": row.created_at})
        months = int(row.lease_days // DAYS_PER_COMMISSION_MONTH)
        base = row.lease_rent * months
        new = dict(zip(BOOKED, (row.lease_agent, row.lease_rent, months, base, (base / MONTHS_A_YEAR).quantize(CENT, ROUND_HALF_UP))))
        terms = ("monthly_rent_snapshot", "commission_months", "amount")
        if current["status"] == "paid" and any(current[c] != new[c] for c in terms):
            return "paid_in_full", row.commission_id
        if current["paid_amount"] > new["amount"]:
            return "below_paid", row.commission_id
        self.booked[current_id] = current | new
        self.booked[current_id]["status"] = status_of(self.booked[current_id])
        return None, current_id


def status_of(commission: dict) -> str:
    if 0 < commission["amount"] <= commission["paid_amount"]:
        return "paid"
    return "partially_paid" if commission["paid_amount"] > 0 else "pending"


def judged_requests(led: Ledger) -> DataFrame:
    """Every commission request with its reason for refusal, or the commission as it left it."""
    booked = led.payables.where("payable_type = 'commission'").withColumn("commission_id", F.col("id")).withColumn(
        "group", F.coalesce("lease_id", "id"))
    requests = led.ledger_requests.where("request_type = 'commission'").dropDuplicates(["id"]).select(
        F.col("id").alias("request_id"), "created_at", "commission_id", "action", F.col("amount").alias("requested"), F.col("reason").alias("why"))
    leases = led.leases.select(F.col("id").alias("lease_id"), F.col("monthly_rent").alias("lease_rent"), F.col("sales_agent_id").alias("named_agent"),
                               F.datediff("end_date", "start_date").alias("lease_days"))
    agents = broadcast_if_small(led.sales_agents.select(F.col("id").alias("named_agent"), F.col("id").alias("lease_agent")))
    of = booked.select("commission_id", "group", "lease_id", "property_id")
    asked = requests.join(of, "commission_id", "left").join(leases, "lease_id", "left").join(agents, "named_agent", "left").withColumn(
        "group", F.coalesce("group", "request_id")).drop("named_agent")
    touched = booked.select("group", "commission_id", "created_at", *BOOKED, "paid_amount", "status").join(
        asked.select("group").distinct(), "group", "left_semi")
    rows = touched.unionByName(asked, allowMissingColumns=True)
    return replayed(rows, [F.col("request_id").isNotNull(), "created_at", "request_id"], Commissions, RESULT)


def apply_commission_requests(led: Ledger, out: str) -> Ledger:
    """Apply all commission requests under the new folder ``out``; returns the ledger afterwards.

    Writes changed and new commissions, a change log, and every request with its verdict.
    """
    judged_requests(led).write.mode("errorifexists").parquet(f"{out}/judged_requests")
    accepted = led.spark.read.schema(RESULT).parquet(f"{out}/judged_requests").where("reason is null")
    last = F.max_by(F.struct("lease_id", "property_id", *BOOKED, "paid_amount", "status", "booked_at"), F.struct("created_at", "request_id"))
    changed = accepted.groupBy(F.col("commission_id").alias("id")).agg(last.alias("last")).select("id", "last.*")
    rates = led.payables.select("id", F.col("commission_rate_snapshot").alias("rate"), F.col("amount").alias("before"))
    changed = changed.join(rates, "id", "left").withColumn("commission_rate_snapshot", F.when(
        F.col("before").eqNullSafe(F.col("amount")), F.col("rate")).otherwise(F.lit(RATE_SNAPSHOT))).drop("rate", "before")
    after = led.with_changes("payables", changed.withColumnRenamed("booked_at", "created_at").withColumns(
        {"payable_type": F.lit("commission"), "payment_batch_id": F.lit(None)}), f"{out}/payables")
    change_log(led, after, "commission.change").write.mode("errorifexists").parquet(f"{out}/change_log")
    return after


def commission_payment_check(spark: SparkSession, root: str) -> DataFrame:
    """Apply all requests on commissions and return the verdict on each, with the commission's state after it.

    The ledger afterwards is written to a new folder under the shared checkpoint folder.
    """
    out = f"{checkpoint_root(spark)}/commission-requests-{uuid.uuid4().hex}"
    apply_commission_requests(Ledger.of(spark, root), out)
    return spark.read.schema(RESULT).parquet(f"{out}/judged_requests").select(
        "request_id", "action", "reason", "commission_id", "amount", "paid_amount", "status")
