"""The monthly billing workbench: everything needed to bill each room in one period.

One row per room of every building: its record of the period, the lease chosen to
bill it and that lease's cycle, the record's invoices and line items, the lease's
outstanding invoices from earlier records, and the opening reading and debt.
Nested lists are bounded per room (a record's invoices) or per lease (its open
invoices), never per building.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.functions import rules as R
from leasebook.operators.cycles import cycle_state, cycles_frame
from leasebook.operators.invoicing import record_item_array
from leasebook.operators.reports import PERIOD, live_invoices, record_periods
from leasebook.sources.ledger import Ledger, payment_totals


def monthly_workbench(spark: SparkSession, root: str, period: str = PERIOD) -> DataFrame:
    """One row per room of every building with everything needed to bill it in ``period``."""
    led = Ledger.of(spark, root)
    rooms = led.rooms.select(F.col("id").alias("room_id"), "property_id", "room_number")
    recs = (record_periods(led).where(F.col("period") == period)
            .withColumn("items", record_item_array())
            .select(F.col("id").alias("record_id"), "room_id", F.col("lease_id").alias("record_lease_id"),
                    "cycle_number", "rent", "service_fee", "previous_debt", "electric_start", "electric_end",
                    "electric_rate", "items"))
    recs = R.top_by(recs, ["room_id"], ["record_id"],
                    ["record_id", "record_lease_id", "cycle_number", "rent", "service_fee", "previous_debt",
                     "electric_start", "electric_end", "electric_rate", "items"])
    cyc = cycles_frame(led.leases, period, period)
    choice = R.top_by(cyc, ["room_id"], ["cycle_start", "created_at", "lease_id"],
                      ["lease_id", "cycle_number", "cycle_start", "cycle_end", "due_date"]).select(
        "room_id", "lease_id", F.col("cycle_number").alias("lease_cycle_number"), "cycle_start", "cycle_end",
        F.col("due_date").alias("cycle_due_date"))
    leases = led.leases.select(F.col("id").alias("lease_id"), "monthly_rent", "service_water_fee",
                               "representative_tenant_id")
    all_recs = led.monthly_room_records.select(F.col("id").alias("record_id"), "lease_id",
                                               F.col("due_date").alias("record_due"), "period_start")
    wanted = all_recs.join(choice, "lease_id", "left_semi").select("record_id").union(recs.select("record_id"))
    inv = live_invoices(led).withColumnRenamed("id", "invoice_id").join(wanted, "record_id", "left_semi")
    pay = payment_totals(led.payments, inv).select("invoice_id", "pay_sum")
    inv = inv.join(pay, "invoice_id", "left")
    paid_all = F.greatest(F.col("paid_amount"), F.coalesce("pay_sum", R.zero_money()))
    record_invoices = (inv.groupBy("record_id").agg(F.sort_array(F.collect_list(F.struct(
        "issued_at", "invoice_id", "invoice_number", "invoice_type", "total_amount", "paid_amount", "status"))).alias("invoices")))
    open_inv = (inv.join(all_recs, "record_id")
                .where(F.col("lease_id").isNotNull() & (F.col("total_amount") - paid_all > 0))
                .withColumn("due_key", R.due_key("due_date", "record_due", "coverage_start", "period_start",
                                                 "issued_at"))
                .groupBy("lease_id").agg(F.sort_array(F.collect_list(F.struct(
                    "due_key", "invoice_id", "total_amount", R.money(F.col("total_amount") - paid_all)
                    .alias("remaining")))).alias("outstanding")))
    state = cycle_state(spark, root).select("record_id", "start_reading", "start_confirmed", "opening_debt")
    tenants = led.tenants.select(F.col("id").alias("representative_tenant_id"), F.col("full_name").alias("tenant_name"))
    out = (rooms.join(recs, "room_id", "left").join(choice, "room_id", "left").join(leases, "lease_id", "left")
           .join(tenants, "representative_tenant_id", "left")
           .join(record_invoices, "record_id", "left").join(open_inv, "lease_id", "left")
           .join(state, "record_id", "left"))
    return out.select(
        "property_id", "room_id", "room_number", F.lit(period).alias("period"), "record_id",
        "lease_id", "tenant_name", F.coalesce("cycle_number", "lease_cycle_number").alias("cycle_number"),
        "cycle_start", "cycle_end", F.col("cycle_due_date").alias("due_date"),
        F.coalesce("rent", "monthly_rent").alias("rent"),
        F.when(F.col("rent").isNotNull(), F.lit("record")).when(F.col("monthly_rent").isNotNull(), F.lit("lease"))
        .alias("rent_source"),
        F.coalesce("service_fee", "service_water_fee").alias("service_fee"),
        "start_reading", "start_confirmed", "opening_debt",
        "invoices", "items", "outstanding")
