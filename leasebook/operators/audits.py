"""Audits, repair plans and data-quality checks over the whole ledger.

Each plan labels every row with the first matching verdict (in the order the rules
are listed), so a data team can review the labels before an apply step writes
anything. Apply steps return new versions of the affected tables; they never
overwrite the table they read.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.functions import rules as R
from leasebook.operators.leases import AS_OF, current_lease_by_room
from leasebook.operators.reports import PERIOD, live_invoices, record_periods
from leasebook.schemas import ENUMS
from leasebook.session import checkpoint_root
from leasebook.sources.ledger import Ledger, payment_totals, update_by_key


def latest_live_invoice(led: Ledger, records: DataFrame) -> DataFrame:
    """Per record of ``records``: its non-cancelled invoice with the latest issued_at (then id), with payments."""
    inv = R.top_by(live_invoices(led).join(records.select("record_id"), "record_id", "left_semi"), ["record_id"], ["issued_at", "id"],
                   ["id", "status", "paid_amount", "locked_at", "total_amount"])
    pay = payment_totals(led.payments, inv.select(F.col("id").alias("invoice_id"))).select(F.col("invoice_id").alias("id"), "pay_sum")
    return (inv.join(pay, "id", "left")
            .select("record_id", F.col("id").alias("invoice_id"), F.col("status").alias("invoice_status"),
                    F.col("paid_amount").alias("invoice_paid_amount"), F.col("locked_at").alias("invoice_locked_at"),
                    F.col("total_amount").alias("invoice_total"),
                    R.money(F.coalesce("pay_sum", R.zero_money())).alias("payment_total")))


def monthly_record_audit(spark: SparkSession, root: str, period: str = PERIOD, as_of=AS_OF) -> DataFrame:
    """Every room of every building in a period checked against its current lease."""
    led = Ledger.of(spark, root)
    bp = led.billing_periods.where(F.col("period") == period).select(
        F.col("id").alias("billing_period_id"), "property_id")
    rooms = led.rooms.select(F.col("id").alias("room_id"), "property_id")
    grid = bp.join(rooms, "property_id")
    recs = R.top_by(led.monthly_room_records.join(bp, "billing_period_id", "left_semi"), ["billing_period_id", "room_id"], ["updated_at", "id"],
                    ["id", "lease_id", "rent", "service_fee"]).withColumnRenamed("id", "record_id")
    cur = current_lease_by_room(led.leases, led.rooms, as_of, exclude_draft=True).select(
        "room_id", F.col("lease_id").alias("active_lease_id"), "monthly_rent", "service_water_fee")
    out = (grid.join(recs, ["billing_period_id", "room_id"], "left").join(cur, "room_id", "left")
           .join(latest_live_invoice(led, recs), "record_id", "left"))
    payment_total = F.coalesce("payment_total", R.zero_money())
    result = (F.when(F.col("record_id").isNull(), F.lit("NO_MONTHLY_RECORD"))
              .when(F.col("active_lease_id").isNull(), F.lit("NO_ACTIVE_LEASE"))
              .when(~F.col("lease_id").eqNullSafe(F.col("active_lease_id")), F.lit("LEASE_ID_MISMATCH"))
              .when(~F.col("rent").eqNullSafe(F.col("monthly_rent"))
                    | ~F.col("service_fee").eqNullSafe(F.col("service_water_fee")), F.lit("SNAPSHOT_MISMATCH"))
              .otherwise(F.lit("OK")))
    return out.select(
        "billing_period_id", "room_id", "record_id", "active_lease_id", "invoice_id",
        R.money(payment_total).alias("payment_total"),
        R.money(F.greatest(payment_total, F.coalesce("invoice_paid_amount", R.zero_money()))).alias("paid"),
        result.alias("result"))


def relink_plan_frame(led: Ledger, period: str = PERIOD, as_of=AS_OF) -> DataFrame:
    """Records of a period with the current lease, latest invoice and relink verdict."""
    bp = led.billing_periods.where(F.col("period") == period).select(
        F.col("id").alias("billing_period_id"), F.col("property_id").alias("_bp_prop"))
    rooms = led.rooms.select(F.col("id").alias("room_id"), F.col("property_id").alias("_room_prop"))
    recs = (led.monthly_room_records.join(bp, "billing_period_id").join(rooms, "room_id")
            .where(F.col("_room_prop") == F.col("_bp_prop")).withColumnRenamed("id", "record_id"))
    cur = current_lease_by_room(led.leases, led.rooms, as_of, exclude_draft=True).select(
        "room_id", F.col("lease_id").alias("active_lease_id"), "monthly_rent", "service_water_fee",
        F.col("representative_tenant_id").alias("active_tenant_id"))
    out = (recs.join(cur, "room_id", "left")
           .join(latest_live_invoice(led, recs), "record_id", "left"))
    pt = F.coalesce("payment_total", R.zero_money())
    has_inv = F.col("invoice_id").isNotNull()
    result = (F.when(F.col("active_lease_id").isNull(), F.lit("NO_ACTIVE_LEASE"))
              .when((F.greatest(pt, F.coalesce("invoice_paid_amount", R.zero_money())) > 0)
                    | F.col("invoice_status").isin("partial", "paid"), F.lit("HAS_PAYMENT_DO_NOT_TOUCH"))
              .when(F.col("invoice_locked_at").isNotNull(), F.lit("ROOM_LOCKED_DO_NOT_TOUCH"))
              .when(has_inv & (F.col("invoice_paid_amount") == 0) & (pt == 0), F.lit("SAFE_TO_RELINK_AND_SYNC_INVOICE"))
              .when(has_inv, F.lit("HAS_INVOICE_NO_PAYMENT_REVIEW"))
              .when(F.col("lease_id").eqNullSafe(F.col("active_lease_id"))
                    & F.col("rent").eqNullSafe(F.col("monthly_rent"))
                    & F.col("service_fee").eqNullSafe(F.col("service_water_fee")), F.lit("ALREADY_MATCHED"))
              .otherwise(F.lit("SAFE_TO_RELINK")))
    return out.withColumn("payment_total", R.money(pt)).withColumn("result", result)


def relink_plan(spark: SparkSession, root: str, period: str = PERIOD, as_of=AS_OF) -> DataFrame:
    """Which records of a period may be relinked to the room's current lease."""
    plan = relink_plan_frame(Ledger.of(spark, root), period, as_of)
    return plan.select("record_id", "room_id", "active_lease_id", "invoice_id", "payment_total", "result")


def record_charge_total(recs: DataFrame) -> F.Column:
    """Total due of a record row by the workbench rule (used to resync unpaid invoices)."""
    opening = F.when(F.col("cycle_number").isNull(), F.col("previous_debt")).otherwise(R.zero_money())
    return R.money(R.non_negative(
        F.col("rent") + (F.col("electric_end") - F.col("electric_start")) * F.col("electric_rate")
        + (F.col("water_end") - F.col("water_start")) * F.col("water_rate")
        + F.col("service_fee") + F.col("other_fee") + opening - F.col("discount")))


def apply_relink(led: Ledger, period: str = PERIOD, as_of=AS_OF) -> dict[str, DataFrame]:
    """New record rows for safe relinks, and new totals of their unpaid invoices."""
    plan = relink_plan_frame(led, period, as_of).where(
        F.col("result").isin("SAFE_TO_RELINK", "SAFE_TO_RELINK_AND_SYNC_INVOICE"))
    records = (plan.withColumn("lease_id", F.col("active_lease_id"))
               .withColumn("rent", F.col("monthly_rent")).withColumn("service_fee", F.col("service_water_fee"))
               .withColumn("tenant_id", F.coalesce("active_tenant_id", "tenant_id")))
    invoices = (records.where(F.col("result") == "SAFE_TO_RELINK_AND_SYNC_INVOICE")
                .select("invoice_id", record_charge_total(records).alias("total_amount")))
    return {"records": records.drop("active_lease_id", "monthly_rent", "service_water_fee", "active_tenant_id")
            .withColumnRenamed("record_id", "id"),
            "invoice_totals": invoices}


def debt_rollforward_frame(led: Ledger, source: str = "2026-08", target: str = PERIOD) -> DataFrame:
    """Target-period records with the source period's leftover debt and the update verdict."""
    recs = record_periods(led)
    billed = recs.where(F.col("period") == source).select(F.col("id").alias("record_id"))
    inv = live_invoices(led).join(billed, "record_id", "left_semi")
    pay = payment_totals(led.payments, inv.select(F.col("id").alias("invoice_id"))).select(
        F.col("invoice_id").alias("id"), "pay_sum")
    inv = inv.join(pay, "id", "left")
    left = R.non_negative(F.col("total_amount") - F.greatest(F.col("paid_amount"),
                                                             F.coalesce("pay_sum", R.zero_money())))
    src = (recs.where(F.col("period") == source).select(F.col("id").alias("record_id"), "property_id", "room_id")
           .join(inv.select("record_id", left.alias("left")), "record_id")
           .groupBy(F.col("property_id").alias("_src_prop"), F.col("room_id").alias("_src_room"))
           .agg(F.sum("left").alias("source_debt")))
    tgt = recs.where(F.col("period") == target).withColumnRenamed("id", "record_id")
    out = (tgt.join(src, (F.col("property_id") == F.col("_src_prop")) & (F.col("room_id") == F.col("_src_room")),
                    "left")
           .drop("_src_prop", "_src_room")
           .join(latest_live_invoice(led, tgt), "record_id", "left"))
    source_debt = R.money(F.coalesce("source_debt", F.lit(0)))
    paid = F.greatest(F.coalesce("invoice_paid_amount", R.zero_money()), F.coalesce("payment_total", R.zero_money()))
    result = (F.when((paid > 0) | F.col("invoice_status").isin("partial", "paid"), F.lit("HAS_PAYMENT_DO_NOT_TOUCH"))
              .when(F.col("invoice_locked_at").isNotNull(), F.lit("ROOM_LOCKED_DO_NOT_TOUCH"))
              .when(F.col("previous_debt").eqNullSafe(source_debt), F.lit("ALREADY_MATCHED"))
              .when(F.col("invoice_id").isNotNull(), F.lit("SAFE_TO_UPDATE_AND_SYNC_INVOICE"))
              .otherwise(F.lit("SAFE_TO_UPDATE")))
    return out.withColumn("source_debt", source_debt).withColumn("result", result)


def debt_rollforward_plan(spark: SparkSession, root: str, source: str = "2026-08",
                          target: str = PERIOD) -> DataFrame:
    """Target-period previous_debt against the debt left on the source period's invoices."""
    plan = debt_rollforward_frame(Ledger.of(spark, root), source, target)
    return plan.select("record_id", "room_id", F.col("previous_debt").alias("current_previous_debt"),
                       "source_debt", "invoice_id", "result")


def apply_debt_rollforward(led: Ledger, source: str = "2026-08", target: str = PERIOD) -> dict[str, DataFrame]:
    """Set previous_debt on safe rows and recompute the totals of their unpaid invoices."""
    plan = debt_rollforward_frame(led, source, target).where(
        F.col("result").isin("SAFE_TO_UPDATE", "SAFE_TO_UPDATE_AND_SYNC_INVOICE"))
    records = plan.withColumn("previous_debt", F.col("source_debt"))
    invoices = (records.where(F.col("result") == "SAFE_TO_UPDATE_AND_SYNC_INVOICE")
                .select("invoice_id", record_charge_total(records).alias("total_amount")))
    return {"records": records.withColumnRenamed("record_id", "id"), "invoice_totals": invoices}


def fee_seed_candidates(spark: SparkSession, root: str, period: str = PERIOD, as_of=AS_OF) -> DataFrame:
    """Current leases without a service fee whose room's record in a period has one.

    The lease is chosen per room first; the fee test runs only on the chosen lease.
    """
    led = Ledger.of(spark, root)
    cur = current_lease_by_room(led.leases, led.rooms, as_of, exclude_draft=True)
    recs = record_periods(led).where(F.col("period") == period).select(
        F.col("id").alias("record_id"), "room_id", "service_fee")
    recs = R.top_by(recs, ["room_id"], ["record_id"], ["record_id", "service_fee"])
    return (cur.where(F.col("service_water_fee") == 0).join(recs, "room_id")
            .where(F.col("service_fee") > 0)
            .select("lease_id", "room_id", "record_id", F.col("service_fee").alias("proposed_fee")))


def fee_seed_apply(spark: SparkSession, root: str, period: str = PERIOD, as_of=AS_OF) -> DataFrame:
    """Give every candidate lease its proposed service fee; per building, what changed.

    Writes the next version of the leases and one change-log entry per changed lease to a new
    folder under the shared checkpoint folder. ``still_without`` counts rooms whose current
    lease has no fee afterwards. A second run on the written leases changes nothing.
    """
    led = Ledger.of(spark, root)
    return fee_seed_run(led, f"{checkpoint_root(spark)}/fee-seed-{uuid.uuid4().hex}", period, as_of)[1]


def fee_seed_run(led: Ledger, out: str, period: str = PERIOD, as_of=AS_OF) -> tuple[Ledger, DataFrame]:
    """Write the seeded leases and their change log under ``out``; the new ledger and the report."""
    fees = fee_seed_candidates(led.spark, led, period, as_of).select(
        F.col("lease_id").alias("id"), "room_id", F.col("proposed_fee").alias("service_water_fee"))
    seeded = led.with_version("leases", update_by_key(led.leases, fees.drop("room_id")), f"{out}/leases")
    entries = _changes(fees, "leases", "service_water_fee", R.zero_money(), "service_water_fee")
    audit_entries(entries, "lease.fee_seed").write.mode("errorifexists").parquet(f"{out}/change_log")
    rooms = led.rooms.select(F.col("id").alias("room_id"), "property_id")
    changed = fees.join(rooms, "room_id").groupBy("property_id").agg(
        F.count(F.lit(1)).alias("updated"), F.sum("service_water_fee").alias("fee_added"))
    without = (current_lease_by_room(seeded.leases, led.rooms, as_of, exclude_draft=True)
               .where(F.col("service_water_fee") == 0).select("room_id").join(rooms, "room_id")
               .groupBy("property_id").agg(F.count(F.lit(1)).alias("still_without")))
    report = (led.properties.select(F.col("id").alias("property_id"))
              .join(changed, "property_id", "left").join(without, "property_id", "left")
              .select("property_id", F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
                      R.total(F.coalesce("fee_added", F.lit(0))).alias("fee_added"),
                      F.coalesce("still_without", F.lit(0)).cast("bigint").alias("still_without")))
    return seeded, report


# ---------------------------------------------------------------- integrity

def _violations(df: DataFrame, rule: str, table: str, id_col: str = "id") -> DataFrame:
    return df.select(F.lit(rule).alias("rule"), F.lit(table).alias("table_name"),
                     F.col(id_col).cast("string").alias("row_id"))


def integrity_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per (rule, offending row) of the ledger's uniqueness, range, enum and link rules."""
    led = Ledger.of(spark, root)
    rooms, leases, tenants = led.rooms, led.leases, led.tenants
    recs, inv, pay, bp = led.monthly_room_records, led.invoices, led.payments, led.billing_periods
    parts = []
    room_key = F.lower(F.trim("room_number"))
    dup_rooms = (rooms.groupBy("property_id", room_key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 1))
    parts.append(_violations(rooms.withColumn("_k", room_key).join(dup_rooms, ["property_id", "_k"]),
                             "room_number_duplicate", "rooms"))
    parts.append(_violations(rooms.where(F.coalesce(F.trim("room_number"), F.lit("")) == ""),
                             "room_number_blank", "rooms"))
    parts.append(_violations(leases.where(F.col("end_date") < F.col("start_date")), "lease_dates", "leases"))
    parts.append(_violations(leases.where((F.col("deposit_refunded") < 0)
                                          | (F.col("deposit_refunded") > F.col("deposit_amount"))),
                             "deposit_range", "leases"))
    active = leases.where(F.col("status") == "active")
    doubled = active.groupBy("room_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    parts.append(_violations(active.join(doubled, "room_id"), "double_active_lease", "leases"))
    room_props = rooms.select(F.col("id").alias("room_id"), F.col("property_id").alias("_rp"))
    orphan = leases.join(room_props, "room_id", "left").where(
        F.col("_rp").isNull() | (F.col("_rp") != F.col("property_id")))
    parts.append(_violations(orphan, "lease_room_orphan", "leases"))
    ident = F.trim("identity_number")
    t_keyed = tenants.where(F.coalesce(ident, F.lit("")) != "").withColumn("_k", ident)
    dup_ident = (t_keyed.groupBy("property_id", "identity_type", "_k").agg(F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") > 1))
    parts.append(_violations(t_keyed.join(dup_ident, ["property_id", "identity_type", "_k"]),
                             "identity_duplicate", "tenants"))
    parts.append(_violations(recs.where((F.col("electric_end") < F.col("electric_start"))
                                        | (F.col("water_end") < F.col("water_start"))), "reading_back",
                             "monthly_room_records"))
    lease_rooms = leases.select(F.col("id").alias("lease_id"), F.col("room_id").alias("_lr"))
    mism = recs.where(F.col("lease_id").isNotNull()).join(lease_rooms, "lease_id", "left").where(
        F.col("_lr").isNull() | (F.col("_lr") != F.col("room_id")))
    parts.append(_violations(mism, "record_lease_mismatch", "monthly_room_records"))
    parts.append(_violations(inv.join(recs.select(F.col("id").alias("record_id")), "record_id", "left_anti"),
                             "invoice_record_orphan", "invoices"))
    parts.append(_violations(pay.join(inv.select(F.col("id").alias("invoice_id")), "invoice_id", "left_anti"),
                             "payment_invoice_orphan", "payments"))
    dup_pay = pay.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    parts.append(_violations(dup_pay, "payment_duplicate", "payments"))
    parts.append(_violations(bp.where(~F.coalesce(R.is_period_text("period"), F.lit(False))),
                             "period_format", "billing_periods"))
    frames = {"rooms": rooms, "leases": leases, "billing_periods": bp, "invoices": inv, "payments": pay}
    for (table, column), allowed in ENUMS.items():
        if table in frames:
            bad = frames[table].where(F.col(column).isNull() | ~F.col(column).isin(*allowed))
            parts.append(_violations(bad, "bad_enum", table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def delete_guard(spark: SparkSession, root: str) -> DataFrame:
    """Which rooms and buildings may be deleted; blocked ones carry the first reason."""
    led = Ledger.of(spark, root)

    def refs(df: DataFrame, col: str, flag: str) -> DataFrame:
        return df.select(F.col(col).alias("_id")).where(F.col("_id").isNotNull()).distinct().withColumn(flag, F.lit(True))

    rooms = led.rooms.select(F.col("id").alias("_id"))
    r = (rooms.join(refs(led.leases, "room_id", "has_lease"), "_id", "left")
         .join(refs(led.monthly_room_records, "room_id", "has_record"), "_id", "left"))
    room_reason = (F.when(F.col("has_lease"), F.lit("has_lease"))
                   .when(F.col("has_record"), F.lit("has_record")))
    room_rows = r.select(F.lit("room").alias("entity_type"), F.col("_id").alias("entity_id"),
                         room_reason.alias("reason"))
    checks = [("has_rooms", led.rooms), ("has_leases", led.leases), ("has_periods", led.billing_periods),
              ("has_records", led.monthly_room_records), ("has_invoices", led.invoices),
              ("has_tenants", led.tenants)]
    p = led.properties.select(F.col("id").alias("_id"))
    for flag, df in checks:
        p = p.join(refs(df, "property_id", flag), "_id", "left")
    prop_reason = None
    for flag, _ in checks:
        prop_reason = (F.when(F.col(flag), F.lit(flag)) if prop_reason is None
                       else prop_reason.when(F.col(flag), F.lit(flag)))
    prop_rows = p.select(F.lit("property").alias("entity_type"), F.col("_id").alias("entity_id"),
                         prop_reason.alias("reason"))
    return (room_rows.unionByName(prop_rows)
            .select("entity_type", "entity_id", F.col("reason").isNull().alias("deletable"), "reason"))


def request_validation(spark: SparkSession, root: str, late_hours: int = 24) -> DataFrame:
    """Raw posting requests split into accepted rows and a quarantine with the first failing check."""
    frame = request_validation_frame(Ledger.of(spark, root), late_hours)
    return frame.select("batch_id", "reason", "quarantined")


def request_validation_frame(led: Ledger, late_hours: int = 24) -> DataFrame:
    """Distinct posting requests with the first failing check and the quarantine flag."""
    req = led.unique_requests()
    inv = led.invoices.select(F.col("id").alias("_aid"), F.col("status").alias("_astatus"))
    r = req.join(inv, req.invoice_id == inv._aid, "left")
    reason = (F.when(~F.coalesce(R.is_uuid("id"), F.lit(False)), F.lit("bad_id"))
              .when((F.col("cash_amount") < 0) | (F.col("transfer_amount") < 0), F.lit("negative_amount"))
              .when(F.col("cash_amount") + F.col("transfer_amount") == 0, F.lit("no_money"))
              .when(F.coalesce(F.trim("idempotency_key"), F.lit("")) == "", F.lit("missing_key"))
              .when(F.col("_aid").isNull(), F.lit("anchor_missing"))
              .when(F.col("_astatus") == "cancelled", F.lit("anchor_cancelled"))
              .when(F.col("created_at") > F.col("paid_at") + F.expr(f"INTERVAL {int(late_hours)} HOURS"),
                    F.lit("late")))
    out = r.withColumn("reason", reason).withColumnRenamed("id", "batch_id")
    return out.withColumn("quarantined", F.coalesce(F.col("reason") != "late", F.lit(False)))


def write_validated_requests(frame: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted requests and the quarantine (with its reason) apart."""
    frame.where(~F.col("quarantined")).drop("_aid", "_astatus", "quarantined").write.mode("errorifexists").parquet(accepted_path)
    frame.where(F.col("quarantined")).drop("_aid", "_astatus").write.mode("errorifexists").parquet(quarantine_path)


def record_tenant_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Tenant lineage for records without a tenant, from their lease's representative."""
    led = Ledger.of(spark, root)
    leases = led.leases.where(F.col("representative_tenant_id").isNotNull()).select(
        F.col("id").alias("lease_id"), F.col("representative_tenant_id").alias("tenant_id"))
    return (led.monthly_room_records.where(F.col("tenant_id").isNull() & F.col("lease_id").isNotNull())
            .select(F.col("id").alias("record_id"), "lease_id").join(leases, "lease_id")
            .select("record_id", "lease_id", "tenant_id"))


def apply_record_tenant_backfill(records: DataFrame, fills: DataFrame) -> DataFrame:
    """The records table with missing tenant ids filled (write as a new version)."""
    f = fills.select(F.col("record_id").alias("id"), F.col("tenant_id").alias("_fill"))
    return records.join(f, "id", "left").withColumn("tenant_id", F.coalesce("tenant_id", "_fill")).drop("_fill")


def identity_normalisation(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed identity numbers, the document type they imply, mismatches and shared numbers."""
    t = Ledger.of(spark, root).tenants
    number = F.when(F.trim("identity_number") != "", F.trim("identity_number"))
    t = t.withColumn("number", number)
    derived = F.when(F.col("number").isNull(), F.lit(None).cast("string")) \
        .when(R.digits_only("number"), F.lit("CCCD")).otherwise(F.lit("passport"))
    shared = (t.where(F.col("number").isNotNull() & F.col("property_id").isNotNull())
              .groupBy("property_id", "number").agg(F.count(F.lit(1)).alias("_n"))
              .where(F.col("_n") > 1).withColumn("_shared", F.lit(True)).drop("_n"))
    return (t.join(shared, ["property_id", "number"], "left").withColumn("derived_type", derived)
            .select(F.col("id").alias("tenant_id"), "number", "derived_type",
                    (F.col("number").isNotNull() & ~F.col("identity_type").eqNullSafe(F.col("derived_type")))
                    .alias("type_mismatch"),
                    F.coalesce("_shared", F.lit(False)).alias("shared")))


# ---------------------------------------------------------------- schema backfills and change log

def _changes(df: DataFrame, table: str, column: str, old, new) -> DataFrame:
    return (df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                      F.lit(column).alias("column_name"), R.col(old).cast("string").alias("old_value"),
                      R.col(new).cast("string").alias("new_value"))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def schema_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Values that the schema additions fill in, one row per (table, row, column) change.

    Building ids come from parents (record from its billing period, invoice from
    its record); a blank deposit status is derived from the lease's history; entered
    flags are set on calendar-month records whose reading rose; lineage: record tenant from its lease,
    payment batch id left as is.
    """
    led = Ledger.of(spark, root)
    recs, inv, leases = led.monthly_room_records, led.invoices, led.leases
    bp = led.billing_periods.select(F.col("id").alias("billing_period_id"), F.col("property_id").alias("_bp_prop"))
    rec_prop = recs.join(bp, "billing_period_id", "left").where(F.col("property_id").isNull())
    rp = recs.select(F.col("id").alias("record_id"), F.col("property_id").alias("_rec_prop"))
    inv_prop = inv.join(rp, "record_id", "left").where(F.col("property_id").isNull())
    deposit = (F.when(F.coalesce("deposit_refunded", F.lit(0)) > 0, F.lit("refunded"))
               .when(F.col("status") == "terminated", F.lit("forfeited"))
               .when(F.col("status") == "expired", F.lit("refundable")).otherwise(F.lit("held")))
    blank_dep = leases.where(F.coalesce(F.trim("deposit_status"), F.lit("")) == "")
    lease_rep = leases.select(F.col("id").alias("lease_id"), F.col("representative_tenant_id").alias("_rep"))
    rec_tenant = recs.where(F.col("tenant_id").isNull()).join(lease_rep, "lease_id")
    calendar = recs.where(F.col("cycle_number").isNull())
    parts = [
        _changes(rec_prop, "monthly_room_records", "property_id", "property_id", "_bp_prop"),
        _changes(inv_prop, "invoices", "property_id", "property_id", "_rec_prop"),
        _changes(blank_dep, "leases", "deposit_status", "deposit_status", deposit),
        _changes(calendar.where(~F.col("electric_end_entered") & (F.col("electric_end") > F.col("electric_start"))),
                 "monthly_room_records", "electric_end_entered", "electric_end_entered", F.lit(True)),
        _changes(calendar.where(~F.col("water_end_entered") & (F.col("water_end") > F.col("water_start"))),
                 "monthly_room_records", "water_end_entered", "water_end_entered", F.lit(True)),
        _changes(rec_tenant, "monthly_room_records", "tenant_id", "tenant_id", "_rep"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_entries(changes: DataFrame, action: str) -> DataFrame:
    """Change-log rows (action, entity type, entity id, JSON details) for a set of changes."""
    return changes.select(F.lit(action).alias("action"), F.col("table_name").alias("entity_type"),
                          F.col("row_id").alias("entity_id"),
                          F.to_json(F.struct("column_name", "old_value", "new_value")).alias("details"))


def table_changes(before: DataFrame, after: DataFrame, key: str = "id") -> DataFrame:
    """What differs between two versions of a table: ``key``, ``kind`` and ``columns``.

    ``kind`` is insert, update or delete, and ``columns`` lists each column whose value differs,
    with its old and new value as text. Rows that are equal in both are left out.
    """
    names = [c for c in after.columns if c != key]
    old = before.select(key, F.struct(*names).alias("old"))
    both = old.join(after.select(key, F.struct(*names).alias("new")), key, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"old.{c}").cast("string").alias("old"),
                                F.col(f"new.{c}").cast("string").alias("new")) for c in names])
    kind = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    found = both.select(key, kind.alias("kind"), F.filter(values, lambda v: ~v["old"].eqNullSafe(v["new"])).alias("columns"))
    return found.where((F.col("kind") != "update") | (F.size("columns") > 0))


def change_log(before: Ledger, after: Ledger, action: str) -> DataFrame:
    """Change-log entries for everything that differs between two versions of a ledger.

    Only files that the versions don't share are read, so the cost follows the changes.
    """
    entries = []
    for name in after.versions:
        if after.parts(name) != before.parts(name):
            changes = table_changes(before.unshared(name, after), after.unshared(name, before))
            entries.append(changes.select(F.lit(action).alias("action"), F.lit(name).alias("entity_type"), F.col("id").alias("entity_id"),
                                          F.to_json(F.struct("kind", "columns")).alias("details")))
    if not entries:
        return after.spark.createDataFrame([], "action string, entity_type string, entity_id string, details string")
    return reduce(DataFrame.unionByName, entries)


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The change log the paid-amount sync would append: one entry per invoice it changes.

    Paid amount follows the sum of posted payments; status and lock time follow it.
    """
    led = Ledger.of(spark, root)
    pay = payment_totals(led.payments).select(F.col("invoice_id").alias("id"), "pay_sum")
    inv = led.invoices.join(pay, "id", "inner")
    new_paid = R.money("pay_sum")
    new_status = F.when(F.col("status") == "cancelled", F.col("status")) \
        .otherwise(R.posting_status(new_paid, "total_amount"))
    changed = inv.where((F.col("paid_amount") != new_paid) | (F.col("status") != new_status))
    return changed.select(
        F.lit("invoice.paid_sync").alias("action"), F.lit("invoices").alias("entity_type"),
        F.col("id").alias("entity_id"),
        F.to_json(F.struct(F.col("paid_amount").alias("old_paid"), new_paid.alias("new_paid"),
                           F.col("status").alias("old_status"), new_status.alias("new_status"))).alias("details"))


# ---------------------------------------------------------------- the same results stated in SQL

_AUDIT_BASE = """
cur AS (SELECT DISTINCT ON (r.id) r.id AS room_id, l.id AS lease_id, l.monthly_rent, l.service_water_fee
        FROM leases l JOIN rooms r ON r.id = l.room_id
        WHERE l.status NOT IN ('draft', 'terminated') AND l.start_date <= DATE '2026-10-20'
          AND DATE '2026-10-20' <= l.end_date
        ORDER BY r.id, l.start_date DESC, l.created_at DESC, l.id DESC),
pay AS (SELECT invoice_id, sum(amount) AS s FROM (SELECT DISTINCT ON (id) * FROM payments) GROUP BY invoice_id),
inv AS (SELECT DISTINCT ON (i.record_id) i.record_id, i.id AS invoice_id, i.status, i.paid_amount, i.locked_at,
               coalesce(p.s, 0) AS payment_total
        FROM invoices i LEFT JOIN pay p ON p.invoice_id = i.id WHERE i.status <> 'cancelled'
        ORDER BY i.record_id, i.issued_at DESC, i.id DESC)
"""

MONTHLY_RECORD_AUDIT_SQL = """
WITH """ + _AUDIT_BASE + """,
rec AS (SELECT DISTINCT ON (billing_period_id, room_id) * FROM monthly_room_records
        ORDER BY billing_period_id, room_id, updated_at DESC, id DESC)
SELECT b.id AS billing_period_id, r.id AS room_id, m.id AS record_id, c.lease_id AS active_lease_id, i.invoice_id,
       coalesce(i.payment_total, 0) AS payment_total,
       greatest(coalesce(i.payment_total, 0), coalesce(i.paid_amount, 0)) AS paid,
       CASE WHEN m.id IS NULL THEN 'NO_MONTHLY_RECORD' WHEN c.lease_id IS NULL THEN 'NO_ACTIVE_LEASE'
            WHEN m.lease_id IS DISTINCT FROM c.lease_id THEN 'LEASE_ID_MISMATCH'
            WHEN m.rent IS DISTINCT FROM c.monthly_rent OR m.service_fee IS DISTINCT FROM c.service_water_fee
              THEN 'SNAPSHOT_MISMATCH'
            ELSE 'OK' END AS result
FROM billing_periods b JOIN rooms r ON r.property_id = b.property_id
LEFT JOIN rec m ON m.billing_period_id = b.id AND m.room_id = r.id
LEFT JOIN cur c ON c.room_id = r.id LEFT JOIN inv i ON i.record_id = m.id
WHERE b.period = '2026-09'
"""

RELINK_PLAN_SQL = """
WITH """ + _AUDIT_BASE + """
SELECT m.id AS record_id, m.room_id, c.lease_id AS active_lease_id, i.invoice_id,
       coalesce(i.payment_total, 0) AS payment_total,
       CASE WHEN c.lease_id IS NULL THEN 'NO_ACTIVE_LEASE'
            WHEN greatest(coalesce(i.payment_total, 0), coalesce(i.paid_amount, 0)) > 0
                 OR i.status IN ('partial', 'paid') THEN 'HAS_PAYMENT_DO_NOT_TOUCH'
            WHEN i.locked_at IS NOT NULL THEN 'ROOM_LOCKED_DO_NOT_TOUCH'
            WHEN i.invoice_id IS NOT NULL AND i.paid_amount = 0 AND coalesce(i.payment_total, 0) = 0
              THEN 'SAFE_TO_RELINK_AND_SYNC_INVOICE'
            WHEN i.invoice_id IS NOT NULL THEN 'HAS_INVOICE_NO_PAYMENT_REVIEW'
            WHEN m.lease_id IS NOT DISTINCT FROM c.lease_id AND m.rent IS NOT DISTINCT FROM c.monthly_rent
                 AND m.service_fee IS NOT DISTINCT FROM c.service_water_fee THEN 'ALREADY_MATCHED'
            ELSE 'SAFE_TO_RELINK' END AS result
FROM monthly_room_records m JOIN billing_periods b ON b.id = m.billing_period_id
JOIN rooms r ON r.id = m.room_id AND r.property_id = b.property_id
LEFT JOIN cur c ON c.room_id = m.room_id LEFT JOIN inv i ON i.record_id = m.id
WHERE b.period = '2026-09'
"""

DEBT_ROLLFORWARD_PLAN_SQL = """
WITH """ + _AUDIT_BASE + """,
src AS (SELECT m.property_id, m.room_id,
               sum(greatest(0, i.total_amount - greatest(i.paid_amount, coalesce(p.s, 0)))) AS source_debt
        FROM monthly_room_records m JOIN billing_periods b ON b.id = m.billing_period_id
        JOIN invoices i ON i.record_id = m.id AND i.status <> 'cancelled' LEFT JOIN pay p ON p.invoice_id = i.id
        WHERE b.period = '2026-08' GROUP BY m.property_id, m.room_id)
SELECT m.id AS record_id, m.room_id, m.previous_debt AS current_previous_debt,
       CAST(coalesce(s.source_debt, 0) AS DECIMAL(14,2)) AS source_debt, i.invoice_id,
       CASE WHEN greatest(coalesce(i.paid_amount, 0), coalesce(i.payment_total, 0)) > 0
                 OR i.status IN ('partial', 'paid') THEN 'HAS_PAYMENT_DO_NOT_TOUCH'
            WHEN i.locked_at IS NOT NULL THEN 'ROOM_LOCKED_DO_NOT_TOUCH'
            WHEN m.previous_debt IS NOT DISTINCT FROM coalesce(s.source_debt, 0) THEN 'ALREADY_MATCHED'
            WHEN i.invoice_id IS NOT NULL THEN 'SAFE_TO_UPDATE_AND_SYNC_INVOICE'
            ELSE 'SAFE_TO_UPDATE' END AS result
FROM monthly_room_records m JOIN billing_periods b ON b.id = m.billing_period_id
LEFT JOIN src s ON s.property_id = m.property_id AND s.room_id = m.room_id
LEFT JOIN inv i ON i.record_id = m.id
WHERE b.period = '2026-09'
"""

FEE_SEED_CANDIDATES_SQL = """
WITH c AS (SELECT DISTINCT ON (r.id) r.id AS room_id, l.id AS lease_id, l.service_water_fee
           FROM leases l JOIN rooms r ON r.id = l.room_id
           WHERE l.status NOT IN ('draft', 'terminated') AND l.start_date <= DATE '2026-10-20'
             AND DATE '2026-10-20' <= l.end_date
           ORDER BY r.id, l.start_date DESC, l.created_at DESC, l.id DESC),
rec AS (SELECT DISTINCT ON (m.room_id) m.room_id, m.id, m.service_fee
        FROM monthly_room_records m JOIN billing_periods b ON b.id = m.billing_period_id
        WHERE b.period = '2026-09' ORDER BY m.room_id, m.id DESC)
SELECT c.lease_id, c.room_id, rec.id AS record_id, rec.service_fee AS proposed_fee
FROM c JOIN rec ON rec.room_id = c.room_id
WHERE c.service_water_fee = 0 AND rec.service_fee > 0
"""

DELETE_GUARD_SQL = """
SELECT 'room' AS entity_type, r.id AS entity_id, reason IS NULL AS deletable, reason FROM (
  SELECT r.id, CASE WHEN EXISTS (SELECT 1 FROM leases l WHERE l.room_id = r.id) THEN 'has_lease'
                    WHEN EXISTS (SELECT 1 FROM monthly_room_records m WHERE m.room_id = r.id) THEN 'has_record'
               END AS reason FROM rooms r) r
UNION ALL
SELECT 'property', p.id, reason IS NULL, reason FROM (
  SELECT p.id, CASE WHEN EXISTS (SELECT 1 FROM rooms x WHERE x.property_id = p.id) THEN 'has_rooms'
                    WHEN EXISTS (SELECT 1 FROM leases x WHERE x.property_id = p.id) THEN 'has_leases'
                    WHEN EXISTS (SELECT 1 FROM billing_periods x WHERE x.property_id = p.id) THEN 'has_periods'
                    WHEN EXISTS (SELECT 1 FROM monthly_room_records x WHERE x.property_id = p.id) THEN 'has_records'
                    WHEN EXISTS (SELECT 1 FROM invoices x WHERE x.property_id = p.id) THEN 'has_invoices'
                    WHEN EXISTS (SELECT 1 FROM tenants x WHERE x.property_id = p.id) THEN 'has_tenants'
               END AS reason FROM properties p) p
"""

IDENTITY_NORMALISATION_SQL = """
WITH t AS (SELECT *, CASE WHEN trim(identity_number) <> '' THEN trim(identity_number) END AS number FROM tenants)
SELECT t.id AS tenant_id, t.number,
       CASE WHEN t.number IS NULL THEN NULL WHEN regexp_full_match(t.number, '[0-9]+') THEN 'CCCD'
            ELSE 'passport' END AS derived_type,
       t.number IS NOT NULL AND t.identity_type IS DISTINCT FROM
         (CASE WHEN regexp_full_match(t.number, '[0-9]+') THEN 'CCCD' ELSE 'passport' END) AS type_mismatch,
       t.number IS NOT NULL AND EXISTS (SELECT 1 FROM t o WHERE o.property_id = t.property_id
                                        AND o.number = t.number AND o.id <> t.id) AS shared
FROM t
"""

RECORD_TENANT_BACKFILL_SQL = """
SELECT m.id AS record_id, m.lease_id, l.representative_tenant_id AS tenant_id
FROM monthly_room_records m JOIN leases l ON l.id = m.lease_id
WHERE m.tenant_id IS NULL AND l.representative_tenant_id IS NOT NULL
"""

REQUEST_VALIDATION_SQL = """
WITH r AS (SELECT DISTINCT ON (id) * FROM payment_batches),
v AS (SELECT r.id AS batch_id,
             CASE WHEN NOT regexp_full_match(r.id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                    THEN 'bad_id'
                  WHEN r.cash_amount < 0 OR r.transfer_amount < 0 THEN 'negative_amount'
                  WHEN r.cash_amount + r.transfer_amount = 0 THEN 'no_money'
                  WHEN coalesce(trim(r.idempotency_key), '') = '' THEN 'missing_key'
                  WHEN i.id IS NULL THEN 'anchor_missing'
                  WHEN i.status = 'cancelled' THEN 'anchor_cancelled'
                  WHEN r.created_at > r.paid_at + INTERVAL 24 HOUR THEN 'late' END AS reason
      FROM r LEFT JOIN invoices i ON i.id = r.invoice_id)
SELECT batch_id, reason, coalesce(reason <> 'late', false) AS quarantined FROM v
"""

INTEGRITY_REPORT_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'room_number_duplicate' AS rule, 'rooms' AS table_name, r.id AS row_id FROM rooms r
  WHERE (SELECT count(*) FROM rooms o WHERE o.property_id = r.property_id
         AND lower(trim(o.room_number)) = lower(trim(r.room_number))) > 1
  UNION ALL SELECT 'room_number_blank', 'rooms', id FROM rooms WHERE coalesce(trim(room_number), '') = ''
  UNION ALL SELECT 'lease_dates', 'leases', id FROM leases WHERE end_date < start_date
  UNION ALL SELECT 'deposit_range', 'leases', id FROM leases WHERE deposit_refunded < 0 OR deposit_refunded > deposit_amount
  UNION ALL SELECT 'double_active_lease', 'leases', l.id FROM leases l WHERE l.status = 'active'
    AND (SELECT count(*) FROM leases o WHERE o.room_id = l.room_id AND o.status = 'active') > 1
  UNION ALL SELECT 'lease_room_orphan', 'leases', l.id FROM leases l LEFT JOIN rooms r ON r.id = l.room_id
    WHERE r.id IS NULL OR r.property_id <> l.property_id
  UNION ALL SELECT 'identity_duplicate', 'tenants', t.id FROM tenants t WHERE coalesce(trim(t.identity_number), '') <> ''
    AND (SELECT count(*) FROM tenants o WHERE o.property_id = t.property_id AND o.identity_type = t.identity_type
         AND trim(o.identity_number) = trim(t.identity_number)) > 1
  UNION ALL SELECT 'reading_back', 'monthly_room_records', id FROM monthly_room_records
    WHERE electric_end < electric_start OR water_end < water_start
  UNION ALL SELECT 'record_lease_mismatch', 'monthly_room_records', m.id FROM monthly_room_records m
    LEFT JOIN leases l ON l.id = m.lease_id WHERE m.lease_id IS NOT NULL AND (l.id IS NULL OR l.room_id <> m.room_id)
  UNION ALL SELECT 'invoice_record_orphan', 'invoices', i.id FROM invoices i
    WHERE NOT EXISTS (SELECT 1 FROM monthly_room_records m WHERE m.id = i.record_id)
  UNION ALL SELECT 'payment_invoice_orphan', 'payments', p.id FROM payments p
    WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.id = p.invoice_id)
  UNION ALL SELECT 'payment_duplicate', 'payments', id FROM payments GROUP BY id HAVING count(*) > 1
  UNION ALL SELECT 'period_format', 'billing_periods', id FROM billing_periods
    WHERE NOT coalesce(regexp_full_match(period, '\\d{4}-(0[1-9]|1[0-2])'), false)
  UNION ALL SELECT 'bad_enum', 'rooms', id FROM rooms
    WHERE status IS NULL OR status NOT IN ('vacant', 'occupied', 'maintenance', 'reserved')
  UNION ALL SELECT 'bad_enum', 'leases', id FROM leases
    WHERE status IS NULL OR status NOT IN ('draft', 'active', 'expired', 'terminated')
       OR deposit_status IS NULL OR deposit_status NOT IN ('held', 'refundable', 'refunded', 'forfeited')
  UNION ALL SELECT 'bad_enum', 'billing_periods', id FROM billing_periods
    WHERE status IS NULL OR status NOT IN ('open', 'locked')
  UNION ALL SELECT 'bad_enum', 'invoices', id FROM invoices
    WHERE status IS NULL OR status NOT IN ('draft', 'unpaid', 'partial', 'paid', 'overdue', 'cancelled')
       OR invoice_type IS NULL OR invoice_type NOT IN ('combined', 'rent_advance', 'utility', 'final_settlement',
                                                       'adjustment')
  UNION ALL SELECT 'bad_enum', 'payments', id FROM payments WHERE method IS NULL OR method NOT IN ('cash', 'transfer', 'other'))
"""
