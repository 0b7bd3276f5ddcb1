"""Apply steps written as new table versions, then the plan re-run: nothing left to do."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leasebook.operators import audits, ingest, invoicing, leases
from leasebook.schemas import SCHEMAS
from leasebook.sources.ledger import Ledger


@pytest.fixture()
def ledger(spark, data_dir):
    return Ledger(spark, os.path.join(data_dir, "sf0.01"))


def version(led: Ledger, name: str, df) -> Ledger:
    return led.with_version(name, df, os.path.join(tempfile.mkdtemp(prefix=f"{name}-v-"), name))


def full_table(led: Ledger, name: str, changed) -> object:
    cols = [f.name for f in SCHEMAS[name].fields]
    return ingest.upsert_by_key(getattr(led, name), changed.select(*cols), ["id"])


def test_relink_then_plan_finds_matched(spark, ledger):
    plan = audits.relink_plan(spark, ledger)
    safe = {r.record_id for r in plan.where(F.col("result") == "SAFE_TO_RELINK").collect()}
    applied = audits.apply_relink(ledger)
    led2 = version(ledger, "monthly_room_records", full_table(ledger, "monthly_room_records", applied["records"]))
    after = {r.record_id: r.result for r in audits.relink_plan(spark, led2).collect()}
    assert safe and all(after[i] == "ALREADY_MATCHED" for i in safe)


def test_debt_rollforward_then_plan_finds_matched(spark, ledger):
    plan = audits.debt_rollforward_plan(spark, ledger)
    safe = {r.record_id for r in plan.where(F.col("result").startswith("SAFE_TO_UPDATE")).collect()}
    applied = audits.apply_debt_rollforward(ledger)
    led2 = version(ledger, "monthly_room_records",
                   full_table(ledger, "monthly_room_records", applied["records"]))
    after = {r.record_id: r.result for r in audits.debt_rollforward_plan(spark, led2).collect()}
    assert safe and all(after[i] == "ALREADY_MATCHED" for i in safe)


def test_room_status_sync_then_nothing_to_sync(spark, ledger):
    changes = leases.room_status_sync(spark, ledger)
    assert changes.count() > 0
    led2 = version(ledger, "rooms", leases.apply_room_status_sync(ledger.rooms, changes))
    assert leases.room_status_sync(spark, led2).count() == 0


def test_tenant_backfill_then_nothing_to_fill(spark, ledger):
    fills = audits.record_tenant_backfill(spark, ledger)
    led2 = version(ledger, "monthly_room_records",
                   audits.apply_record_tenant_backfill(ledger.monthly_room_records, fills))
    assert audits.record_tenant_backfill(spark, led2).count() == 0


def test_invoice_generation_then_nothing_to_create(spark, ledger):
    applied = invoicing.apply_invoice_generation(ledger, "2026-09")
    counts = applied["counts"].first()
    led2 = version(ledger, "invoices", applied["invoices"])
    led2 = version(led2, "monthly_room_records", applied["monthly_room_records"])
    again = invoicing.monthly_invoice_generation(spark, led2, "2026-09")
    locked = invoicing.locked_period_records(led2, "2026-09")
    created_again = again.join(locked, "record_id", "left_anti").where(F.col("action") == "created").count()
    assert counts["count"] >= 0 and created_again == 0


def test_meter_sheet_import_is_idempotent(spark, ledger):
    imported = ingest.import_meter_sheet(ledger, ingest.sheet_from_records(ledger))
    applied = ingest.apply_meter_sheet(ledger, imported)
    led2 = version(ledger, "billing_periods", applied["billing_periods"])
    led2 = version(led2, "monthly_room_records", applied["monthly_room_records"])
    cols = ["property_id", "room_id", "lease_id", "rent", "electric_start", "electric_end", "electric_rate",
            "service_fee", "previous_debt"]
    target = (led2.monthly_room_records.join(
        led2.billing_periods.where(F.col("period") == "2026-12").select(F.col("id").alias("billing_period_id")),
        "billing_period_id").select(*cols))
    assert imported["records"].select(*cols).exceptAll(target).count() == 0
    again = ingest.import_meter_sheet(led2, ingest.sheet_from_records(led2))["records"].select(*cols)
    assert again.exceptAll(imported["records"].select(*cols)).count() == 0


def test_room_catalog_seed_then_nothing_to_seed(spark, ledger):
    seeded = ingest.room_catalog_seed(spark, ledger)
    assert seeded.count() > 0
    led2 = version(ledger, "rooms", ingest.apply_room_catalog_seed(ledger.rooms, seeded))
    assert ingest.room_catalog_seed(spark, led2).count() == 0


def test_roster_merge_then_no_inserts(spark, ledger):
    roster = ingest.roster_from_tenants(ledger)
    merged = ingest.merge_roster(ledger.tenants, roster)
    led2 = version(ledger, "tenants", ingest.apply_roster_merge(ledger.tenants, roster, merged))
    again = ingest.roster_merge(spark, led2)
    assert again.where(F.col("action").startswith("inserted")).count() == 0


def test_item_backfill_inserts_only_absent(spark, ledger):
    items = invoicing.item_backfill(spark, ledger)
    assert invoicing.insert_absent_items(items, items).count() == 0
    first = items.where(F.col("item_type") == "rent")
    assert invoicing.insert_absent_items(first, items).count() == items.count() - first.count()


def test_writers_create_new_folders(spark, ledger):
    out = tempfile.mkdtemp(prefix="writers-")
    from leasebook.operators import reports
    report = reports.accrual_report(spark, ledger)
    target = reports.write_report(report, os.path.join(out, "accrual"), "2026-09")
    assert spark.read.parquet(target).count() == report.count()
    with pytest.raises(Exception):
        reports.write_report(report, os.path.join(out, "accrual"), "2026-09")
    frame = audits.request_validation_frame(ledger)
    audits.write_validated_requests(frame, os.path.join(out, "accepted"), os.path.join(out, "quarantine"))
    assert (spark.read.parquet(os.path.join(out, "accepted")).count()
            + spark.read.parquet(os.path.join(out, "quarantine")).count()) == frame.count()
    replacement = leases.occupant_set_replace(spark, ledger)
    leases.write_replaced_bridge(ledger.lease_tenants, replacement, os.path.join(out, "bridge"))
    bridge = spark.read.parquet(os.path.join(out, "bridge"))
    assert bridge.select("lease_id", "tenant_id").distinct().count() == replacement.count()
