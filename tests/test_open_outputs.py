"""Laws for jobs whose output is not fixed row by row."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from leasebook.operators import audits, commission_requests, ingest, invoicing
from leasebook.plans import workbench
from leasebook.sources.ledger import Ledger


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_issue_verdicts_and_issued_lines(spark, root):
    issued = invoicing.invoice_issue(spark, root).collect()
    assert issued
    for r in issued:
        if r.reason is None:
            assert r.action in ("reuse", "create") and r.invoice_number and r.total_amount > 0
            assert {line.item_type for line in r.lines} <= set(invoicing.ITEM_TYPES)
        else:
            assert r.action == "rejected" and r.lines is None and r.total_amount is None


def test_schema_backfill_changes_something(spark, root):
    rows = audits.schema_backfill(spark, root).collect()
    assert all(r.old_value != r.new_value for r in rows)
    assert len({(r.table_name, r.row_id, r.column_name) for r in rows}) == len(rows)


def test_change_log_entries_parse(spark, root):
    for r in audits.audit_log(spark, root).limit(200).collect():
        details = json.loads(r.details)
        assert (details["old_paid"], details["old_status"]) != (details["new_paid"], details["new_status"])


def test_reading_submissions(spark, root):
    for r in ingest.meter_record_upsert(spark, root).collect():
        assert (r.reason is None) == (r.action == "upsert")
        if r.action == "upsert":
            assert r.electric_end >= r.electric_start


def test_commission_requests(spark, root):
    requests = Ledger.of(spark, root).ledger_requests.where("request_type = 'commission'").select("id").distinct().count()
    rows = commission_requests.commission_payment_check(spark, root).collect()
    assert len(rows) == requests
    assert all(0 <= r.paid_amount <= r.amount for r in rows if r.reason is None)


def test_documents_of_every_owner(spark, root):
    led = Ledger.of(spark, root)
    rows = ingest.document_counts(spark, root).collect()
    assert len(rows) == led.tenants.count() + led.leases.count()
    files = {}
    for a in led.document_attachments.where("trim(file_path) <> ''").orderBy("sort_order", "created_at").collect():
        files.setdefault((a.entity_type, a.entity_id), set()).add(a.file_path)
    assert all(set(r.files) == files.get((r.entity_type, r.owner_id), set()) and len(r.files) == r.documents for r in rows)


def test_workbench_one_row_per_room(spark, root):
    wb = workbench.monthly_workbench(spark, root)
    assert wb.count() == wb.select("room_id").distinct().count()
    rooms = spark.read.parquet(os.path.join(root, "rooms.parquet")).count()
    assert wb.count() == rooms
    assert wb.where(F.col("record_id").isNotNull() & F.col("rent").isNull()).count() == 0
