"""Edge rows on tiny hand-made ledgers (all rows below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row

from leasebook.operators import commissions, ingest, reports
from tests.ledger_builder import d, m, ts, uid, write_ledger


def lease(n, start, end, status="active", ended=None, rent=1200, agent=None, room=1):
    return {"id": uid(6, n), "property_id": uid(1, 1), "room_id": uid(4, room), "start_date": d(start),
            "end_date": d(end), "ended_at": d(ended) if ended else None, "status": status,
            "monthly_rent": m(rent), "service_water_fee": m(0), "deposit_amount": m(0),
            "deposit_status": "held", "payment_due_day": 5, "created_at": ts("2025-01-01T00:00:00"),
            "sales_agent_id": agent}


def test_commission_months_by_rental_days(spark, ledger_dir):
    agents = [{"id": uid(2, 1), "full_name": "Agent One", "status": "active",
               "default_commission_rate": Decimal("8.33"), "created_at": ts("2025-01-01T00:00:00")}]
    days = {1: 29, 2: 30, 3: 59, 4: 60}
    rows = [lease(n, "2025-01-01", (dt.date(2025, 1, 1) + dt.timedelta(days=k)).isoformat(), agent=uid(2, 1),
                  rent=1000, room=n) for n, k in days.items()]
    root = write_ledger(spark, ledger_dir, {"leases": rows, "sales_agents": agents})
    got = {r.lease_id: r for r in commissions.commission_calc(spark, root).collect()}
    assert [got[uid(6, n)].months for n in days] == [0, 1, 1, 2]
    assert got[uid(6, 2)].amount == Decimal("83.33")
    assert got[uid(6, 4)].amount == Decimal("166.67")
    assert got[uid(6, 4)].base == Decimal("2000.00")


def test_cash_report_month_boundary(spark, ledger_dir):
    period = {"id": uid(3, 1), "property_id": uid(1, 1), "period": "2026-09", "status": "open",
              "created_at": ts("2026-01-01T00:00:00")}
    record = {"id": uid(9, 1), "property_id": uid(1, 1), "billing_period_id": uid(3, 1), "room_id": uid(4, 1)}
    invoices = [{"id": uid(10, n), "record_id": uid(9, 1), "property_id": uid(1, 1), "invoice_type": "combined",
                 "total_amount": m(500), "paid_amount": m(0), "status": "unpaid",
                 "issued_at": ts("2026-09-01T00:00:00"), "created_at": ts("2026-09-01T00:00:00")} for n in (1, 2)]
    payments = [
        {"id": uid(11, 1), "invoice_id": uid(10, 1), "amount": m(100), "method": "cash",
         "paid_at": ts("2026-09-30T16:59:59"), "created_at": ts("2026-10-01T00:00:00")},
        {"id": uid(11, 2), "invoice_id": uid(10, 2), "amount": m(100), "method": "cash",
         "paid_at": ts("2026-09-30T17:00:00"), "created_at": ts("2026-10-01T00:00:00")},
        {"id": uid(11, 3), "invoice_id": uid(10, 1), "amount": m(50), "method": "transfer",
         "paid_at": ts("2026-08-31T17:00:00"), "created_at": ts("2026-09-01T00:00:00")},
    ]
    root = write_ledger(spark, ledger_dir, {"billing_periods": [period], "monthly_room_records": [record],
                                            "invoices": invoices, "payments": payments + [dict(payments[0])]})
    rows = {r.invoice_id: r for r in reports.cash_report(spark, root, "2026-09").collect()}
    assert set(rows) == {uid(10, 1)}
    assert rows[uid(10, 1)].paid_in_month == Decimal("150.00")
    assert rows[uid(10, 1)].methods == ["cash", "transfer"]
    oct_rows = {r.invoice_id for r in reports.cash_report(spark, root, "2026-10").collect()}
    assert oct_rows == {uid(10, 2)}


def test_document_counts_include_legacy_path(spark):
    attachments = spark.createDataFrame([
        Row(entity_type="tenant", entity_id="t1", file_path="a.pdf", sort_order=2, created_at=dt.datetime(2026, 1, 2)),
        Row(entity_type="tenant", entity_id="t1", file_path="b.pdf", sort_order=1, created_at=dt.datetime(2026, 1, 3)),
        Row(entity_type="tenant", entity_id="t1", file_path="legacy.jpg", sort_order=5, created_at=dt.datetime(2026, 1, 1)),
        Row(entity_type="lease", entity_id="t1", file_path="c.pdf", sort_order=0, created_at=dt.datetime(2026, 1, 1)),
    ])
    owners = spark.createDataFrame([Row(id="t1", legacy_path="legacy.jpg"), Row(id="t2", legacy_path=" "),
                                    Row(id="t3", legacy_path="only.png")])
    got = {r.owner_id: r for r in ingest.document_counts_frame(attachments, owners, "tenant").collect()}
    assert got["t1"].documents == 3
    assert got["t1"].files == ["legacy.jpg", "b.pdf", "a.pdf"]
    assert got["t2"].documents == 0 and got["t2"].files == []
    assert got["t3"].files == ["only.png"]
