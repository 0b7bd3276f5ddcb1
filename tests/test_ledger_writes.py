"""Jobs that write a next version of the ledger, on small ledgers made up for the tests."""

from __future__ import annotations

from leasebook.operators import audits, commissions, invoicing, reports
from leasebook.sources.ledger import Ledger, update_by_key
from tests.ledger_builder import d, m, ts, uid, write_ledger

PROPERTY, PERIOD_ID, ROOM, RECORD, LEASE = (uid(k, 1) for k in range(1, 6))
BASE = {
    "properties": [{"id": PROPERTY, "property_code": "P1"}],
    "billing_periods": [{"id": PERIOD_ID, "property_id": PROPERTY, "period": "2026-09", "status": "open"}],
    "rooms": [{"id": ROOM, "property_id": PROPERTY, "room_number": "101", "status": "occupied"}],
    "monthly_room_records": [{
        "id": RECORD, "property_id": PROPERTY, "billing_period_id": PERIOD_ID, "room_id": ROOM, "lease_id": LEASE,
        "rent": m(100), "electric_start": m(0), "electric_end": m(10), "electric_rate": m(2), "electric_start_confirmed": True,
        "electric_end_entered": True, "water_start": m(0), "water_end": m(0), "water_rate": m(0), "water_end_entered": True,
        "service_fee": m(5), "other_fee": m(0), "discount": m(0), "previous_debt": m(0), "due_date": d("2026-09-10")}],
    "leases": [{"id": LEASE, "property_id": PROPERTY, "room_id": ROOM, "status": "active", "start_date": d("2026-01-01"),
                "end_date": d("2026-12-31"), "monthly_rent": m(100), "service_water_fee": m(0), "created_at": ts("2026-01-01T00:00:00")}],
}


def test_invoice_after_a_paid_one_is_new(spark, ledger_dir):
    led = Ledger(spark, write_ledger(spark, f"{ledger_dir}/ledger", BASE))
    request = invoicing.default_issue_requests(led, invoice_type="utility").withColumn(
        "items", invoicing.F.array(invoicing.F.lit("electricity")))
    first = invoicing.issue_invoices(led, request, f"{ledger_dir}/first", "2026-09-01")
    again = invoicing.issue_invoices(first, request, f"{ledger_dir}/again", "2026-09-02")
    issued = again.invoices.collect()
    assert [(i.total_amount, i.status) for i in issued] == [(m(20), "unpaid")]  # an unpaid invoice is used again
    paid = update_by_key(again.invoices, again.invoices.selectExpr("id", "total_amount as paid_amount", "'paid' as status"))
    next_one = invoicing.issue_invoices(again.with_version("invoices", paid, f"{ledger_dir}/paid"), request, f"{ledger_dir}/next", "2026-09-03")
    rows = next_one.invoices.collect()
    assert len(rows) == len({r.id for r in rows}) == len({r.invoice_number for r in rows}) == 2
    items = spark.read.parquet(f"{ledger_dir}/next/invoice_items").collect()
    assert [(i.item_type, i.amount) for i in items] == [("electricity", m(20))]


def test_fee_seeding_changes_leases_once(spark, ledger_dir):
    led = Ledger(spark, write_ledger(spark, f"{ledger_dir}/ledger", BASE))
    seeded, report = audits.fee_seed_run(led, f"{ledger_dir}/one")
    assert [tuple(r) for r in report.collect()] == [(PROPERTY, 1, m(5), 0)]
    assert [r.service_water_fee for r in seeded.leases.collect()] == [m(5)]
    assert [(r.entity_id, r.action) for r in spark.read.parquet(f"{ledger_dir}/one/change_log").collect()] == [(LEASE, "lease.fee_seed")]
    assert [tuple(r) for r in audits.fee_seed_run(seeded, f"{ledger_dir}/two")[1].collect()] == [(PROPERTY, 0, m(0), 0)]


def test_collection_by_days_after_due(spark, ledger_dir):
    invoice = {"id": uid(6, 1), "record_id": RECORD, "status": "unpaid", "total_amount": m(100)}
    payments = [("2026-09-01T00:00:00", 30), ("2026-09-10T17:00:00", 20), ("2026-10-01T00:00:00", 80)]  # 17:00 is the next day there
    rows = [{"id": uid(7, n), "invoice_id": invoice["id"], "amount": m(a), "paid_at": ts(t)} for n, (t, a) in enumerate(payments)]
    root = write_ledger(spark, f"{ledger_dir}/ledger", BASE | {"invoices": [invoice], "payments": rows + rows[:1]})
    found = reports.collection_vintage(spark, root, "2026-10-30").collect()
    assert [tuple(r) for r in found] == [(PROPERTY, "2026-09", 1, m(100), m(30), m(50), m(100), None, None)]


def test_agents_of_each_building(spark, ledger_dir):
    busy, other, idle = uid(8, 1), uid(8, 2), uid(8, 3)
    lease = BASE["leases"][0] | {"sales_agent_id": busy}
    booked = {"payable_type": "commission", "lease_id": LEASE}
    root = write_ledger(spark, f"{ledger_dir}/ledger", BASE | {
        "leases": [lease], "sales_agents": [{"id": a} for a in (busy, other, idle)],
        "payables": [booked | {"id": "1", "sales_agent_id": busy, "amount": m(50), "paid_amount": m(20), "status": "partial"},
                     booked | {"id": "2", "sales_agent_id": other, "amount": m(9), "paid_amount": m(0), "status": "cancelled"}]})
    found = sorted(tuple(r) for r in commissions.building_agent_leaderboard(spark, root).collect())
    assert found == [(PROPERTY, busy, 1, m(50), m(20), m(30)), (PROPERTY, other, 1, m(0), m(0), m(0)), (PROPERTY, idle, 0, m(0), m(0), m(0))]


def test_generation_reads_invoices_once(spark, ledger_dir):
    """Made-up invoices: one of the month before, cancelled ones, one without a record and one of an unknown record."""
    august = uid(2, 2)
    records = [BASE["monthly_room_records"][0], BASE["monthly_room_records"][0] | {"id": uid(4, 2), "billing_period_id": august, "electric_end": m(4)}]
    invoice = {"record_id": RECORD, "status": "cancelled", "total_amount": m(9), "paid_amount": m(0), "created_at": ts("2026-09-01T00:00:00")}
    invoices = [invoice | {"id": "1"}, invoice | {"id": "2"}, invoice | {"id": "3", "record_id": None, "status": "paid"},
                invoice | {"id": "4", "record_id": "?", "status": "paid"}, invoice | {"id": "5", "record_id": uid(4, 2), "status": "unpaid"}]
    root = write_ledger(spark, f"{ledger_dir}/ledger", BASE | {
        "billing_periods": [*BASE["billing_periods"], {"id": august, "property_id": PROPERTY, "period": "2026-08", "status": "open"}],
        "monthly_room_records": records, "invoices": invoices,
        "payments": [{"id": p, "invoice_id": "5", "amount": m(2), "method": "cash"} for p in "aab"]})
    made = invoicing.monthly_invoice_generation(spark, root)
    assert not [file for file in made.inputFiles() if f"{root}/invoices.parquet" in file]  # its steps share the invoices read before
    number = made.select(invoicing.deterministic_id(*map(invoicing.F.lit, (RECORD, "2026-09", "2")))).first()[0]
    assert [tuple(r) for r in made.collect()] == [(RECORD, "created", number, "P1-202609-101", m(122), m(5), m(4))]
