"""Submitted requests meet what earlier ones left. All rows are made up for the tests."""

from __future__ import annotations

from leasebook.operators import commission_requests, invoicing
from leasebook.sources.ledger import Ledger
from tests.ledger_builder import d, m, ts, write_ledger
from tests.test_ledger_writes import BASE, PROPERTY, RECORD, ROOM


def test_commission_requests_in_order(spark, ledger_dir):
    def booked(name: str, lease: str, paid: int, status: str = "partially_paid") -> dict:
        return {"id": name, "payable_type": "commission", "lease_id": lease, "sales_agent_id": "agent", "property_id": PROPERTY, "amount": m(100),
                "paid_amount": m(paid), "status": status, "monthly_rent_snapshot": m(600), "commission_months": 2, "created_at": ts("2026-01-01T00:00:00")}

    def lease(name: str, agent: str | None, rent: int) -> dict:
        return {"id": name, "sales_agent_id": agent, "monthly_rent": m(rent), "start_date": d("2026-01-01"), "end_date": d("2026-03-05")}

    asked = [("a", "payment", 60, None), ("a", "payment", 50, None), ("a", "payment", 0, None), ("a", "Payment", 1, None), ("x", "cancel", None, "why"),
             ("a", "cancel", None, " "), ("a", "recalculate", None, None), ("a", "payment", 90, None), ("a", "cancel", None, "late"), ("a", "recalculate", None, None),
             ("b", "cancel", None, "gone"), ("b", "payment", 5, None), ("b", "recalculate", None, None), ("c", "recalculate", None, None), ("e", "recalculate", None, None)]
    root = write_ledger(spark, f"{ledger_dir}/ledger", {
        "sales_agents": [{"id": "agent", "status": "active"}], "leases": [lease("l1", "agent", 900), lease("l2", "agent", 600), lease("l3", None, 600), lease("l4", "agent", 12)],
        "payables": [booked("a", "l1", 0, "pending"), booked("b", "l2", 10), booked("c", "l3", 0), booked("e", "l4", 50)],
        "ledger_requests": [{"id": f"r{n:02}", "request_type": "commission", "commission_id": c, "action": a, "amount": None if v is None else m(v), "reason": w,
                             "created_at": ts(f"2026-11-01T00:{n:02}:00")} for n, (c, a, v, w) in enumerate(asked)]})
    after = commission_requests.apply_commission_requests(Ledger(spark, root), f"{ledger_dir}/out")
    rows = spark.read.parquet(f"{ledger_dir}/out/judged_requests").orderBy("request_id").collect()
    assert [(r.reason, r.amount, r.paid_amount, r.status) if r.reason is None else r.reason for r in rows] == [
        (None, m(100), m(60), "partially_paid"), "bad_amount", "bad_amount", "unknown_action", "unknown_commission", "no_reason",
        (None, m(150), m(60), "partially_paid"), (None, m(150), m(150), "paid"), "paid_in_full", (None, m(150), m(150), "paid"),
        (None, m(100), m(10), "cancelled"), "cancelled", (None, m(100), m(0), "pending"), "no_agent", "below_paid"]
    found = {r.id: (r.amount, r.paid_amount, r.status) for r in after.payables.collect()}
    assert found == {"a": (m(150), m(150), "paid"), "b": (m(100), m(10), "cancelled"), "after r12": (m(100), m(0), "pending"),
                     "c": (m(100), m(0), "partially_paid"), "e": (m(100), m(50), "partially_paid")}


def test_second_request_uses_the_invoice_of_the_first(spark, ledger_dir):
    def request(n: int, kind: str, items: list[str]) -> dict:
        return {"id": f"r{n}", "request_type": "invoice", "property_id": PROPERTY, "room_id": ROOM, "period": "2026-09", "invoice_type": kind,
                "item_types": items, "created_at": ts(f"2026-10-2{n}T00:00:00")}

    root = write_ledger(spark, f"{ledger_dir}/ledger", BASE | {"ledger_requests": [
        request(1, "utility", ["electricity"]), request(2, "utility", ["electricity", "service_fee"]), request(3, "combined", ["rent"]), request(4, "odd", ["rent"])]})
    led = Ledger(spark, root)
    after = invoicing.issue_in_order(led, invoicing.submitted_issue_requests(led), f"{ledger_dir}/out")
    issued = {i.invoice_type: i for i in after.invoices.collect()}
    assert {t: (i.total_amount, i.record_id, i.issued_at) for t, i in issued.items()} == {
        "utility": (m(25), RECORD, ts("2026-10-21T00:00:00")), "combined": (m(100), RECORD, ts("2026-10-23T00:00:00"))}
    verdicts = spark.read.parquet(f"{ledger_dir}/out/round=*/verdicts").orderBy("request_id").collect()
    assert [(v.action, v.reason) for v in verdicts] == [("create", None), ("reuse", None), ("create", None), ("rejected", "bad_type")]
