"""Submitted meter readings against a replay of all of them, one after the other on one ledger."""

from __future__ import annotations

import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from leasebook.operators import readings
from leasebook.sources.ledger import Ledger
from tests.ledger_builder import d, m, ts, uid, write_ledger

ZERO = Decimal("0.00")


def test_next_month_starts_where_a_reading_ended(spark, ledger_dir):
    """One made-up room with a lease, a first record and none for the next month, whose period is missing too."""
    def reading(n: int, period: str, end, **more) -> dict:
        return {"id": f"r{n}", "request_type": "reading", "property_id": "p", "room_id": "room", "period": period, "created_at": ts(f"2026-11-0{n}T00:00:00"),
                "electric_end": end and m(end)} | more

    zero = {c: m(0) for c in ("water_start", "water_end", "water_rate", "other_fee", "discount", "previous_debt", "electric_start", "electric_end")}
    root = write_ledger(spark, f"{ledger_dir}/ledger", {
        "properties": [{"id": "p", "electric_rate": m(2), "water_rate": m(1)}], "rooms": [{"id": "room", "property_id": "p"}],
        "billing_periods": [{"id": "oct", "property_id": "p", "period": "2026-10", "status": "open"}],
        "leases": [{"id": "lease", "room_id": "room", "property_id": "p", "status": "active", "start_date": d("2026-10-05"), "end_date": d("2027-10-04"),
                    "monthly_rent": m(100), "service_water_fee": m(7), "initial_electricity_reading": m(50), "created_at": ts("2026-10-01T00:00:00")}],
        "monthly_room_records": [{"id": "rec", "billing_period_id": "oct", "room_id": "room", "electric_rate": m(3), "electric_end_entered": False,
                                  "water_end_entered": False, "created_at": ts("2026-10-01T00:00:00"), "updated_at": ts("2026-10-01T00:00:00")} | zero],
        "invoices": [{"id": "inv", "record_id": "rec", "status": "unpaid", "paid_amount": m(0), "total_amount": m(1), "issued_at": ts("2026-10-06T00:00:00")}],
        "ledger_requests": [reading(1, "2026-11", 90), reading(2, "2026-10", 60), reading(3, "2026-11", 90), reading(4, "2026-10", 80),
                            reading(5, "2026-11", None, other_fee=m(5)), reading(6, "2026-11", 79)]})
    after = readings.apply_readings(Ledger(spark, root), f"{ledger_dir}/out")
    found = spark.read.parquet(f"{ledger_dir}/out/judged_readings").orderBy("reading_id").collect()
    assert [(r.reason, r.electric_start, r.electric_end, r.total_amount) for r in found] == [
        ("start_unconfirmed", None, None, None), (None, m(50), m(60), m(137)), (None, m(60), m(90), m(167)),
        (None, m(50), m(80), m(197)), (None, m(80), m(90), m(132)), ("end_below_start", None, None, None)]
    assert [(i.id, i.total_amount) for i in after.invoices.collect()] == [("inv", m(197))]
    assert sorted(p.period for p in after.billing_periods.collect()) == ["2026-10", "2026-11"]
    records = {r.cycle_number: r for r in after.monthly_room_records.collect()}
    assert [(records[n].electric_start, records[n].electric_end, records[n].rent) for n in (1, 2)] == [(m(50), m(80), m(100)), (m(80), m(90), m(100))]
    log = spark.read.parquet(f"{ledger_dir}/out/change_log")
    kinds = sorted((r.entity_type, json.loads(r.details)["kind"]) for r in log.collect())
    assert kinds == [("billing_periods", "insert"), ("invoices", "update"), ("monthly_room_records", "insert"), ("monthly_room_records", "update")]
    assert log.select(F.count_distinct("action")).first()[0] == 1


def test_only_records_that_a_reading_depends_on_are_replayed(spark, ledger_dir):
    """Two made-up rooms: records of an earlier lease or of none stay out; one in the other room counts, and one that comes twice counts once."""
    def record(name: str, period: str, room: str, lease: str | None, end: int) -> dict:
        return {c: m(0) for c in ("water_start", "water_end", "electric_start", "electric_rate", "water_rate", "other_fee", "discount", "previous_debt")} | {
            "id": name, "billing_period_id": period, "room_id": room, "lease_id": lease, "electric_end": m(end), "electric_end_entered": True,
            "period_start": d(f"{period}-01"), "period_end": d(f"{period}-28"), "created_at": ts("2026-01-01T00:00:00"), "updated_at": ts("2026-01-01T00:00:00")}

    lease = {"property_id": "p", "room_id": "a", "status": "active", "monthly_rent": m(100), "service_water_fee": m(0), "created_at": ts("2025-01-01T00:00:00")}
    first = record("first", "2026-01", "a", "now", 50)
    root = write_ledger(spark, f"{ledger_dir}/ledger", {
        "properties": [{"id": "p", "electric_rate": m(2), "water_rate": m(1)}], "rooms": [{"id": r, "property_id": "p"} for r in "ab"],
        "billing_periods": [{"id": p, "property_id": "p", "period": p} for p in ("2025-12", "2026-01", "2026-02", "2026-03")],
        "leases": [lease | {"id": "before", "start_date": d("2025-01-01"), "end_date": d("2025-12-31")},
                   lease | {"id": "now", "start_date": d("2026-01-01"), "end_date": d("2026-12-31")}],
        "monthly_room_records": [record("before", "2025-12", "a", "before", 40), first, first, record("moved", "2026-02", "b", "now", 60),
                                 record("no lease", "2025-12", "a", None, 45)],
        "ledger_requests": [{"id": "r1", "request_type": "reading", "property_id": "p", "room_id": "a", "period": "2026-03",
                             "created_at": ts("2026-04-01T00:00:00"), "electric_end": m(75)}]})
    led = Ledger(spark, root)
    facts = readings.reading_facts(led)
    replayed = readings.replay_rows(led, facts).where("reading_id is null and group = 'a'").collect()
    assert {r.record_id for r in replayed} == {"first", "moved"}
    found = readings.judged_readings(led, facts).collect()
    assert [(r.reason, r.electric_start, r.electric_end, r.total_amount) for r in found] == [(None, m(60), m(75), m(130))]
