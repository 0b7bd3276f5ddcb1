"""Ledger versions share the files without changes, and their differences are logged. The rows are made up."""

from __future__ import annotations

import json

from leasebook.operators.audits import change_log, table_changes
from leasebook.sources.layout import write_ledger as write_layout
from leasebook.sources.ledger import Ledger
from tests.ledger_builder import m, uid, write_ledger


def test_only_files_with_changed_rows_are_written(spark, ledger_dir):
    rows = [{"id": uid(1, i), "record_id": uid(2, i), "total_amount": m(i), "status": "unpaid"} for i in range(400)]
    records = [{"id": uid(2, i), "billing_period_id": f"p{i % 3}", "rent": m(5)} for i in range(9)]
    source = write_ledger(spark, f"{ledger_dir}/flat", {"invoices": rows, "monthly_room_records": records})
    led = write_layout(spark, source, f"{ledger_dir}/split", files_per_partition=8)
    files = set(led.invoices.inputFiles())
    change = spark.createDataFrame([(uid(1, 7), "paid"), (uid(1, 999), "unpaid")], "id string, status string")
    new = led.with_changes("invoices", change, f"{ledger_dir}/one")
    assert len(files) == 8 and len(files & set(new.invoices.inputFiles())) == 7
    found = {r.id: (r.total_amount, r.status) for r in new.invoices.collect()}
    assert found == {r["id"]: (r["total_amount"], "unpaid") for r in rows} | {uid(1, 7): (m(7), "paid"), uid(1, 999): (None, "unpaid")}

    record = spark.createDataFrame([(uid(2, 4), m(6))], "id string, rent decimal(14,2)")
    newer = new.with_changes("monthly_room_records", record, f"{ledger_dir}/two").with_changes("invoices", change.limit(1), f"{ledger_dir}/three")
    assert sorted((r.id, r.billing_period_id, r.rent) for r in newer.monthly_room_records.collect()) == [
        (uid(2, i), f"p{i % 3}", m(6 if i == 4 else 5)) for i in range(9)]
    log = {(r.entity_type, r.entity_id): json.loads(r.details) for r in change_log(led, newer, "test").collect()}
    assert log[("monthly_room_records", uid(2, 4))] == {"kind": "update", "columns": [{"column": "rent", "old": "5.00", "new": "6.00"}]}
    assert log[("invoices", uid(1, 7))]["kind"] == "update" and log[("invoices", uid(1, 999))]["kind"] == "insert" and len(log) == 3
    assert change_log(newer, newer, "test").count() == 0
    gone = Ledger.with_version(led, "invoices", led.invoices.where(f"id <> '{uid(1, 3)}'"), f"{ledger_dir}/four")
    assert [(r.entity_id, json.loads(r.details)["kind"]) for r in change_log(led, gone, "test").collect()] == [(uid(1, 3), "delete")]


def test_changes_to_a_table_of_one_file_and_to_an_empty_one(spark, ledger_dir):
    led = Ledger(spark, write_ledger(spark, f"{ledger_dir}/ledger", {"rooms": [{"id": "a", "status": "vacant"}, {"id": "b", "status": "vacant"}]}))
    change = spark.createDataFrame([("b", "occupied")], "id string, status string")
    for n in range(2):
        led = led.with_changes("rooms", change, f"{ledger_dir}/rooms{n}").with_changes("leases", change, f"{ledger_dir}/leases{n}")
    assert sorted((r.id, r.status) for r in led.rooms.collect()) == [("a", "vacant"), ("b", "occupied")]
    assert [(r.id, r.status) for r in led.leases.collect()] == [("b", "occupied")]


def test_files_of_a_new_version_are_compressed_with_zstd(spark, ledger_dir):
    source = write_ledger(spark, f"{ledger_dir}/flat", {"invoices": [{"id": uid(1, i), "status": "unpaid"} for i in range(3)]})
    new = Ledger(spark, source).with_changes("invoices", spark.createDataFrame([(uid(1, 1), "paid")], "id string, status string"), f"{ledger_dir}/new")
    assert new.invoices.inputFiles() and all(".zstd." in file for file in new.invoices.inputFiles())


def test_changes_of_rows_without_an_id_and_of_repeated_ids(spark):
    before = spark.createDataFrame([(None, 1), ("same", 1), ("twice", 1), ("twice", 1), ("differs", 1), ("differs", 2), ("new", None), ("gone", None)], "id string, n int")
    after = before.where("id is null or id <> 'gone'").selectExpr("id", "if(id = 'new', 5, n) as n")
    found = sorted((r.id or "", r.kind, *[(c.old, c.new) for c in r.columns]) for r in table_changes(before, after).collect())
    assert found == [("", "delete", ("1", None)), ("", "insert", (None, "1")), ("differs", "update", ("1", "2")), ("differs", "update", ("2", "1")),
                     ("gone", "delete"), ("new", "update", (None, "5"))]
