"""Streaming jobs: stopped and restarted from their checkpoint, they equal the batch jobs."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from leasebook.operators import reports
from leasebook.sources.ledger import read_table
from leasebook.schemas import SCHEMAS
from leasebook.streaming import postings, streams
from tests.ledger_builder import d, m, ts, write_ledger


def land_in_order(spark, root: str, name: str, parts: int) -> tuple[str, list[str]]:
    """Split a table into arrival-ordered part files in a staging folder."""
    staging = tempfile.mkdtemp(prefix=f"{name}-parts-")
    df = read_table(spark, root, name).orderBy("created_at", "id")
    rows = df.collect()
    size = max(1, len(rows) // parts + 1)
    files = []
    for i in range(0, len(rows), size):
        path = os.path.join(staging, f"part-{i:06d}")
        spark.createDataFrame(rows[i:i + size], df.schema).coalesce(1).write.parquet(path)
        files.append(path)
    return staging, files


def deliver(files: list[str], landing: str) -> None:
    """Land part files one after another; the file stream reads them in landing order."""
    for f in files:
        for name in sorted(os.listdir(f)):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"{os.path.basename(f)}-{name}")
                shutil.copy(os.path.join(f, name), target)
                stamp = 1_700_000_000 + int(os.path.basename(f).split("-")[1])
                os.utime(target, (stamp, stamp))


def test_cash_stream_restart_counts_each_payment_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    _, files = land_in_order(spark, root, "payments", 4)
    landing = tempfile.mkdtemp(prefix="landing-")
    run_dir = tempfile.mkdtemp(prefix="cash-run-")
    deliver(files[:2], landing)
    streams.run_cash_by_month(spark, landing, root, run_dir, files_per_trigger=1)
    deliver(files[2:], landing)
    got = streams.run_cash_by_month(spark, landing, root, run_dir, files_per_trigger=1)
    pay = read_table(spark, root, "payments").dropDuplicates(["id"])
    inv = read_table(spark, root, "invoices").select(F.col("id").alias("invoice_id"), "property_id")
    want = (pay.join(inv, "invoice_id", "left")
            .groupBy("property_id", F.date_format(F.from_utc_timestamp("paid_at", "Asia/Ho_Chi_Minh"), "yyyy-MM")
                     .alias("month"))
            .agg(F.sum("amount").cast("decimal(18,2)").alias("paid"), F.count(F.lit(1)).alias("payments")))
    assert want.exceptAll(got.select("property_id", "month", "paid", "payments")).count() == 0
    assert got.count() == want.count()


def test_request_dedupe_stream_one_row_per_key(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    got = streams.payment_request_dedupe_stream(spark, root, tempfile.mkdtemp(prefix="dedupe-run-"))
    assert got.count() == got.select("request_key").distinct().count()
    req = read_table(spark, root, "payment_batches")
    assert got.agg(F.sum("arrivals")).first()[0] == req.count()


def test_reports_module_imports():
    assert callable(reports.accrual_report)


def test_rerun_batch_adds_an_attempt_and_is_read_once(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="attempts-"), "updates")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    write = streams._batch_writer(folder)
    write(rows, 0)
    write(rows, 0)
    write(rows.where("k = 'a'"), 1)
    got = streams._read_batches(spark, folder, "k string, v int")
    assert sorted((r.k, r.v, r._batch) for r in got.collect()) == [("a", 1, 0), ("a", 1, 1), ("b", 2, 0)]
    assert len(os.listdir(os.path.join(folder, "batch=0"))) == 2


def test_invoices_change_between_runs(spark, ledger_dir):
    """A made-up lease overpays; then what was posted is merged, and another invoice arrives."""
    def land(folder: str, name: str, rows: list[dict]) -> str:
        fields = SCHEMAS[name]
        spark.createDataFrame([tuple(r.get(f.name) for f in fields.fields) for r in rows], fields).coalesce(1).write.mode("append").parquet(folder)
        return folder

    def request(n: int, amount: int) -> dict:
        return {"id": f"r{n}", "invoice_id": "a", "cash_amount": m(amount), "transfer_amount": m(0), "created_at": ts(f"2026-10-2{n}T00:00:00"),
                "idempotency_key": f"k{n}", "paid_at": ts("2026-10-20T00:00:00")}

    def invoice(name: str, total: int, paid: int) -> dict:
        return {"id": name, "record_id": "rec", "status": "paid" if paid else "unpaid", "total_amount": m(total), "paid_amount": m(paid),
                "issued_at": ts("2026-10-01T00:00:00"), "created_at": ts("2026-10-01T00:00:00")}

    root = write_ledger(spark, f"{ledger_dir}/ledger", {"monthly_room_records": [{"id": "rec", "lease_id": "lease", "period_start": d("2026-10-01")}]})
    stored = {"id": "old", "payable_type": "credit", "lease_id": "lease", "amount": m(30), "paid_amount": m(10), "created_at": ts("2026-01-01T00:00:00")}
    folders = [land(f"{ledger_dir}/requests", "payment_batches", [request(1, 130)]), None, land(f"{ledger_dir}/invoices", "invoices", [invoice("a", 100, 0)]),
               land(f"{ledger_dir}/payables", "payables", [stored])]
    postings.PostingStream(spark, root, f"{ledger_dir}/run").run(*folders)
    land(folders[2], "invoices", [invoice("a", 100, 100), invoice("b", 70, 0)])
    land(folders[0], "payment_batches", [request(1, 130), request(2, 15)])
    stream = postings.PostingStream(spark, root, f"{ledger_dir}/run")
    stream.run(*folders)
    rows = [(r.batch_id, r.allocated, r.credit_applied, r.excess, r.remaining) for r in stream.summary().orderBy("batch_id").collect()]
    assert rows == [("r1", m(80), m(20), m(50), m(0)), ("r2", m(15), m(50), m(0), m(5))]
    assert {(p.batch_id, p.invoice_id, p.method, p.credit_id, p.amount) for p in stream.payments().collect()} == {
        ("r1", "a", "other", "old", m(20)), ("r1", "a", "cash", None, m(80)), ("r2", "b", "other", "r1", m(50)), ("r2", "b", "cash", None, m(15))}
    assert [(b.group_id, b.open, b.credit, b.requests) for b in stream.balances().collect()] == [("lease", m(5), m(0), 2)]


def test_state_holds_only_leases_with_a_request(spark, ledger_dir):
    """Two made-up leases owe money, and one of them pays."""
    at = ts("2026-10-01T00:00:00")
    invoice = {"status": "unpaid", "total_amount": m(100), "paid_amount": m(0), "issued_at": at, "created_at": at}
    root = write_ledger(spark, f"{ledger_dir}/ledger", {
        "monthly_room_records": [{"id": f"rec-{name}", "lease_id": name, "period_start": d("2026-10-01")} for name in ("pays", "waits")],
        "invoices": [{"id": f"i-{name}", "record_id": f"rec-{name}", **invoice} for name in ("pays", "waits")],
        "payment_batches": [{"id": "r", "invoice_id": "i-pays", "cash_amount": m(40), "transfer_amount": m(0), "created_at": at, "paid_at": at}]})
    assert [(b.group_id, b.open) for b in postings.live_lease_balance_stream(spark, root, f"{ledger_dir}/run").collect()] == [("pays", m(60))]
    checkpoint, rows = f"{ledger_dir}/run/checkpoint", {}
    for step in spark.read.format("state-metadata").load(checkpoint).where("operatorName like 'transformWithState%'").select("operatorId", "operatorProperties").distinct().collect():
        name = "account" if "account" in step.operatorProperties else "accepted"
        rows[name] = spark.read.format("statestore").option("operatorId", step.operatorId).option("stateVarName", name).load(checkpoint).count()
    assert rows == {"account": 1, "accepted": 0}  # the request has no idempotency key
