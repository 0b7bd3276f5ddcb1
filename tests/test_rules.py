"""Rule expressions on tiny hand-made rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from leasebook.functions import rules as R
from tests.ledger_builder import d, ts


def test_natural_order(spark):
    names = ["10", "9", "P10", "P2", "p3", " 101 ", "12-104", "A", ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.n for r in df.orderBy(R.blank_last("n"), R.natural_key("n")).collect()]
    assert got == ["9", "10", "12-104", " 101 ", "A", "P2", "p3", "P10", ""]


def test_alert_levels_at_edges(spark):
    days = [-1, 0, 7, 8, 30, 31, 60, 61]
    df = spark.createDataFrame([(x,) for x in days], "days int")
    got = [r.level for r in df.select(R.alert_level("days").alias("level")).collect()]
    assert got == ["expired", "danger", "danger", "urgent", "urgent", "warning", "warning", "safe"]


def test_business_month_boundary(spark):
    df = spark.createDataFrame([(ts("2026-09-30T16:59:59"),), (ts("2026-09-30T17:00:00"),)], "t timestamp")
    got = [r.mon for r in df.select(R.business_month("t").alias("mon")).collect()]
    assert got == ["2026-09", "2026-10"]
    start, end = R.business_month_bounds("2026-10")
    row = df.select(((F.col("t") >= start) & (F.col("t") < end)).alias("inside")).collect()
    assert [r.inside for r in row] == [False, True]


def test_workbench_and_audit_current_rules(spark):
    rows = [("draft", d("2026-10-01"), d("2026-12-31")), ("terminated", d("2026-10-01"), d("2026-12-31")),
            ("expired", d("2026-10-01"), d("2026-10-20")), ("active", d("2026-10-21"), d("2026-12-31"))]
    df = spark.createDataFrame(rows, "status string, s date, e date")
    wb = [r.c for r in df.select(R.lease_is_current("status", "s", "e", "2026-10-20").alias("c")).collect()]
    au = [r.c for r in df.select(R.lease_is_current("status", "s", "e", "2026-10-20", True).alias("c")).collect()]
    assert wb == [True, False, True, False]
    assert au == [False, False, True, False]


def test_deposit_status_rule(spark):
    rows = [(" refunded ", "active", None), ("held", "draft", None), ("held", "terminated", d("2026-01-01")),
            ("held", "terminated", d("2026-12-31")), ("held", "expired", None)]
    df = spark.createDataFrame(rows, "dep string, status string, ended date").withColumn(
        "s", F.lit("2025-01-01").cast("date")).withColumn("e", F.lit("2026-06-30").cast("date"))
    got = [r.x for r in df.select(R.deposit_status("dep", "status", "s", "e", "ended", "2026-10-20").alias("x")).collect()]
    assert got == ["refunded", "held", "forfeited", "refundable", "refundable"]


def test_shift_period():
    assert R.shift_period("2026-01", -1) == "2025-12"
    assert R.shift_period("2026-09", -5) == "2026-04"
    assert R.period_range("2025-11", "2026-02") == ["2025-11", "2025-12", "2026-01", "2026-02"]


def test_input_normalisation(spark):
    rows = [("  a  ", "2024-02-29", "C:\\docs\\scan one.pdf", " P12 ", "1,200.50"),
            ("   ", "2025-02-29", "/x/y/", "p12", "-5"),
            (None, "2025-13-01", None, None, "abc")]
    df = spark.createDataFrame(rows, "t string, d string, f string, r string, a string")
    got = df.select(R.clean_text("t").alias("t"), R.strict_date("d").alias("d"),
                    R.document_filename("f").alias("f"), R.room_key("r").alias("r"),
                    R.non_negative_amount("a").alias("a")).collect()
    assert [r.t for r in got] == ["a", None, None]
    assert [str(r.d) if r.d else None for r in got] == ["2024-02-29", None, None]
    assert [r.f for r in got] == ["scan one.pdf", None, None]
    assert [r.r for r in got] == ["p12", "p12", None]
    assert [str(r.a) if r.a is not None else None for r in got] == ["1200.50", None, None]
