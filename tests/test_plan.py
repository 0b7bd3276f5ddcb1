"""Plan helpers: the skew-safe rank equals row_number; broadcast only when small."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from leasebook.functions.plan import broadcast_if_small, estimated_bytes, rank_within


def test_rank_within_matches_row_number_with_a_hot_group(spark):
    rows = [("hot", i % 97, f"r{i}") for i in range(3000)] + [("cold", i, f"c{i}") for i in range(20)] \
        + [(None, i, f"n{i}") for i in range(5)]
    df = spark.createDataFrame(rows, "g string, k int, id string")
    got = rank_within(df, "g", [F.col("k"), F.col("id")], "rank", partitions=7)
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")).cast("int"))
    assert got.count() == df.count()
    assert got.exceptAll(want).count() == 0


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    assert estimated_bytes(small) is not None
    plan = small.join(broadcast_if_small(spark.range(5).withColumnRenamed("id", "x")), F.col("id") == F.col("x"))
    assert "broadcast" in plan._jdf.queryExecution().optimizedPlan().toString().lower()
    big = spark.range(10)
    assert broadcast_if_small(big, limit=1) is big


def test_report_plan_pushes_filters_and_prunes_columns(spark, data_dir):
    import os

    from leasebook.operators import reports

    root = os.path.join(data_dir, "sf0.01")
    plan = reports.accrual_report(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(period,2026-09)" in plan
    assert "Not(EqualTo(status,cancelled))" in plan
    record_scan = [line for line in plan.splitlines() if "monthly_room_records" in line and "ReadSchema" in line]
    assert record_scan and "updated_at" not in record_scan[0] and "tenant_id" not in record_scan[0]
    payment_scan = [line for line in plan.splitlines() if "payments.parquet" in line and "ReadSchema" in line]
    assert payment_scan and "reference" not in payment_scan[0]


def test_occupancy_history_broadcasts_no_months_of_rooms(spark, data_dir):
    import os

    from leasebook.operators import leases

    plan = leases.occupancy_history(spark, os.path.join(data_dir, "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_running_within_with_a_hot_group(spark):
    rows = [("hot", i % 50, f"r{i}", None if i % 7 < 3 or i < 300 else i) for i in range(2000)] \
        + [(None, i, f"n{i}", 1) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, k int, id string, v int")
    from leasebook.functions.plan import running_within
    order = [F.col("k"), F.col("id")]
    a = running_within(df, ["g"], order, {"s": F.col("v")}, rank="r", distributed=False)
    for parts in (3, 5, 11):
        b = running_within(df, ["g"], order, {"s": F.col("v")}, rank="r", distributed=True, partitions=parts)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
