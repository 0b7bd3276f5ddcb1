"""Approximate reports stay within their stated error against exact answers."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leasebook.operators import reports
from leasebook.sources.ledger import Ledger


def test_usage_quantiles_within_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    led = Ledger(spark, root)
    usage = (reports.record_periods(led).where(F.col("electric_end_entered"))
             .select("property_id", "period", (F.col("electric_end") - F.col("electric_start")).alias("u"))
             .collect())
    groups = defaultdict(list)
    for r in usage:
        groups[(r.property_id, r.period)].append(r.u)
    got = {(r.property_id, r.period): r for r in reports.usage_quantiles_by_building(spark, root).collect()}
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].records == n
        tolerance = max(1, int(0.01 * n))
        for q, value in ((0.5, got[key].p50), (0.9, got[key].p90)):
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            lo = bisect.bisect_left(values, value) + 1
            hi = bisect.bisect_right(values, value)
            assert lo - tolerance <= exact_rank <= hi + tolerance, (key, q, value)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_distinct_payers_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    led = Ledger(spark, root)
    recs = led.monthly_room_records.select(F.col("id").alias("record_id"), "lease_id")
    inv = led.invoices.select(F.col("id").alias("invoice_id"), "record_id", "property_id")
    exact = (led.payments.dropDuplicates(["id"]).join(inv, "invoice_id").join(recs, "record_id", "left")
             .withColumn("payer", F.coalesce("lease_id", "invoice_id"))
             .withColumn("month", F.date_format(F.from_utc_timestamp("paid_at", "Asia/Ho_Chi_Minh"), "yyyy-MM"))
             .groupBy("property_id", "month").agg(F.count_distinct("payer").alias("exact")))
    approx = reports.approx_distinct_payers_by_month(spark, root)
    on = approx.property_id.eqNullSafe(exact.property_id) & (approx.month == exact.month)
    rows = approx.join(exact, on, "full").select(approx.payers, exact.exact).collect()
    assert rows and all(r.payers is not None and r.exact is not None for r in rows)
    assert all(abs(r.payers - r.exact) <= 0.05 * r.exact for r in rows)
