"""A ledger re-laid out by period gives the same results and prunes record files."""

from __future__ import annotations

import os
import tempfile

from leasebook.operators import audits, reports
from leasebook.sources.layout import write_ledger


def test_partitioned_layout_same_results_and_pruned_scan(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    target = os.path.join(tempfile.mkdtemp(prefix="layout-"), "ledger")
    led = write_ledger(spark, root, target)
    for job in (reports.accrual_report, audits.monthly_record_audit):
        a, b = job(spark, root), job(spark, led)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    plan = reports.accrual_report(spark, led)._jdf.queryExecution().executedPlan().toString()
    assert "dynamicpruning" in plan.lower()
