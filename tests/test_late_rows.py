"""Rows that land out of order, and months after the last one in the ledger."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from leasebook.plans.workbench import monthly_workbench
from leasebook.sources.ledger import read_table
from leasebook.streaming import streams
from tests.test_streams import deliver, land_in_order


def test_older_payments_landing_last_are_counted(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    _, files = land_in_order(spark, root, "payments", 2)
    landing, run_dir = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="cash-run-")
    deliver(files[1:], landing)
    streams.run_cash_by_month(spark, landing, root, run_dir)
    deliver(files[:1], landing)
    counted = streams.run_cash_by_month(spark, landing, root, run_dir).agg(F.sum("payments")).first()[0]
    assert counted == read_table(spark, root, "payments").select("id").distinct().count()
