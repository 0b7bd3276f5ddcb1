"""Accrual and cash reports, trends, dashboard and collection analytics.

Three "paid" conventions exist in the ledger and are kept apart on purpose:
reports and listings use the sum of posted payments; debt carry-forward uses the
larger of the stored paid_amount and that sum; opening debt and FIFO posting use the
stored paid_amount alone.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.functions import rules as R
from leasebook.functions.plan import broadcast_if_small
from leasebook.operators.leases import (AS_OF, current_lease_by_room, current_leases,
                                        deposit_frame, effective_room_status)
from leasebook.schemas import TOTAL
from leasebook.session import checkpoint_root
from leasebook.sources.ledger import Ledger, payment_totals, unique_payments

PERIOD = "2026-09"
FILES_PER_BUILDING = 4
MONEY_COLUMNS = ("rent", "electricity", "water", "service", "other", "previous_debt", "discount",
                 "total_amount", "paid", "debt")


def record_periods(led: Ledger) -> DataFrame:
    """Monthly records with the period text of their billing period."""
    bp = broadcast_if_small(led.billing_periods.select(
        F.col("id").alias("billing_period_id"), "period",
        F.col("property_id").alias("period_property_id"), F.col("status").alias("period_status")))
    return led.monthly_room_records.join(bp, "billing_period_id")


def live_invoices(led: Ledger) -> DataFrame:
    """Invoices that are not cancelled."""
    return led.invoices.where(F.col("status") != "cancelled")


# ---------------------------------------------------------------- accrual report

def accrual_report(spark: SparkSession, root: str, period: str = PERIOD, as_of=AS_OF) -> DataFrame:
    """Every non-cancelled invoice of a billing period with its charge breakdown.

    Paid is the sum of posted payments; the tenant is the representative of the
    room's current lease (not the lease the record was billed to).
    """
    led = Ledger.of(spark, root)
    recs = record_periods(led).where(F.col("period") == period).select(
        F.col("id").alias("record_id"), F.col("room_id"), "rent", "electric_start", "electric_end",
        "electric_rate", "water_start", "water_end", "water_rate", "service_fee", "other_fee",
        "previous_debt", "discount")
    inv = live_invoices(led).select(F.col("id").alias("invoice_id"), "record_id", "property_id",
                                    "total_amount").join(recs, "record_id")
    pay = payment_totals(led.payments, inv).select("invoice_id", "pay_sum", "last_paid_at", "methods")
    cur = current_lease_by_room(led.leases, led.rooms, as_of).select(
        F.col("room_id"), F.col("representative_tenant_id").alias("tenant_id"))
    names = led.tenants.select(F.col("id").alias("tenant_id"), F.col("full_name").alias("tenant_name"))
    tenant = cur.join(names, "tenant_id", "left").select("room_id", "tenant_name")
    paid = F.coalesce("pay_sum", R.zero_money())
    out = inv.join(pay, "invoice_id", "left").join(tenant, "room_id", "left")
    return out.select(
        "invoice_id", "property_id", "room_id", "tenant_name",
        R.money("rent").alias("rent"),
        R.money(R.non_negative(F.col("electric_end") - F.col("electric_start")) * F.col("electric_rate")).alias("electricity"),
        R.money(R.non_negative(F.col("water_end") - F.col("water_start")) * F.col("water_rate")).alias("water"),
        R.money("service_fee").alias("service"), R.money("other_fee").alias("other"),
        R.money("previous_debt").alias("previous_debt"), R.money("discount").alias("discount"),
        R.money("total_amount").alias("total_amount"), R.money(paid).alias("paid"),
        R.money(R.non_negative(F.col("total_amount") - paid)).alias("debt"),
        R.invoice_status_from_paid(paid, "total_amount").alias("status"),
        "last_paid_at",
        F.coalesce("methods", F.array().cast("array<string>")).alias("methods"))


def accrual_report_totals(report: DataFrame) -> DataFrame:
    """Per-building totals of the ten money columns of an accrual report."""
    return report.groupBy("property_id").agg(
        *[R.total(F.sum(c)).alias(c) for c in MONEY_COLUMNS], F.count(F.lit(1)).alias("invoices"))


def write_report(report: DataFrame, out: str, period: str, fmt: str = "parquet") -> str:
    """Write a report partitioned by building under ``out/period=<period>``.

    The period folder must not exist yet: a report is written once per run folder and
    nothing already there is replaced. A building's rows are spread over a few tasks.
    """
    target = os.path.join(out, f"period={period}")
    writer = report.repartition("property_id", F.pmod(F.hash("invoice_id"), F.lit(FILES_PER_BUILDING))).write.mode("errorifexists").partitionBy("property_id")
    if fmt == "csv":
        writer.option("header", True).option("encoding", "UTF-8").csv(target)
    else:
        writer.parquet(target)
    return target


# ---------------------------------------------------------------- cash report

def cash_report(spark: SparkSession, root: str, month: str = PERIOD) -> DataFrame:
    """Non-cancelled invoices paid within a +07:00 calendar month.

    The month window is half-open in UTC, so a payment at 16:59:59Z on a month's last
    day belongs to it and one at 17:00:00Z to the next month.
    """
    led = Ledger.of(spark, root)
    start, end = R.business_month_bounds(month)
    inside = (F.col("paid_at") >= start) & (F.col("paid_at") < end)
    paid_now = led.payments.where(inside).select("invoice_id")
    pay = unique_payments(led.payments.join(paid_now, "invoice_id", "left_semi")).groupBy("invoice_id").agg(
        F.sum(F.when(inside, F.col("amount"))).alias("paid_in_month"),
        F.sum("amount").alias("paid_all"),
        F.max(F.when(inside, F.col("paid_at"))).alias("last_paid_at"),
        F.sort_array(F.collect_set(F.when(inside, F.col("method")))).alias("methods"))
    inv = live_invoices(led).select(F.col("id").alias("invoice_id"), "record_id", "property_id",
                                    "total_amount")
    recs = led.monthly_room_records.select(F.col("id").alias("record_id"))
    out = pay.join(inv, "invoice_id").join(recs, "record_id", "left_semi")
    return out.select(
        "invoice_id", "property_id", R.money("total_amount").alias("total_amount"),
        R.money("paid_in_month").alias("paid_in_month"), R.money("paid_all").alias("paid_all"),
        R.money(R.non_negative(F.col("total_amount") - F.col("paid_all"))).alias("debt"),
        R.invoice_status_from_paid("paid_all", "total_amount").alias("status"),
        "last_paid_at", "methods")


# ---------------------------------------------------------------- trends

def _property_spine(led: Ledger, periods: list[str]) -> DataFrame:
    spine = F.array(*[F.lit(p) for p in periods])
    return led.properties.select(F.col("id").alias("property_id"), F.explode(spine).alias("period"))


def accrual_trend_6m(spark: SparkSession, root: str, period: str = PERIOD) -> DataFrame:
    """Billed and paid per building for the six billing periods ending at ``period``."""
    led = Ledger.of(spark, root)
    periods = [R.shift_period(period, -k) for k in range(5, -1, -1)]
    recs = record_periods(led).where(F.col("period").isin(periods)).select(
        F.col("id").alias("record_id"), "period")
    inv = live_invoices(led).select(F.col("id").alias("invoice_id"), "record_id", "property_id",
                                    "total_amount").join(recs, "record_id")
    pay = payment_totals(led.payments, inv).select("invoice_id", "pay_sum")
    per = (inv.join(pay, "invoice_id", "left").groupBy("property_id", "period")
           .agg(F.sum("total_amount").alias("total"), F.sum("pay_sum").alias("paid")))
    return (_property_spine(led, periods).join(per, ["property_id", "period"], "left")
            .select("property_id", "period",
                    R.total(F.coalesce("total", F.lit(0))).alias("total"),
                    R.total(F.coalesce("paid", F.lit(0))).alias("paid")))


def cash_trend_6m(spark: SparkSession, root: str, month: str = PERIOD) -> DataFrame:
    """Payments received per building in six +07:00 calendar months; billed fixed at 0."""
    led = Ledger.of(spark, root)
    months = [R.shift_period(month, -k) for k in range(5, -1, -1)]
    inv = live_invoices(led).select(F.col("id").alias("invoice_id"), "property_id")
    start, end = R.business_month_bounds(months[0])[0], R.business_month_bounds(month)[1]
    pay = (unique_payments(led.payments.where((F.col("paid_at") >= start) & (F.col("paid_at") < end)))
           .withColumn("period", R.business_month("paid_at"))
           .join(inv, "invoice_id")
           .groupBy("property_id", "period").agg(F.sum("amount").alias("paid")))
    return (_property_spine(led, months).join(pay, ["property_id", "period"], "left")
            .select("property_id", "period", F.lit(0).cast(TOTAL).alias("total"),
                    R.total(F.coalesce("paid", F.lit(0))).alias("paid")))


def collection_rate_by_building(spark: SparkSession, root: str) -> DataFrame:
    """Billed, collected and collection rate per building and billing period."""
    led = Ledger.of(spark, root)
    recs = record_periods(led).select(F.col("id").alias("record_id"), "period")
    inv = live_invoices(led).select(F.col("id").alias("invoice_id"), "record_id", "property_id",
                                    "total_amount").join(recs, "record_id")
    pay = payment_totals(led.payments).select("invoice_id", "pay_sum")
    agg = (inv.join(pay, "invoice_id", "left").groupBy("property_id", "period")
           .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("billed"),
                F.sum(F.coalesce("pay_sum", F.lit(0))).alias("collected")))
    return agg.select(
        "property_id", "period", F.col("invoices").cast("bigint"), R.total("billed").alias("billed"),
        R.total("collected").alias("collected"),
        F.when(F.col("billed") != 0, F.col("collected").cast("double") / F.col("billed").cast("double"))
        .alias("rate"))


def overdue_aging(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Open balances per building bucketed by days past due."""
    led = Ledger.of(spark, root)
    recs = led.monthly_room_records.select(F.col("id").alias("record_id"),
                                           F.col("due_date").alias("record_due"))
    pay = payment_totals(led.payments).select("invoice_id", "pay_sum")
    inv = (live_invoices(led).withColumnRenamed("id", "invoice_id")
           .join(recs, "record_id", "left").join(pay, "invoice_id", "left"))
    paid = F.greatest(F.col("paid_amount"), F.coalesce("pay_sum", R.zero_money()))
    due = F.coalesce("due_date", "record_due", "coverage_start", F.to_date("issued_at"))
    days = F.datediff(R.as_date(as_of), due)
    bucket = (F.when(days <= 0, F.lit("not_due")).when(days <= 30, F.lit("d1_30"))
              .when(days <= 60, F.lit("d31_60")).when(days <= 90, F.lit("d61_90"))
              .otherwise(F.lit("over_90")))
    open_ = R.non_negative(F.col("total_amount") - paid)
    return (inv.withColumn("open", open_).where(F.col("open") > 0)
            .groupBy("property_id", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("invoices"), R.total(F.sum("open")).alias("amount")))


def collection_vintage(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """How fast invoices are paid: per building and due month, money collected by so many days after the due date.

    Early payments count from day 0, and an invoice never counts for more than its total. A
    column is null while some invoice of the month can still be paid within its days.
    """
    led = Ledger.of(spark, root)
    days = (0, 7, 30, 60, 90)
    recs = record_periods(led).select(F.col("id").alias("record_id"), "period_property_id",
                                      F.col("due_date").alias("record_due"))
    inv = (live_invoices(led).where(F.col("total_amount") > 0).join(recs, "record_id")
           .select(F.col("id").alias("invoice_id"), F.col("period_property_id").alias("property_id"), "total_amount",
                   F.coalesce("due_date", "record_due").alias("due"))
           .where(F.col("due").isNotNull() & F.col("property_id").isNotNull()))
    late = F.datediff(R.business_day("paid_at"), "due")
    paid = (unique_payments(led.payments).select("invoice_id", "amount", "paid_at")
            .join(inv.select("invoice_id", "due"), "invoice_id").groupBy("invoice_id")
            .agg(*[F.sum(F.when(late <= n, F.col("amount"))).alias(f"by_{n}") for n in days]))
    month_end = F.last_day(F.to_date(F.concat("due_month", F.lit("-01"))))
    return (inv.join(paid, "invoice_id", "left").withColumn("due_month", R.period_text("due"))
            .groupBy("property_id", "due_month")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("total_amount").alias("billed"),
                 *[F.sum(F.least("total_amount", F.coalesce(f"by_{n}", R.zero_money()))).alias(f"by_{n}") for n in days])
            .select("property_id", "due_month", F.col("invoices").cast("bigint"), R.total("billed").alias("billed"),
                    *[F.when(F.date_add(month_end, n) <= R.as_date(as_of), R.total(f"by_{n}")).alias(f"by_{n}") for n in days]))


def usage_quantiles_by_building(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of electricity use per building and period.

    ``percentile_approx`` merges fixed-size sketches per map task, so a hot building
    costs no more memory than any other.
    """
    led = Ledger.of(spark, root)
    usage = (record_periods(led).where(F.col("electric_end_entered"))
             .select(F.col("property_id"), "period",
                     (F.col("electric_end") - F.col("electric_start")).alias("usage")))
    q = F.percentile_approx("usage", [0.5, 0.9], accuracy)
    return (usage.groupBy("property_id", "period")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
            .select("property_id", "period", F.col("records").cast("bigint"),
                    F.col("_q")[0].cast("decimal(12,2)").alias("p50"),
                    F.col("_q")[1].cast("decimal(12,2)").alias("p90")))


def approx_distinct_payers_by_month(spark: SparkSession, root: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct paying leases per building and +07:00 month.

    A DataSketches HLL sketch per group (``hll_sketch_agg``): it keeps exact hash
    coupons while a group is small and switches to a 2^14-register sketch (about 0.8%
    relative standard error) when large, so small buildings are counted exactly and
    large ones cheaply; sketches merge on the map side like any partial aggregate.
    """
    led = Ledger.of(spark, root)
    recs = led.monthly_room_records.select(F.col("id").alias("record_id"), "lease_id")
    inv = led.invoices.select(F.col("id").alias("invoice_id"), "record_id", "property_id")
    pay = (unique_payments(led.payments).join(inv, "invoice_id").join(recs, "record_id", "left")
           .withColumn("payer", F.coalesce("lease_id", "invoice_id"))
           .withColumn("month", R.business_month("paid_at")))
    return (pay.groupBy("property_id", "month")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("payer", lg_config_k)).cast("bigint").alias("payers"),
                 R.total(F.sum("amount")).alias("amount")))


# ---------------------------------------------------------------- per-invoice payment views

def payment_method_split(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice: transfer, cash and all-method totals of its posted payments."""
    led = Ledger.of(spark, root)
    pay = payment_totals(led.payments)
    inv = led.invoices.select(F.col("id").alias("invoice_id"))
    z = R.zero_money()
    return (inv.join(pay, "invoice_id", "left")
            .select("invoice_id", R.money(F.coalesce("pay_transfer", z)).alias("transfer"),
                    R.money(F.coalesce("pay_cash", z)).alias("cash"),
                    R.money(F.coalesce("pay_sum", z)).alias("total"),
                    F.coalesce("pay_count", F.lit(0)).cast("bigint").alias("payments"),
                    "last_paid_at"))


def paid_convention_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Invoices whose stored paid_amount disagrees with the sum of their payments."""
    led = Ledger.of(spark, root)
    pay = payment_totals(led.payments).select("invoice_id", "pay_sum")
    inv = led.invoices.withColumnRenamed("id", "invoice_id").join(pay, "invoice_id", "left")
    s = F.coalesce("pay_sum", R.zero_money())
    return (inv.withColumn("payments_sum", R.money(s))
            .where(F.col("paid_amount") != F.col("payments_sum"))
            .select("invoice_id", "status", "total_amount", "paid_amount", "payments_sum",
                    R.money(F.greatest("paid_amount", "payments_sum")).alias("effective_paid"),
                    R.money(F.col("paid_amount") - F.col("payments_sum")).alias("difference")))


# ---------------------------------------------------------------- dashboard

def dashboard(spark: SparkSession, root: str, as_of=AS_OF, period_from: str | None = "2026-01",
              period_to: str | None = PERIOD) -> DataFrame:
    """Per building: occupancy, billed/paid/debt over a period range, deposits, alerts."""
    led = Ledger.of(spark, root)
    props = led.properties.select(F.col("id").alias("property_id"))
    occ = (effective_room_status(led.rooms, led.leases, as_of).groupBy("property_id")
           .agg(F.count(F.lit(1)).alias("total"),
                F.count_if(F.col("effective_status") == "occupied").alias("occupied"),
                F.count_if(F.col("effective_status") == "vacant").alias("vacant")))
    recs = record_periods(led)
    if period_from:
        recs = recs.where(F.col("period") >= period_from)
    if period_to:
        recs = recs.where(F.col("period") <= period_to)
    inv = (live_invoices(led).select(F.col("id").alias("invoice_id"), "record_id", "property_id",
                                     "total_amount")
           .join(recs.select(F.col("id").alias("record_id")), "record_id"))
    inv = inv.join(payment_totals(led.payments, inv).select("invoice_id", "pay_sum"), "invoice_id", "left")
    paid = F.coalesce("pay_sum", R.zero_money())
    money = inv.groupBy("property_id").agg(
        F.sum("total_amount").alias("billed"), F.sum(paid).alias("paid"),
        F.sum(R.non_negative(F.col("total_amount") - paid)).alias("debt"))
    dep = deposit_frame(led.leases, as_of).groupBy("property_id").agg(
        *[F.sum(c).alias(c) for c in ("held", "refundable", "refunded", "forfeited")])
    day = R.as_date(as_of)
    lease_alerts = (current_leases(led.leases, as_of)
                    .where(F.datediff("end_date", day) <= R.ALERT_WINDOW_DAYS)
                    .groupBy("property_id").agg(F.count(F.lit(1)).alias("lease_alerts")))
    visa_alerts = (led.tenant_visas.where(F.col("status") == "active")
                   .where(F.datediff("expiry_date", day) <= R.ALERT_WINDOW_DAYS)
                   .groupBy("property_id").agg(F.count(F.lit(1)).alias("visa_alerts")))
    out = (props.join(occ, "property_id", "left").join(money, "property_id", "left")
           .join(dep, "property_id", "left").join(lease_alerts, "property_id", "left")
           .join(visa_alerts, "property_id", "left"))
    zero = F.lit(0)
    return out.select(
        "property_id",
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("total", "occupied", "vacant")],
        *[R.total(F.coalesce(c, zero)).alias(c)
          for c in ("billed", "paid", "debt", "held", "refundable", "refunded", "forfeited")],
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in ("lease_alerts", "visa_alerts")])


def report_csv_export(spark: SparkSession, root: str, period: str = PERIOD, as_of=AS_OF,
                      out: str | None = None) -> DataFrame:
    """The accrual report flattened for spreadsheets and written as UTF-8 CSV.

    Files go to ``out``, by default a new folder under the session's shared checkpoint folder.
    CSV has no array type, so the method list is joined into one text cell.
    """
    report = accrual_report(spark, root, period, as_of)
    flat = report.withColumn("methods", F.array_join("methods", ", "))
    write_report(flat, out or f"{checkpoint_root(spark)}/reports-{uuid.uuid4().hex}", period, fmt="csv")
    return flat


# ---------------------------------------------------------------- the same results stated in SQL

_PAY_SUMS = """
pay AS (SELECT invoice_id, sum(amount) AS pay_sum, max(paid_at) AS last_paid_at,
               sum(amount) FILTER (WHERE method = 'transfer') AS pay_transfer,
               sum(amount) FILTER (WHERE method = 'cash') AS pay_cash,
               count(*) AS pay_count, list_sort(list_distinct(list(method))) AS methods
        FROM (SELECT DISTINCT ON (id) * FROM payments) GROUP BY invoice_id)
"""

ACCRUAL_REPORT_SQL = """
WITH """ + _PAY_SUMS + """,
cur AS (SELECT DISTINCT ON (l.room_id) l.room_id, l.representative_tenant_id
        FROM leases l JOIN rooms r ON r.id = l.room_id
        WHERE l.status <> 'terminated' AND l.start_date <= DATE '2026-10-20' AND DATE '2026-10-20' <= l.end_date
        ORDER BY l.room_id, l.start_date DESC, l.created_at DESC, l.id DESC)
SELECT i.id AS invoice_id, i.property_id, m.room_id, t.full_name AS tenant_name, m.rent,
       CAST(greatest(0, m.electric_end - m.electric_start) * m.electric_rate AS DECIMAL(14,2)) AS electricity,
       CAST(greatest(0, m.water_end - m.water_start) * m.water_rate AS DECIMAL(14,2)) AS water,
       m.service_fee AS service, m.other_fee AS other, m.previous_debt, m.discount, i.total_amount,
       coalesce(p.pay_sum, 0) AS paid, greatest(0, i.total_amount - coalesce(p.pay_sum, 0)) AS debt,
       CASE WHEN coalesce(p.pay_sum, 0) <= 0 THEN 'unpaid' WHEN coalesce(p.pay_sum, 0) < i.total_amount THEN 'partial'
            ELSE 'paid' END AS status,
       p.last_paid_at, coalesce(p.methods, []) AS methods
FROM invoices i JOIN monthly_room_records m ON m.id = i.record_id
JOIN billing_periods b ON b.id = m.billing_period_id
LEFT JOIN pay p ON p.invoice_id = i.id
LEFT JOIN cur c ON c.room_id = m.room_id LEFT JOIN tenants t ON t.id = c.representative_tenant_id
WHERE i.status <> 'cancelled' AND b.period = '2026-09'
"""

CASH_REPORT_SQL = """
WITH p AS (SELECT * FROM (SELECT DISTINCT ON (id) * FROM payments)),
w AS (SELECT invoice_id,
             sum(amount) FILTER (WHERE paid_at >= TIMESTAMPTZ '2026-08-31 17:00:00+00'
                                   AND paid_at < TIMESTAMPTZ '2026-09-30 17:00:00+00') AS paid_in_month,
             sum(amount) AS paid_all,
             max(paid_at) FILTER (WHERE paid_at >= TIMESTAMPTZ '2026-08-31 17:00:00+00'
                                    AND paid_at < TIMESTAMPTZ '2026-09-30 17:00:00+00') AS last_paid_at,
             list_sort(list_distinct(list(method) FILTER (WHERE paid_at >= TIMESTAMPTZ '2026-08-31 17:00:00+00'
                                    AND paid_at < TIMESTAMPTZ '2026-09-30 17:00:00+00'))) AS methods
      FROM p GROUP BY invoice_id)
SELECT i.id AS invoice_id, i.property_id, i.total_amount, w.paid_in_month, w.paid_all,
       greatest(0, i.total_amount - w.paid_all) AS debt,
       CASE WHEN w.paid_all <= 0 THEN 'unpaid' WHEN w.paid_all < i.total_amount THEN 'partial' ELSE 'paid' END AS status,
       w.last_paid_at, w.methods
FROM invoices i JOIN w ON w.invoice_id = i.id
WHERE i.status <> 'cancelled' AND w.paid_in_month IS NOT NULL
  AND EXISTS (SELECT 1 FROM monthly_room_records m WHERE m.id = i.record_id)
"""

ACCRUAL_TREND_6M_SQL = """
WITH months AS (SELECT unnest(['2026-04', '2026-05', '2026-06', '2026-07', '2026-08', '2026-09']) AS period),
""" + _PAY_SUMS + """,
inv AS (SELECT i.property_id, b.period, i.total_amount, coalesce(p.pay_sum, 0) AS paid
        FROM invoices i JOIN monthly_room_records m ON m.id = i.record_id
        JOIN billing_periods b ON b.id = m.billing_period_id LEFT JOIN pay p ON p.invoice_id = i.id
        WHERE i.status <> 'cancelled')
SELECT pr.id AS property_id, mo.period, CAST(coalesce(sum(inv.total_amount), 0) AS DECIMAL(18,2)) AS total,
       CAST(coalesce(sum(inv.paid), 0) AS DECIMAL(18,2)) AS paid
FROM properties pr CROSS JOIN months mo
LEFT JOIN inv ON inv.property_id = pr.id AND inv.period = mo.period
GROUP BY pr.id, mo.period
"""

CASH_TREND_6M_SQL = """
WITH months AS (SELECT unnest(['2026-04', '2026-05', '2026-06', '2026-07', '2026-08', '2026-09']) AS period),
p AS (SELECT i.property_id, strftime(timezone('Asia/Ho_Chi_Minh', x.paid_at), '%Y-%m') AS period, x.amount
      FROM (SELECT DISTINCT ON (id) * FROM payments) x JOIN invoices i ON i.id = x.invoice_id
      WHERE i.status <> 'cancelled')
SELECT pr.id AS property_id, mo.period, CAST(0 AS DECIMAL(18,2)) AS total,
       CAST(coalesce(sum(p.amount), 0) AS DECIMAL(18,2)) AS paid
FROM properties pr CROSS JOIN months mo LEFT JOIN p ON p.property_id = pr.id AND p.period = mo.period
GROUP BY pr.id, mo.period
"""

COLLECTION_RATE_BY_BUILDING_SQL = """
WITH """ + _PAY_SUMS + """
SELECT i.property_id, b.period, count(*) AS invoices, sum(i.total_amount) AS billed,
       sum(coalesce(p.pay_sum, 0)) AS collected,
       CASE WHEN sum(i.total_amount) <> 0 THEN CAST(sum(coalesce(p.pay_sum, 0)) AS DOUBLE)
                                               / CAST(sum(i.total_amount) AS DOUBLE) END AS rate
FROM invoices i JOIN monthly_room_records m ON m.id = i.record_id
JOIN billing_periods b ON b.id = m.billing_period_id LEFT JOIN pay p ON p.invoice_id = i.id
WHERE i.status <> 'cancelled' GROUP BY i.property_id, b.period
"""

OVERDUE_AGING_SQL = """
WITH """ + _PAY_SUMS + """,
o AS (SELECT i.property_id,
             greatest(0, i.total_amount - greatest(i.paid_amount, coalesce(p.pay_sum, 0))) AS open,
             DATE '2026-10-20' - coalesce(i.due_date, m.due_date, i.coverage_start, CAST(i.issued_at AS DATE)) AS days
      FROM invoices i LEFT JOIN monthly_room_records m ON m.id = i.record_id LEFT JOIN pay p ON p.invoice_id = i.id
      WHERE i.status <> 'cancelled')
SELECT property_id,
       CASE WHEN days <= 0 THEN 'not_due' WHEN days <= 30 THEN 'd1_30' WHEN days <= 60 THEN 'd31_60'
            WHEN days <= 90 THEN 'd61_90' ELSE 'over_90' END AS bucket,
       count(*) AS invoices, sum(open) AS amount
FROM o WHERE open > 0 GROUP BY ALL
"""

PAYMENT_METHOD_SPLIT_SQL = """
WITH """ + _PAY_SUMS + """
SELECT i.id AS invoice_id, coalesce(p.pay_transfer, 0) AS transfer, coalesce(p.pay_cash, 0) AS cash,
       coalesce(p.pay_sum, 0) AS total, coalesce(p.pay_count, 0) AS payments, p.last_paid_at
FROM invoices i LEFT JOIN pay p ON p.invoice_id = i.id
"""

PAID_CONVENTION_RECONCILIATION_SQL = """
WITH """ + _PAY_SUMS + """
SELECT i.id AS invoice_id, i.status, i.total_amount, i.paid_amount, coalesce(p.pay_sum, 0) AS payments_sum,
       greatest(i.paid_amount, coalesce(p.pay_sum, 0)) AS effective_paid,
       i.paid_amount - coalesce(p.pay_sum, 0) AS difference
FROM invoices i LEFT JOIN pay p ON p.invoice_id = i.id
WHERE i.paid_amount <> coalesce(p.pay_sum, 0)
"""


DASHBOARD_SQL = """
WITH """ + _PAY_SUMS + """,
eff AS (SELECT r.property_id,
               CASE WHEN r.status IN ('maintenance', 'reserved') THEN r.status
                    WHEN EXISTS (SELECT 1 FROM leases l WHERE l.room_id = r.id AND l.status <> 'terminated'
                                 AND l.start_date <= DATE '2026-10-20' AND DATE '2026-10-20' <= l.end_date)
                    THEN 'occupied' ELSE 'vacant' END AS s FROM rooms r),
occ AS (SELECT property_id, count(*) AS total, count(*) FILTER (WHERE s = 'occupied') AS occupied,
               count(*) FILTER (WHERE s = 'vacant') AS vacant FROM eff GROUP BY property_id),
money AS (SELECT i.property_id, sum(i.total_amount) AS billed, sum(coalesce(p.pay_sum, 0)) AS paid,
                 sum(greatest(0, i.total_amount - coalesce(p.pay_sum, 0))) AS debt
          FROM invoices i JOIN monthly_room_records m ON m.id = i.record_id
          JOIN billing_periods b ON b.id = m.billing_period_id LEFT JOIN pay p ON p.invoice_id = i.id
          WHERE i.status <> 'cancelled' AND b.period >= '2026-01' AND b.period <= '2026-09'
          GROUP BY i.property_id),
dep AS (SELECT l.property_id,
               sum(CASE WHEN d.st = 'held' THEN d.amount ELSE 0 END) AS held,
               sum(CASE WHEN d.st = 'refundable' THEN d.amount - d.refunded ELSE 0 END) AS refundable,
               sum(d.refunded) AS refunded,
               sum(CASE WHEN d.st = 'forfeited' THEN d.amount ELSE 0 END) AS forfeited
        FROM leases l, LATERAL (SELECT
          CASE WHEN trim(l.deposit_status) IN ('refunded', 'forfeited', 'refundable') THEN trim(l.deposit_status)
               WHEN l.status = 'draft' OR (l.status <> 'terminated' AND l.start_date <= DATE '2026-10-20'
                                           AND DATE '2026-10-20' <= l.end_date) THEN 'held'
               WHEN l.status = 'terminated' THEN CASE WHEN l.ended_at < l.end_date THEN 'forfeited' ELSE 'refundable' END
               ELSE 'refundable' END AS st,
          greatest(0, l.deposit_amount) AS amount,
          least(greatest(0, l.deposit_amount), greatest(0, coalesce(l.deposit_refunded, 0))) AS refunded) d
        GROUP BY l.property_id),
la AS (SELECT property_id, count(*) AS n FROM leases WHERE status <> 'terminated' AND start_date <= DATE '2026-10-20'
         AND DATE '2026-10-20' <= end_date AND end_date - DATE '2026-10-20' <= 60 GROUP BY property_id),
va AS (SELECT property_id, count(*) AS n FROM tenant_visas WHERE status = 'active'
         AND expiry_date - DATE '2026-10-20' <= 60 GROUP BY property_id)
SELECT p.id AS property_id, coalesce(o.total, 0) AS total, coalesce(o.occupied, 0) AS occupied,
       coalesce(o.vacant, 0) AS vacant, coalesce(mo.billed, 0) AS billed, coalesce(mo.paid, 0) AS paid,
       coalesce(mo.debt, 0) AS debt, coalesce(d.held, 0) AS held, coalesce(d.refundable, 0) AS refundable,
       coalesce(d.refunded, 0) AS refunded, coalesce(d.forfeited, 0) AS forfeited,
       coalesce(la.n, 0) AS lease_alerts, coalesce(va.n, 0) AS visa_alerts
FROM properties p LEFT JOIN occ o ON o.property_id = p.id LEFT JOIN money mo ON mo.property_id = p.id
LEFT JOIN dep d ON d.property_id = p.id LEFT JOIN la ON la.property_id = p.id LEFT JOIN va ON va.property_id = p.id
"""
