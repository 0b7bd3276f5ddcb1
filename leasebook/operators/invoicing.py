"""Charges, invoice items, invoice generation and issue rules, legacy bills, sheet import.

Every rule that the ledger applies one request at a time is applied here to all
requests at once: validations become an ordered ``when`` chain whose first failing
rule names the reason, and writes become new versions of the affected tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasebook.functions import rules as R
from leasebook.functions.plan import broadcast_if_small, rank_within
from leasebook.operators.cycles import previous_month_records, with_carried_debt
from leasebook.operators.reports import PERIOD, live_invoices, record_periods
from leasebook.schemas import QUANTITY, RATE, READING
from leasebook.session import checkpoint_root
from leasebook.sources.ledger import Ledger, payment_totals, update_by_key
from leasebook.sources.stored import new_folder, stored

# The eight invoice item types, in display order.
ITEM_TYPES = ("rent", "electricity", "water", "service_fee", "other_fee", "previous_debt",
              "discount", "adjustment")
# Items an issue request carries when the caller names none.
DEFAULT_ISSUE_ITEMS = ("rent", "electricity", "water", "service_fee", "previous_debt", "discount")
INVOICE_TYPES = ("rent_advance", "utility", "final_settlement", "adjustment", "combined")


def _usage(end, start) -> F.Column:
    return R.non_negative(F.col(end) - F.col(start))


# ---------------------------------------------------------------- record totals and items

def record_total(spark: SparkSession, root: str) -> DataFrame:
    """Amount due of each record by the workbench rule (debt only on calendar records)."""
    recs = Ledger.of(spark, root).monthly_room_records
    electric = R.money((F.col("electric_end") - F.col("electric_start")) * F.col("electric_rate"))
    water = R.money((F.col("water_end") - F.col("water_start")) * F.col("water_rate"))
    opening = F.when(F.col("cycle_number").isNull(), F.col("previous_debt")).otherwise(R.zero_money())
    out = recs.select(F.col("id").alias("record_id"), electric.alias("electric"), water.alias("water"),
                      R.money(opening).alias("opening_debt"), "rent", "service_fee", "other_fee", "discount")
    tot = (F.col("rent") + F.col("electric") + F.col("water") + F.col("service_fee")
           + F.col("other_fee") + F.col("opening_debt") - F.col("discount"))
    return out.select("record_id", "electric", "water", "opening_debt",
                      R.money(R.non_negative(tot)).alias("total"))


def record_item_array() -> F.Column:
    """The eight line items of the record in the current row, as one array column."""
    e_qty = _usage("electric_end", "electric_start")
    w_qty = _usage("water_end", "water_start")
    one = F.lit(1)
    disc = -F.col("discount")
    rows = [
        ("rent", one, F.col("rent"), F.col("rent"), None, None),
        ("electricity", e_qty, F.col("electric_rate"), e_qty * F.col("electric_rate"),
         F.col("electric_start"), F.col("electric_end")),
        ("water", w_qty, F.col("water_rate"), w_qty * F.col("water_rate"),
         F.col("water_start"), F.col("water_end")),
        ("service_fee", one, F.col("service_fee"), F.col("service_fee"), None, None),
        ("other_fee", one, F.col("other_fee"), F.col("other_fee"), None, None),
        ("previous_debt", one, F.col("previous_debt"), F.col("previous_debt"), None, None),
        ("discount", one, disc, disc, None, None),
        ("adjustment", one, F.lit(0), F.lit(0), None, None),
    ]
    return F.array(*[F.struct(F.lit(t).alias("item_type"), q.cast(QUANTITY).alias("quantity"),
                              R.money(u).alias("unit_price"), R.money(a).alias("amount"),
                              (ms if ms is not None else F.lit(None)).cast(READING).alias("meta_start"),
                              (me if me is not None else F.lit(None)).cast(READING).alias("meta_end"))
                     for t, q, u, a, ms, me in rows])


def items_of_records(recs: DataFrame, key: str = "record_id") -> DataFrame:
    """All eight line items of each record (array + ``inline`` unpivot, no shuffle)."""
    return recs.select(F.col(key), F.inline(record_item_array()))


def charge_itemisation(spark: SparkSession, root: str) -> DataFrame:
    """Each monthly record as its eight invoice line items."""
    recs = Ledger.of(spark, root).monthly_room_records.withColumnRenamed("id", "record_id")
    return items_of_records(recs)


def item_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Line items for existing invoices, electricity/water only for sane readings."""
    led = Ledger.of(spark, root)
    recs = led.monthly_room_records.withColumnRenamed("id", "record_id")
    inv = led.invoices.select(F.col("id").alias("invoice_id"), "record_id")
    joined = inv.join(recs, "record_id")
    items = joined.select("invoice_id",
                          (F.col("electric_end") >= F.col("electric_start")).alias("_e_ok"),
                          (F.col("water_end") >= F.col("water_start")).alias("_w_ok"),
                          F.inline(record_item_array()))
    sane = (F.when(F.col("item_type") == "electricity", F.col("_e_ok"))
            .when(F.col("item_type") == "water", F.col("_w_ok"))
            .when(F.col("item_type") == "discount", F.col("amount") != 0)
            .when(F.col("item_type") == "adjustment", F.lit(False))
            .otherwise(F.lit(True)))
    return items.where(sane).select("invoice_id", "item_type", "quantity", "unit_price", "amount")


def insert_absent_items(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    """Items to insert: candidates whose (invoice_id, item_type) is not present yet."""
    return candidates.join(existing.select("invoice_id", "item_type"), ["invoice_id", "item_type"],
                           "left_anti")


# ---------------------------------------------------------------- legacy bills

def legacy_bills(led: Ledger) -> DataFrame:
    """The legacy single-building bill view of every record."""
    rooms = led.rooms.select(F.col("id").alias("room_id"), F.trim("room_number").alias("room"))
    return (record_periods_left(led).join(rooms, "room_id", "left")
            .select(F.col("id").alias("record_id"), "period", "room", "rent",
                    F.col("service_fee").alias("service"),
                    F.col("electric_start").alias("meter_start"),
                    F.col("electric_end").alias("meter_end"), "electric_rate", "previous_debt",
                    "updated_at"))


def record_periods_left(led: Ledger) -> DataFrame:
    """Records with their period text (null when the billing period is missing)."""
    bp = broadcast_if_small(led.billing_periods.select(
        F.col("id").alias("billing_period_id"), "period"))
    return led.monthly_room_records.join(bp, "billing_period_id", "left")


def legacy_bill_listing(spark: SparkSession, root: str) -> DataFrame:
    """Legacy bill view of every record: usage, electricity, subtotal and payable."""
    bills = legacy_bills(Ledger.of(spark, root))
    usage = _usage("meter_end", "meter_start")
    electric = R.money(usage * F.col("electric_rate"))
    return (bills.select("record_id", "period", "room", usage.cast(READING).alias("usage"),
                         electric.alias("electric"), "rent", "service", "previous_debt")
            .select("record_id", "period", "room", "usage", "electric",
                    R.money(F.col("rent") + F.col("service") + F.col("electric")).alias("subtotal"),
                    R.money(F.col("rent") + F.col("service") + F.col("electric")
                            + F.col("previous_debt")).alias("payable")))


def legacy_bill_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Validate legacy bill writes; the last valid write per (period, room) is kept."""
    bills = legacy_bills(Ledger.of(spark, root))
    amounts = ["rent", "service", "meter_start", "meter_end", "electric_rate", "previous_debt"]
    negative = F.lit(False)
    for c in amounts:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    reason = (F.when(~F.coalesce(R.is_period_text("period"), F.lit(False)), F.lit("bad_period"))
              .when(F.coalesce(F.length("room"), F.lit(0)).between(1, 30) == F.lit(False), F.lit("bad_room"))
              .when(negative, F.lit("negative"))
              .when(F.col("meter_end") < F.col("meter_start"), F.lit("meter_back")))
    checked = bills.withColumn("reason", reason)
    rate = F.when(F.col("electric_rate") == 0, F.lit(R.DEFAULT_ELECTRIC_RATE).cast(RATE)) \
        .otherwise(F.col("electric_rate"))
    valid = checked.where(F.col("reason").isNull()).withColumn("electric_rate", rate)
    winners = R.top_by(valid, ["period", "room"], ["updated_at", "record_id"],
                       ["record_id", "electric_rate"])
    kept = winners.select("record_id", "period", "room", "electric_rate",
                          F.lit("kept").alias("status"), F.lit(None).cast("string").alias("reason"))
    rejected = checked.where(F.col("reason").isNotNull()).select(
        "record_id", "period", "room", "electric_rate", F.lit("rejected").alias("status"), "reason")
    return kept.unionByName(rejected)


def meter_import_check(spark: SparkSession, root: str, period: str = PERIOD) -> DataFrame:
    """Usage, electricity amount and total due of each record of a period."""
    led = Ledger.of(spark, root)
    rooms = led.rooms.select(F.col("id").alias("room_id"), "room_number")
    recs = record_periods(led).where(F.col("period") == period).join(rooms, "room_id", "left")
    usage = F.col("electric_end") - F.col("electric_start")
    electric = R.money(usage * F.col("electric_rate"))
    trimmed = F.trim("room_number")
    return (recs.select(F.col("id").alias("record_id"), "room_number", usage.cast(READING).alias("usage"),
                        electric.alias("electric_amount"), "rent", "service_fee", "other_fee",
                        "previous_debt", "discount",
                        F.when(R.digits_only(trimmed), trimmed.try_cast("int")).alias("room_sort"))
            .select("record_id", "room_number", "usage", "electric_amount",
                    R.money(F.col("rent") + F.col("electric_amount") + F.col("service_fee")
                            + F.col("other_fee") + F.col("previous_debt") - F.col("discount"))
                    .alias("total_due"), "room_sort"))


# ---------------------------------------------------------------- invoice views and rules

def invoice_listing(spark: SparkSession, root: str, period: str = PERIOD) -> DataFrame:
    """Non-cancelled invoices of a period with room, tenant and payment split, natural order."""
    led = Ledger.of(spark, root)
    recs = record_periods(led).where(F.col("period") == period).select(
        F.col("id").alias("record_id"), "room_id", "tenant_id")
    rooms = led.rooms.select(F.col("id").alias("room_id"), "room_number")
    names = led.tenants.select(F.col("id").alias("tenant_id"), F.col("full_name").alias("tenant_name"))
    z = R.zero_money()
    inv = live_invoices(led).withColumnRenamed("id", "invoice_id").join(recs, "record_id")
    pay = payment_totals(led.payments, inv)
    inv = (inv.join(rooms, "room_id", "left").join(names, "tenant_id", "left")
           .join(pay, "invoice_id", "left"))
    rows = inv.select(
        "invoice_id", "property_id", "room_number", "tenant_name", "total_amount",
        R.money(F.coalesce("pay_transfer", z)).alias("transfer"),
        R.money(F.coalesce("pay_cash", z)).alias("cash"),
        R.money(F.coalesce("pay_sum", z)).alias("paid_total"), "status", "invoice_number")
    order = [R.blank_last("room_number"), R.natural_key("room_number"),
             F.col("invoice_number").isNull(), F.coalesce("invoice_number", F.lit("")), F.col("invoice_id")]
    ranked = rank_within(rows, "property_id", order, "room_rank")
    return ranked.select("invoice_id", "property_id", "room_number", "tenant_name", "total_amount", "transfer",
                         "cash", "paid_total", "status", "room_rank")


def invoice_cancellation_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each invoice may be cancelled: not cancelled yet and carrying no payment."""
    inv = Ledger.of(spark, root).invoices
    verdict = (F.when(F.col("status") == "cancelled", F.lit("already_cancelled"))
               .when((F.col("paid_amount") > 0) | F.col("status").isin("partial", "paid"),
                     F.lit("has_payment"))
               .otherwise(F.lit("ok")))
    return inv.select(F.col("id").alias("invoice_id"), verdict.alias("verdict"))


def deterministic_id(*cols) -> F.Column:
    """uuid-shaped id derived from key columns, so reruns produce the same ids."""
    parts = [F.coalesce(R.col(c).cast("string"), F.lit("")) for c in cols]
    h = F.sha2(F.concat_ws("\u0001", *parts), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def monthly_invoice_generation(spark: SparkSession, root: str, period: str = PERIOD) -> DataFrame:
    """Bulk invoice generation for one period across all buildings.

    Calendar-month records take their opening debt and start reading from the
    previous calendar period's record (unchanged when that record or its invoices
    are missing). Paid invoices are skipped, unpaid ones updated, missing ones created.
    """
    led = Ledger.of(spark, root)
    # Everything below looks only at the invoices of these records and of the ones before them: a small part, so it is set apart once.
    recs = stored(previous_month_records(led, period), "records-to-bill")
    billed = recs.select(F.explode(F.array("id", "prev_record_id")).alias("record_id"))
    led = led.with_version("invoices", led.invoices.join(billed, "record_id", "left_semi"), new_folder(spark, "invoices-of-records"))
    recs = with_carried_debt(led, recs)
    refresh = F.col("cycle_number").isNull() & F.col("carried_debt").isNotNull()
    recs = (recs.withColumn("previous_debt", F.when(refresh, R.money("carried_debt")).otherwise(F.col("previous_debt")))
            .withColumn("electric_start", F.when(refresh, F.col("prev_electric_end")).otherwise(F.col("electric_start"))))
    opening = F.when(F.col("cycle_number").isNull(), F.col("previous_debt")).otherwise(R.zero_money())
    total = R.money(R.non_negative(
        F.col("rent") + (F.col("electric_end") - F.col("electric_start")) * F.col("electric_rate")
        + (F.col("water_end") - F.col("water_start")) * F.col("water_rate")
        + F.col("service_fee") + F.col("other_fee") + opening - F.col("discount")))
    wanted = recs.select(F.col("id").alias("record_id"))
    existing = R.top_by(live_invoices(led).join(wanted, "record_id", "left_semi"),
                        ["record_id"], ["created_at", "id"], ["id", "status"]).select(
        F.col("record_id").alias("id"), F.col("id").alias("existing_id"), F.col("status").alias("existing_status"))
    before = led.invoices.join(wanted, "record_id", "left_semi").groupBy(F.col("record_id").alias("id")).agg(F.count(F.lit(1)).alias("_before"))
    props = broadcast_if_small(led.properties.select(F.col("id").alias("_pid"), "property_code"))
    rooms = led.rooms.select(F.col("id").alias("room_id"), "room_number")
    out = (recs.join(existing, "id", "left").join(before, "id", "left").withColumn("_before", F.coalesce("_before", F.lit(0)))
           .join(props, F.coalesce(F.col("property_id"), F.col("period_property_id")) == F.col("_pid"), "left")
           .join(rooms, "room_id", "left"))
    action = (F.when(F.col("existing_status") == "paid", F.lit("skipped"))
              .when(F.col("existing_id").isNotNull(), F.lit("updated"))
              .otherwise(F.lit("created")))
    number = F.concat_ws("-", F.col("property_code"), F.lit(period.replace("-", "")),
                         F.upper(F.trim("room_number")))
    return out.select(
        F.col("id").alias("record_id"), action.alias("action"),
        F.coalesce("existing_id", F.when(F.col("_before") == 0, deterministic_id("id", F.lit(period)))
                   .otherwise(deterministic_id("id", F.lit(period), "_before"))).alias("invoice_id"),
        number.alias("invoice_number"), total.alias("total_amount"),
        R.money("previous_debt").alias("previous_debt"),
        F.col("electric_start").cast(READING).alias("electric_start"))


def generation_counts(generated: DataFrame) -> DataFrame:
    """Counts per action as the generator reports them: count = updated + created."""
    return generated.agg(
        (F.count_if(F.col("action") == "updated") + F.count_if(F.col("action") == "created")).alias("count"),
        F.count_if(F.col("action") == "skipped").alias("skipped"),
        F.count_if(F.col("action") == "updated").alias("updated"))


def locked_period_records(led: Ledger, period: str) -> DataFrame:
    """Records of ``period`` whose billing period is locked (writes there are refused)."""
    return record_periods(led).where((F.col("period") == period) & (F.col("period_status") == "locked")) \
        .select(F.col("id").alias("record_id"))


# ---------------------------------------------------------------- issue rules

def default_issue_requests(led: Ledger, period: str = PERIOD, invoice_type: str = "combined") -> DataFrame:
    """One issue request per record of a period, with the items its kind of record may bill.

    Contract cycles carry no debt from before, and the first one no electricity.
    """
    recs = record_periods(led).where(F.col("period") == period)
    items = F.filter(F.array(*[F.lit(i) for i in DEFAULT_ISSUE_ITEMS]), lambda item: ~F.coalesce(
        (F.col("cycle_number").isNotNull() & (item == "previous_debt"))
        | ((F.col("cycle_number") == 1) & (item == "electricity")), F.lit(False)))
    return recs.select(F.coalesce("property_id", "period_property_id").alias("property_id"),
                       F.lit(period).alias("period"), "room_id",
                       F.lit(invoice_type).alias("invoice_type"),
                       items.alias("items"),
                       F.lit(None).cast("date").alias("due_date"),
                       F.lit(None).cast("date").alias("coverage_start"),
                       F.lit(None).cast("date").alias("coverage_end"))


def issue_verdicts(led: Ledger, requests: DataFrame) -> DataFrame:
    """Judge issue requests; the first failing rule gives ``reason``.

    Passing requests either reuse the latest non-cancelled unpaid invoice of the same
    type or create a new number ``CODE-YYYYMM-ROOM-XXXXXX`` (suffix derived from the request
    and the number of invoices issued before, so reruns agree and numbers never repeat).
    """
    bp = led.billing_periods.select(F.col("id").alias("billing_period_id"), F.col("property_id").alias("_bp_prop"),
                                    F.col("period").alias("_bp_period"))
    req = requests.withColumn("_req", F.sha2(F.to_json(F.struct(*requests.columns)), 256))
    req = req.join(bp, (F.col("property_id") == F.col("_bp_prop")) & (F.col("period") == F.col("_bp_period")), "left")
    recs = led.monthly_room_records.select(
        F.col("id").alias("record_id"), F.col("billing_period_id").alias("_rbp"),
        F.col("property_id").alias("_rprop"), F.col("room_id").alias("_rroom"), "cycle_number",
        "electric_start_confirmed", "electric_end_entered", "water_end_entered", "period_start",
        "period_end", F.col("due_date").alias("record_due"), "rent", "electric_start", "electric_end",
        "electric_rate", "water_start", "water_end", "water_rate", "service_fee", "other_fee",
        "previous_debt", "discount")
    req = req.join(recs, (F.col("billing_period_id") == F.col("_rbp")) & (F.col("property_id") == F.col("_rprop"))
                   & (F.col("room_id") == F.col("_rroom")), "left")
    rooms = led.rooms.select(F.col("id").alias("_room"), F.col("property_id").alias("_room_prop"), "room_number")
    props = led.properties.select(F.col("id").alias("_prop"), "property_code")
    req = (req.join(rooms, (F.col("room_id") == F.col("_room")) & (F.col("property_id") == F.col("_room_prop")), "left")
           .join(props, F.col("property_id") == F.col("_prop"), "left"))
    def has(item: str) -> F.Column:
        return F.coalesce(F.array_contains("items", item), F.lit(False))

    cov_start = F.when(F.col("coverage_start").isNull() & has("rent"),
                       F.coalesce("period_start", R.period_first_day("period"))).otherwise(F.col("coverage_start"))
    cov_end = F.when(F.col("coverage_start").isNull() & has("rent"),
                     F.coalesce("period_end", F.last_day(F.coalesce("period_start", R.period_first_day("period"))))
                     ).otherwise(F.col("coverage_end"))
    req = req.withColumn("cov_start", cov_start).withColumn("cov_end", cov_end)
    paid_rent = (led.invoices.where(F.col("invoice_type").isin("rent_advance", "combined")
                                    & (F.col("status") != "cancelled") & (F.col("paid_amount") > 0)
                                    & F.col("coverage_start").isNotNull() & F.col("coverage_end").isNotNull())
                 .select(F.col("record_id").alias("_prid"), F.col("coverage_start").alias("_ps"),
                         F.col("coverage_end").alias("_pe")))
    overlap = (req.join(paid_rent, (F.col("record_id") == F.col("_prid")) & (F.col("_ps") <= F.col("cov_end"))
                        & (F.col("cov_start") <= F.col("_pe")))
               .select("_req").distinct().withColumn("_overlap", F.lit(True)))
    req = req.join(overlap, "_req", "left")
    amounts = {
        "electricity": _usage("electric_end", "electric_start") * F.col("electric_rate"),
        "water": _usage("water_end", "water_start") * F.col("water_rate"),
        "rent": F.col("rent"), "service_fee": F.col("service_fee"), "other_fee": F.col("other_fee"),
        "previous_debt": F.col("previous_debt"), "discount": -F.col("discount")}
    total = F.lit(0).cast("decimal(24,4)")
    for item, amount in amounts.items():
        total = total + F.when(has(item), F.coalesce(amount, F.lit(0))).otherwise(F.lit(0))
    req = req.withColumn("total", R.money(R.non_negative(total)))
    bad_item = F.exists("items", lambda i: ~i.isin(*ITEM_TYPES))
    reason = (F.when(~F.col("invoice_type").isin(*INVOICE_TYPES), F.lit("bad_type"))
              .when(F.coalesce(F.size("items"), F.lit(0)) <= 0, F.lit("no_items"))
              .when(F.col("billing_period_id").isNull(), F.lit("no_period"))
              .when(F.col("record_id").isNull(), F.lit("no_record"))
              .when(F.col("cycle_number").isNotNull() & has("previous_debt"), F.lit("debt_on_cycle"))
              .when((F.col("cycle_number") == 1) & has("electricity"), F.lit("electricity_in_first_cycle"))
              .when(has("electricity") & ~F.col("electric_start_confirmed"), F.lit("start_unconfirmed"))
              .when(has("electricity") & ~F.col("electric_end_entered"), F.lit("end_not_entered"))
              .when(has("water") & ~F.col("water_end_entered"), F.lit("water_not_entered"))
              .when((F.col("cov_start").isNotNull() | F.col("cov_end").isNotNull())
                    & (F.col("cov_start").isNull() | F.col("cov_end").isNull()
                       | (F.col("cov_end") < F.col("cov_start"))), F.lit("bad_coverage"))
              .when(F.col("room_number").isNull() | F.col("property_code").isNull(), F.lit("no_room_or_property"))
              .when(has("rent") & F.coalesce("_overlap", F.lit(False)), F.lit("overlaps_paid_rent"))
              .when(bad_item, F.lit("bad_item"))
              .when(F.col("total") <= 0, F.lit("total_not_positive")))
    req = req.withColumn("reason", reason)
    latest = R.top_by(led.invoices.where(F.col("status") != "cancelled"), ["record_id", "invoice_type"],
                      ["issued_at", "id"], ["id", "paid_amount", "invoice_number"]).select(
        F.col("record_id").alias("_lrid"), F.col("invoice_type").alias("_ltype"),
        F.col("id").alias("reuse_id"), F.col("paid_amount").alias("_lpaid"),
        F.col("invoice_number").alias("reuse_number"))
    req = req.join(latest, (F.col("record_id") == F.col("_lrid")) & (F.col("invoice_type") == F.col("_ltype")), "left")
    reuse = F.col("reuse_id").isNotNull() & (F.col("_lpaid") <= 0)
    before = led.invoices.groupBy(F.col("record_id").alias("_brid"), F.col("invoice_type").alias("_btype")).agg(
        F.count(F.lit(1)).alias("_before"))
    req = (req.join(before, (F.col("record_id") == F.col("_brid")) & (F.col("invoice_type") == F.col("_btype")), "left")
           .withColumn("_before", F.coalesce("_before", F.lit(0))))
    suffix = F.upper(F.substring(F.sha2(F.concat_ws("|", "record_id", "invoice_type", "period", "_before"), 256), 1, 6))
    new_number = F.concat_ws("-", F.col("property_code"), F.regexp_replace("period", "-", ""),
                             F.col("room_number"), suffix)
    given = [c for c in ("request_id", "created_at") if c in requests.columns]
    return req.select(
        *given, "property_id", "period", "room_id", "invoice_type", "items", "record_id", "cov_start", "cov_end",
        F.coalesce("due_date", "record_due").alias("due_date"), "reason",
        F.when(F.col("reason").isNotNull(), F.lit("rejected"))
        .when(reuse, F.lit("reuse")).otherwise(F.lit("create")).alias("action"),
        F.when(F.col("reason").isNull(), F.when(reuse, F.col("reuse_id"))
               .otherwise(deterministic_id("record_id", "invoice_type", "period", "_before"))).alias("invoice_id"),
        F.when(F.col("reason").isNull(), F.coalesce(F.when(reuse, F.col("reuse_number")), new_number))
        .alias("invoice_number"),
        F.when(F.col("reason").isNull(), F.col("total")).alias("total_amount"),
        "rent", "electric_start", "electric_end", "electric_rate", "water_start", "water_end", "water_rate",
        "service_fee", "other_fee", "previous_debt", "discount")


def invoice_issue_verdicts(spark: SparkSession, root: str, period: str = PERIOD) -> DataFrame:
    """Verdict of a default issue request for every record of a period."""
    led = Ledger.of(spark, root)
    v = issue_verdicts(led, default_issue_requests(led, period))
    return v.select("property_id", "period", "room_id", "invoice_type", "record_id", "reason", "action",
                    "invoice_id", "invoice_number", "total_amount")


def submitted_issue_requests(led: Ledger) -> DataFrame:
    """The requests to issue an invoice that were submitted, each id once."""
    return led.ledger_requests.where("request_type = 'invoice'").dropDuplicates(["id"]).select(
        F.col("id").alias("request_id"), "created_at", "property_id", "period", "room_id", "invoice_type",
        F.array_distinct("item_types").alias("items"), "due_date", "coverage_start", "coverage_end")


def issue_in_order(led: Ledger, requests: DataFrame, out: str) -> Ledger:
    """Issue submitted requests so that each meets the invoices of earlier ones for its room and period.

    The first request of every room and period forms the first round, the second ones the next, and
    so on: there are as many rounds as one room has requests for a month. Verdicts of all rounds are
    under ``out``/round=*/verdicts.
    """
    order = Window.partitionBy("property_id", "period", "room_id").orderBy("created_at", "request_id")
    requests.withColumn("round", F.row_number().over(order)).write.mode("errorifexists").parquet(f"{out}/requests")
    dealt = led.spark.read.parquet(f"{out}/requests")
    for number in range(1, (dealt.agg(F.max("round")).first()[0] or 0) + 1):
        led = issue_invoices(led, dealt.where(F.col("round") == number).drop("round"), f"{out}/round={number}")
    return led


def invoice_issue(spark: SparkSession, root: str) -> DataFrame:
    """Issue all submitted invoice requests: verdict, invoice number, total and the requested line items of each.

    The ledger afterwards is written to a new folder under the shared checkpoint folder.
    """
    led, out = Ledger.of(spark, root), f"{checkpoint_root(spark)}/invoice-requests-{uuid.uuid4().hex}"
    issue_in_order(led, submitted_issue_requests(led), out)
    lines = F.when(F.col("reason").isNull(),
                   F.filter(record_item_array(), lambda it: F.array_contains(F.col("items"), it["item_type"])))
    return spark.read.option("basePath", out).parquet(f"{out}/round=*/verdicts").select(
        "request_id", "property_id", "period", "room_id", "record_id", "invoice_type", "reason", "action",
        "invoice_id", "invoice_number", "total_amount", lines.alias("lines"))


def issue_invoices(led: Ledger, requests: DataFrame, out: str, issued_at: str | None = None) -> Ledger:
    """Write what passing requests issue under ``out``: new or changed invoices, and their items.

    New invoices are issued at ``issued_at``, or else when their request was created.

    A reused invoice keeps its number, if it has one, and takes the new total, dates and items. Returns the
    ledger with the next version of the invoices.
    """
    verdicts = f"{out}/verdicts"
    issue_verdicts(led, requests).write.mode("errorifexists").parquet(verdicts)
    passed = led.spark.read.parquet(verdicts).where(F.col("reason").isNull())
    at = F.lit(issued_at).cast("timestamp") if issued_at else F.col("created_at")
    changes = passed.select(F.col("invoice_id").alias("id"), at.alias("issued_at"), "action", "record_id", "property_id", "invoice_number", "invoice_type",
                            F.col("cov_start").alias("coverage_start"), F.col("cov_end").alias("coverage_end"), "due_date", "total_amount")
    created = changes.where(F.col("action") == "create").drop("action").withColumns({
        "created_at": F.col("issued_at"), "paid_amount": R.zero_money(), "status": F.lit("unpaid")})
    reused = changes.where(F.col("action") == "reuse").select("id", "invoice_number", "coverage_start", "coverage_end", "due_date", "total_amount")
    items = passed.select("invoice_id", "items", F.explode(record_item_array()).alias("item"))
    (items.where(F.array_contains("items", F.col("item.item_type"))).select("invoice_id", "item.*")
     .write.mode("errorifexists").parquet(f"{out}/invoice_items"))
    # a reused invoice keeps its number and dates where the request brings none
    reused = update_by_key(led.invoices.join(reused.select("id"), "id", "left_semi"), reused)
    return led.with_changes("invoices", reused.unionByName(created, allowMissingColumns=True), f"{out}/invoices")


# ---------------------------------------------------------------- the same results stated in SQL

RECORD_TOTAL_SQL = """
WITH x AS (SELECT id, CAST((electric_end - electric_start) * electric_rate AS DECIMAL(14,2)) AS electric,
                  CAST((water_end - water_start) * water_rate AS DECIMAL(14,2)) AS water,
                  CASE WHEN cycle_number IS NULL THEN previous_debt ELSE 0 END AS opening_debt,
                  rent, service_fee, other_fee, discount FROM monthly_room_records)
SELECT id AS record_id, electric, water, opening_debt,
       greatest(0, rent + electric + water + service_fee + other_fee + opening_debt - discount) AS total
FROM x
"""

CHARGE_ITEMISATION_SQL = """
SELECT id AS record_id, t.item_type, CAST(t.q AS DECIMAL(14,3)) AS quantity, CAST(t.u AS DECIMAL(14,2)) AS unit_price,
       CAST(t.a AS DECIMAL(14,2)) AS amount, CAST(t.ms AS DECIMAL(12,2)) AS meta_start,
       CAST(t.me AS DECIMAL(12,2)) AS meta_end
FROM monthly_room_records m,
LATERAL (VALUES
  ('rent', 1, m.rent, m.rent, NULL, NULL),
  ('electricity', greatest(0, m.electric_end - m.electric_start), m.electric_rate,
   greatest(0, m.electric_end - m.electric_start) * m.electric_rate, m.electric_start, m.electric_end),
  ('water', greatest(0, m.water_end - m.water_start), m.water_rate,
   greatest(0, m.water_end - m.water_start) * m.water_rate, m.water_start, m.water_end),
  ('service_fee', 1, m.service_fee, m.service_fee, NULL, NULL),
  ('other_fee', 1, m.other_fee, m.other_fee, NULL, NULL),
  ('previous_debt', 1, m.previous_debt, m.previous_debt, NULL, NULL),
  ('discount', 1, -m.discount, -m.discount, NULL, NULL),
  ('adjustment', 1, 0, 0, NULL, NULL)) t(item_type, q, u, a, ms, me)
"""

LEGACY_BILL_LISTING_SQL = """
SELECT m.id AS record_id, b.period, trim(r.room_number) AS room,
       CAST(greatest(0, m.electric_end - m.electric_start) AS DECIMAL(12,2)) AS usage,
       CAST(greatest(0, m.electric_end - m.electric_start) * m.electric_rate AS DECIMAL(14,2)) AS electric,
       m.rent + m.service_fee + CAST(greatest(0, m.electric_end - m.electric_start) * m.electric_rate AS DECIMAL(14,2))
         AS subtotal,
       m.rent + m.service_fee + CAST(greatest(0, m.electric_end - m.electric_start) * m.electric_rate AS DECIMAL(14,2))
         + m.previous_debt AS payable
FROM monthly_room_records m LEFT JOIN billing_periods b ON b.id = m.billing_period_id
LEFT JOIN rooms r ON r.id = m.room_id
"""

METER_IMPORT_CHECK_SQL = """
SELECT m.id AS record_id, r.room_number, m.electric_end - m.electric_start AS usage,
       CAST((m.electric_end - m.electric_start) * m.electric_rate AS DECIMAL(14,2)) AS electric_amount,
       m.rent + CAST((m.electric_end - m.electric_start) * m.electric_rate AS DECIMAL(14,2)) + m.service_fee
         + m.other_fee + m.previous_debt - m.discount AS total_due,
       CASE WHEN regexp_full_match(trim(r.room_number), '[0-9]+') THEN CAST(trim(r.room_number) AS INTEGER) END
         AS room_sort
FROM monthly_room_records m JOIN billing_periods b ON b.id = m.billing_period_id
LEFT JOIN rooms r ON r.id = m.room_id
WHERE b.period = '2026-09'
"""

INVOICE_CANCELLATION_CHECK_SQL = """
SELECT id AS invoice_id,
       CASE WHEN status = 'cancelled' THEN 'already_cancelled'
            WHEN paid_amount > 0 OR status IN ('partial', 'paid') THEN 'has_payment' ELSE 'ok' END AS verdict
FROM invoices
"""

INVOICE_LISTING_SQL = """
WITH pay AS (SELECT invoice_id, sum(amount) AS s, sum(amount) FILTER (WHERE method = 'transfer') AS tr,
                    sum(amount) FILTER (WHERE method = 'cash') AS ca
             FROM (SELECT DISTINCT ON (id) * FROM payments) GROUP BY invoice_id),
x AS (SELECT i.id AS invoice_id, i.property_id, r.room_number, t.full_name AS tenant_name, i.total_amount,
             coalesce(p.tr, 0) AS transfer, coalesce(p.ca, 0) AS cash, coalesce(p.s, 0) AS paid_total, i.status,
             i.invoice_number,
             CASE WHEN coalesce(trim(r.room_number), '') = '' THEN 1 ELSE 0 END AS blank,
             list_transform(regexp_extract_all(lower(trim(r.room_number)), '(\\d+|\\D+)'),
               lambda t: CASE WHEN regexp_matches(t, '^\\d')
                         THEN lpad(CAST(length(coalesce(nullif(ltrim(t, '0'), ''), '0')) AS VARCHAR), 3, '0')
                              || coalesce(nullif(ltrim(t, '0'), ''), '0')
                         ELSE t END) AS nk
      FROM invoices i JOIN monthly_room_records m ON m.id = i.record_id
      JOIN billing_periods b ON b.id = m.billing_period_id
      LEFT JOIN rooms r ON r.id = m.room_id LEFT JOIN tenants t ON t.id = m.tenant_id
      LEFT JOIN pay p ON p.invoice_id = i.id
      WHERE i.status <> 'cancelled' AND b.period = '2026-09')
SELECT invoice_id, property_id, room_number, tenant_name, total_amount, transfer, cash, paid_total, status,
       CAST(row_number() OVER (PARTITION BY property_id ORDER BY blank, array_to_string(nk, ''), invoice_number,
                               invoice_id) AS INTEGER) AS room_rank
FROM x
"""

MONTHLY_INVOICE_GENERATION_SQL = """
WITH pay AS (SELECT invoice_id, sum(amount) AS s FROM (SELECT DISTINCT ON (id) * FROM payments) GROUP BY invoice_id),
debt AS (SELECT i.record_id, sum(greatest(0, i.total_amount - greatest(i.paid_amount, coalesce(p.s, 0)))) AS d
         FROM invoices i LEFT JOIN pay p ON p.invoice_id = i.id WHERE i.status <> 'cancelled' GROUP BY i.record_id),
rp AS (SELECT m.*, b.period, b.property_id AS bp_property FROM monthly_room_records m
       JOIN billing_periods b ON b.id = m.billing_period_id),
prev AS (SELECT DISTINCT ON (room_id) room_id, id, electric_end FROM rp WHERE period = '2026-08'
         ORDER BY room_id, updated_at DESC, id DESC),
cur AS (SELECT r.*, pv.electric_end AS prev_end, debt.d AS carried,
               r.cycle_number IS NULL AND debt.d IS NOT NULL AS refresh
        FROM rp r LEFT JOIN prev pv ON pv.room_id = r.room_id LEFT JOIN debt ON debt.record_id = pv.id
        WHERE r.period = '2026-09'),
adj AS (SELECT *, CASE WHEN refresh THEN CAST(carried AS DECIMAL(14,2)) ELSE previous_debt END AS new_debt,
               CASE WHEN refresh THEN prev_end ELSE electric_start END AS new_start FROM cur),
ex AS (SELECT DISTINCT ON (record_id) record_id, id, status FROM invoices WHERE status <> 'cancelled'
       ORDER BY record_id, created_at DESC, id DESC)
SELECT a.id AS record_id,
       CASE WHEN ex.status = 'paid' THEN 'skipped' WHEN ex.id IS NOT NULL THEN 'updated' ELSE 'created' END AS action,
       coalesce(ex.id, concat_ws('-', substr(h.h, 1, 8), substr(h.h, 9, 4), substr(h.h, 13, 4), substr(h.h, 17, 4),
                                 substr(h.h, 21, 12))) AS invoice_id,
       concat_ws('-', p.property_code, '202609', upper(trim(r.room_number))) AS invoice_number,
       CAST(greatest(0, a.rent + (a.electric_end - a.new_start) * a.electric_rate + (a.water_end - a.water_start) * a.water_rate
            + a.service_fee + a.other_fee + CASE WHEN a.cycle_number IS NULL THEN a.new_debt ELSE 0 END - a.discount)
            AS DECIMAL(14,2)) AS total_amount,
       a.new_debt AS previous_debt, a.new_start AS electric_start
FROM adj a LEFT JOIN ex ON ex.record_id = a.id, LATERAL (
  SELECT sha256(a.id || chr(1) || '2026-09' || CASE WHEN count(*) > 0 THEN chr(1) || count(*) ELSE '' END) AS h
  FROM invoices b WHERE b.record_id = a.id) h
LEFT JOIN properties p ON p.id = coalesce(a.property_id, a.bp_property) LEFT JOIN rooms r ON r.id = a.room_id
"""

LEGACY_BILL_UPSERT_SQL = """
WITH b AS (SELECT m.id AS record_id, bp.period, trim(r.room_number) AS room, m.rent, m.service_fee AS service,
                  m.electric_start AS meter_start, m.electric_end AS meter_end, m.electric_rate, m.previous_debt,
                  m.updated_at
           FROM monthly_room_records m LEFT JOIN billing_periods bp ON bp.id = m.billing_period_id
           LEFT JOIN rooms r ON r.id = m.room_id),
v AS (SELECT *, CASE WHEN NOT coalesce(regexp_full_match(period, '\\d{4}-(0[1-9]|1[0-2])'), false) THEN 'bad_period'
                     WHEN coalesce(length(room), 0) NOT BETWEEN 1 AND 30 THEN 'bad_room'
                     WHEN rent < 0 OR service < 0 OR meter_start < 0 OR meter_end < 0 OR electric_rate < 0
                          OR previous_debt < 0 THEN 'negative'
                     WHEN meter_end < meter_start THEN 'meter_back' END AS reason FROM b)
SELECT record_id, period, room, rate AS electric_rate, 'kept' AS status, NULL AS reason FROM (
  SELECT *, CASE WHEN electric_rate = 0 THEN CAST(4000 AS DECIMAL(12,2)) ELSE electric_rate END AS rate,
         row_number() OVER (PARTITION BY period, room ORDER BY updated_at DESC, record_id DESC) AS rn
  FROM v WHERE reason IS NULL) WHERE rn = 1
UNION ALL
SELECT record_id, period, room, electric_rate, 'rejected', reason FROM v WHERE reason IS NOT NULL
"""

ITEM_BACKFILL_SQL = """
SELECT i.id AS invoice_id, t.item_type, CAST(t.q AS DECIMAL(14,3)) AS quantity, CAST(t.u AS DECIMAL(14,2)) AS unit_price,
       CAST(t.a AS DECIMAL(14,2)) AS amount
FROM invoices i JOIN monthly_room_records m ON m.id = i.record_id,
LATERAL (VALUES
  ('rent', 1, m.rent, m.rent, true),
  ('electricity', m.electric_end - m.electric_start, m.electric_rate, (m.electric_end - m.electric_start) * m.electric_rate,
   m.electric_end >= m.electric_start),
  ('water', m.water_end - m.water_start, m.water_rate, (m.water_end - m.water_start) * m.water_rate,
   m.water_end >= m.water_start),
  ('service_fee', 1, m.service_fee, m.service_fee, true),
  ('other_fee', 1, m.other_fee, m.other_fee, true),
  ('previous_debt', 1, m.previous_debt, m.previous_debt, true),
  ('discount', 1, -m.discount, -m.discount, m.discount <> 0)) t(item_type, q, u, a, keep)
WHERE t.keep
"""


def mark_legacy_bills_paid(bills: DataFrame, paid_ids: DataFrame, paid: bool = True) -> DataFrame:
    """The legacy bill table with the paid flag set on the given bill ids (next version)."""
    flag = paid_ids.select(F.col("id").alias("_pid")).distinct().withColumn("_flag", F.lit(paid))
    return (bills.join(flag, bills.id == flag._pid, "left")
            .withColumn("paid", F.coalesce("_flag", "paid")).drop("_pid", "_flag"))


def delete_legacy_bills(bills: DataFrame, ids: DataFrame) -> DataFrame:
    """The legacy bill table without the given bill ids (next version)."""
    return bills.join(ids.select("id").distinct(), "id", "left_anti")


# ---------------------------------------------------------------- apply steps

def generation_changes(led: Ledger, generated: DataFrame, period: str, issued_at: F.Column | None = None) -> dict[str, DataFrame]:
    """New and changed rows of invoices and records after bulk generation for ``period``.

    ``generated`` comes from ``monthly_invoice_generation``. Records of a locked billing period
    are refused: they stay as they are, and no invoice is written. Updated invoices get the new
    total; created ones are unpaid, issued at ``issued_at`` or else at the start of the next business
    month; calendar records get the refreshed opening debt and start reading.
    """
    made = generated.join(locked_period_records(led, period), "record_id", "left_anti")
    if issued_at is None:
        issued_at, _ = R.business_month_bounds(R.shift_period(period, 1))
    recs = record_periods(led).select(
        F.col("id").alias("record_id"), F.coalesce("property_id", "period_property_id").alias("property_id"), "due_date",
        F.col("period_start").alias("coverage_start"), F.col("period_end").alias("coverage_end"))
    updated = made.where(F.col("action") == "updated").select(F.col("invoice_id").alias("id"), "total_amount")
    created = made.where(F.col("action") == "created").join(recs, "record_id").select(
        F.col("invoice_id").alias("id"), "record_id", "property_id", "invoice_number", F.lit("combined").alias("invoice_type"),
        "coverage_start", "coverage_end", issued_at.alias("issued_at"), "due_date", "total_amount", R.zero_money().alias("paid_amount"),
        F.lit("unpaid").alias("status"), issued_at.alias("created_at"))
    refreshed = made.where(F.col("action") != "skipped").select(F.col("record_id").alias("id"), "previous_debt", "electric_start")
    return {"invoices": led.invoices.drop("total_amount").join(updated, "id").unionByName(created, allowMissingColumns=True),
            "monthly_room_records": led.monthly_room_records.drop("previous_debt", "electric_start").join(refreshed, "id")}


def apply_invoice_generation(led: Ledger, period: str = PERIOD) -> dict[str, DataFrame]:
    """Next versions of invoices and records after bulk generation for ``period``, and the counts per action."""
    generated = monthly_invoice_generation(led.spark, led, period)
    changes = generation_changes(led, generated, period)
    tables = {name: getattr(led, name).join(rows.select("id"), "id", "left_anti").unionByName(rows) for name, rows in changes.items()}
    return tables | {"counts": generation_counts(generated.join(locked_period_records(led, period), "record_id", "left_anti"))}
