"""Applying submitted meter readings to the monthly records of their rooms.

An accepted reading changes what later ones are judged by: the next month starts at the end it
entered, and a correction works on the record it wrote. Readings are therefore replayed in order
of arrival, but only within a room: joins first bring each reading its room, period, lease, cycle
and invoice, and each room its records, and then rooms are replayed side by side. Some records
name a lease of another room; such rooms are replayed together.
"""

from __future__ import annotations

import sys
import uuid
from decimal import ROUND_HALF_UP, Decimal

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.functions import rules as R
from leasebook.functions.components import connected_components
from leasebook.functions.plan import broadcast_if_small
from leasebook.functions.replay import known, replayed
from leasebook.operators.audits import change_log
from leasebook.operators.cycles import cycles_frame
from leasebook.operators.invoicing import deterministic_id
from leasebook.operators.reports import live_invoices
from leasebook.session import checkpoint_root
from leasebook.sources.ledger import Ledger
from leasebook.sources.stored import stored

# The replay runs in Python workers, which need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ZERO, CENT = Decimal("0.00"), Decimal("0.01")

# What a reading needs to know of the record it goes to, of the lease and of the building.
STATE = ["lease_id", "period_start", "period_end", "electric_start", "electric_end", "electric_end_entered", "electric_rate",
         "water_start", "water_end", "water_end_entered", "water_rate", "other_fee", "discount"]
FACTS = ["record_id", "new_record_id", "known_room", "paid", "new_lease_id", "tenant_id", "cycle_number", "cycle_start", "cycle_end", "due_date",
         "rent", "service_fee", "initial_reading", "building_rate", "building_water_rate", "invoice_id"]
SUBMITTED = ["new_electric_end", "new_water_end", "new_other_fee", "new_discount"]
RESULT = """reading_id string, created_at timestamp, reason string, record_id string, is_new boolean, lease_id string, tenant_id string,
cycle_number int, period_start date, period_end date, due_date date, rent decimal(14,2), service_fee decimal(14,2),
electric_start decimal(12,2), electric_start_confirmed boolean, electric_end decimal(12,2), electric_end_entered boolean,
electric_rate decimal(12,2), water_start decimal(12,2), water_end decimal(12,2), water_end_entered boolean, water_rate decimal(12,2),
other_fee decimal(14,2), discount decimal(14,2), total_amount decimal(14,2), invoice_id string"""


def chosen_cycles(leases: DataFrame, readings: DataFrame) -> DataFrame:
    """The lease to bill, with its cycle, for the room and period of each reading."""
    periods = readings.where(R.is_period_text("period")).agg(F.min("period"), F.max("period")).first()
    cycles = cycles_frame(leases.join(readings.select("room_id"), "room_id", "left_semi"), periods[0] or "2000-01", periods[1] or "2000-01")
    return R.top_by(cycles, ["room_id", "period"], ["cycle_start", "created_at", "lease_id"],
                    ["lease_id", "cycle_number", "cycle_start", "cycle_end", "due_date"]).withColumnRenamed("lease_id", "new_lease_id")


def reading_facts(led: Ledger) -> DataFrame:
    """Each submitted reading with all that doesn't depend on other readings."""
    readings = led.ledger_requests.where(F.col("request_type") == "reading").dropDuplicates(["id"]).select(
        F.col("id").alias("reading_id"), "property_id", "room_id", "period", "created_at", F.col("electric_end").alias("new_electric_end"),
        F.col("water_end").alias("new_water_end"), F.col("other_fee").alias("new_other_fee"), F.col("discount").alias("new_discount"))
    rooms = led.rooms.select(F.col("id").alias("room_id"), "property_id", F.lit(True).alias("known_room"))
    periods = led.billing_periods.groupBy("property_id", "period").agg(F.min("id").alias("billing_period_id"))
    records = R.top_by(led.monthly_room_records, ["billing_period_id", "room_id"], ["updated_at", "id"], ["id"]).withColumnRenamed("id", "record_id")
    leases = led.leases.select(F.col("id").alias("new_lease_id"), F.col("monthly_rent").alias("rent"), F.col("service_water_fee").alias("service_fee"),
                               F.col("initial_electricity_reading").alias("initial_reading"), F.col("representative_tenant_id").alias("tenant_id"))
    buildings = broadcast_if_small(led.properties.select(F.col("id").alias("property_id"), F.col("electric_rate").alias("building_rate"),
                                                         F.col("water_rate").alias("building_water_rate")))
    invoices = R.top_by(live_invoices(led), ["record_id"], ["issued_at", "created_at", "id"], ["id", "paid_amount", "status"]).select(
        "record_id", F.col("id").alias("invoice_id"), ((F.col("paid_amount") > 0) | F.col("status").isin("partial", "paid")).alias("paid"))
    period_id = F.coalesce("billing_period_id", deterministic_id("property_id", "period"))
    return (readings.join(rooms, ["room_id", "property_id"], "left").join(periods, ["property_id", "period"], "left")
            .join(records, ["billing_period_id", "room_id"], "left").join(chosen_cycles(led.leases, readings), ["room_id", "period"], "left")
            .join(leases, "new_lease_id", "left").join(buildings, "property_id", "left").join(invoices, "record_id", "left")
            .withColumn("billing_period_id", period_id).withColumn("new_record_id", deterministic_id("billing_period_id", "room_id")))


def replay_rows(led: Ledger, facts: DataFrame) -> DataFrame:
    """Readings and the records they depend on, with the group of rooms in which each is replayed.

    A reading depends on the record it goes to and on those of the lease it is billed to.
    """
    records = led.monthly_room_records.select(F.col("id").alias("record_id"), "room_id", *STATE, "created_at")
    read = facts.select(F.coalesce("record_id", "new_record_id").alias("record_id"), F.lit(True).alias("read")).distinct()
    billed = facts.select(F.col("new_lease_id").alias("lease_id"), F.lit(True).alias("billed")).distinct()
    leases = led.leases.select(F.col("id").alias("lease_id"), F.col("room_id").alias("lease_room")).join(billed, "lease_id", "left")
    needed = stored(records.join(leases, "lease_id", "left").join(read, "record_id", "left").where("read or billed")
                    .withColumn("lease_room", F.coalesce("lease_room", "room_id")).drop("billed"), "records-for-readings")
    links = needed.where("read and lease_room <> room_id").select(F.col("room_id").alias("a"), F.col("lease_room").alias("b"))
    groups = connected_components(links).select(F.col("node").alias("room"), F.col("component").alias("group"))

    def grouped(rows: DataFrame, room: str) -> DataFrame:
        return rows.join(groups, F.col(room) == F.col("room"), "left").withColumn("group", F.coalesce("group", room)).drop("room")

    # A record also goes to the room of its lease. A group may get it twice, which changes nothing.
    both = grouped(needed.withColumn("at", F.explode(F.array_distinct(F.array("room_id", "lease_room")))), "at").drop("at", "read", "room_id", "lease_room")
    asked = grouped(facts, "room_id").select("group", "reading_id", "created_at", *FACTS, *SUBMITTED)
    return both.unionByName(asked, allowMissingColumns=True)


class Rooms:
    """The records of a group of rooms, as the readings so far have left them."""

    def __init__(self):
        self.records: dict[str, dict] = {}

    def take(self, row) -> dict | None:
        """Apply a reading, or learn of a record, which come before all readings."""
        if known(row.reading_id):
            return self.apply(row)
        self.records[row.record_id] = {c: getattr(row, c) for c in ("record_id", "created_at", *STATE)}
        return None

    def start_reading(self, reading, record_id: str) -> tuple[Decimal, bool]:
        """Where the meter starts in the reading's cycle, and whether that is confirmed: at the end of the lease's record before."""
        earlier = [r for r in self.records.values() if r["lease_id"] == reading.new_lease_id and r["record_id"] != record_id
                   and known(r["period_end"]) and r["period_end"] < reading.cycle_start]
        last = max(earlier, key=lambda r: (known(r["period_start"]), r["period_start"], r["created_at"], r["record_id"]), default=None)
        if last and last["electric_end_entered"]:
            return last["electric_end"], True
        if reading.cycle_number == 1 and known(reading.initial_reading):
            return reading.initial_reading, True
        return ZERO, False

    def apply(self, reading) -> dict:
        """Judge a reading; if it is accepted, its record changes."""
        record_id = reading.record_id if known(reading.record_id) else reading.new_record_id
        old = self.records.get(record_id, {})

        def value(submitted, column: str, default=ZERO):
            return submitted if known(submitted) else old.get(column, default)

        def refused(reason: str) -> dict:
            return {"reading_id": reading.reading_id, "created_at": reading.created_at, "reason": reason}

        if not known(reading.known_room):
            return refused("unknown_room")
        if known(reading.paid) and reading.paid:
            return refused("paid")
        if not known(reading.new_lease_id):
            return refused("no_cycle")
        start, confirmed = self.start_reading(reading, record_id)
        entered = known(reading.new_electric_end) or bool(old.get("electric_end_entered"))
        water_entered = known(reading.new_water_end) or bool(old.get("water_end_entered"))
        water_start = old.get("water_start", ZERO)
        end = value(reading.new_electric_end, "electric_end") if entered else start
        water_end = value(reading.new_water_end, "water_end") if water_entered else water_start
        if reading.cycle_number > 1 and entered and not confirmed:
            return refused("start_unconfirmed")
        if end < start or water_end < water_start:
            return refused("end_below_start")
        new = {"record_id": record_id, "lease_id": reading.new_lease_id, "period_start": reading.cycle_start, "period_end": reading.cycle_end,
               "electric_start": start, "electric_end": end, "electric_end_entered": entered, "water_start": water_start, "water_end": water_end,
               "water_end_entered": water_entered, "electric_rate": old.get("electric_rate", reading.building_rate),
               "water_rate": old.get("water_rate", reading.building_water_rate), "other_fee": value(reading.new_other_fee, "other_fee"),
               "discount": value(reading.new_discount, "discount"), "created_at": old.get("created_at", reading.created_at)}
        self.records[record_id] = new
        usage = [((new[f"{m}_end"] - new[f"{m}_start"]) * new[f"{m}_rate"]).quantize(CENT, ROUND_HALF_UP) for m in ("electric", "water")]
        total = max(ZERO, reading.rent + sum(usage) + reading.service_fee + new["other_fee"] - new["discount"])
        return new | {"reading_id": reading.reading_id, "created_at": reading.created_at, "is_new": not known(reading.record_id),
                      "electric_start_confirmed": confirmed, "total_amount": total} | {
            c: getattr(reading, c) for c in ("tenant_id", "cycle_number", "due_date", "rent", "service_fee", "invoice_id")}


def judged_readings(led: Ledger, facts: DataFrame) -> DataFrame:
    """Every reading with its reason for refusal, or the record as it left it."""
    records_first = F.col("reading_id").isNotNull()
    return replayed(replay_rows(led, facts), [records_first, "created_at", "reading_id"], Rooms, RESULT)


def apply_readings(led: Ledger, out: str) -> Ledger:
    """Apply all submitted readings under the new folder ``out``; returns the ledger afterwards.

    Creates missing billing periods, writes changed and new records and the new totals of their
    unpaid invoices, with a change log, and lists rejected readings with their reason.
    """
    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{out}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{out}/{name}")

    facts = written(reading_facts(led), "reading_facts")
    judged = written(judged_readings(led, facts), "judged_readings")
    written(judged.where("reason is not null").select("reading_id", "reason"), "rejected_readings")
    accepted = judged.where("reason is null")
    last = accepted.groupBy("record_id").agg(F.max_by("reading_id", F.struct("created_at", "reading_id")).alias("reading_id"))
    places = facts.select("reading_id", "property_id", "room_id", "billing_period_id", "period")
    final = written(accepted.join(last.select("reading_id"), "reading_id", "left_semi").join(places, "reading_id"), "last_readings")

    known_periods = led.billing_periods.select(F.col("id").alias("billing_period_id"))
    opened = final.join(known_periods, "billing_period_id", "left_anti").groupBy(F.col("billing_period_id").alias("id"), "property_id", "period").agg(
        F.min("created_at").alias("created_at")).withColumn("status", F.lit("open"))
    records = final.withColumnsRenamed({"record_id": "id", "created_at": "updated_at"}).drop("reading_id", "reason", "period", "total_amount", "invoice_id")
    stored = led.monthly_room_records.select("id", "created_at", "previous_debt")
    records = records.join(stored, "id", "left").withColumn("created_at", F.coalesce("created_at", "updated_at")).withColumn(
        "previous_debt", F.coalesce("previous_debt", R.zero_money())).drop("is_new")
    totals = final.where("invoice_id is not null").select(F.col("invoice_id").alias("id"), "total_amount")
    after = (led.with_changes("billing_periods", opened, f"{out}/billing_periods").with_changes("monthly_room_records", records, f"{out}/records")
             .with_changes("invoices", totals, f"{out}/invoices"))
    written(change_log(led, after, "reading.apply"), "change_log")
    return after


def meter_reading_apply(spark: SparkSession, root: str) -> DataFrame:
    """Apply all submitted readings and return what became of each.

    The ledger afterwards is written to a new folder under the shared checkpoint folder. A
    record that a reading created has no ``record_id`` here.
    """
    out = f"{checkpoint_root(spark)}/readings-{uuid.uuid4().hex}"
    apply_readings(Ledger.of(spark, root), out)
    return spark.read.schema(RESULT).parquet(f"{out}/judged_readings").select(
        "reading_id", "reason", F.when(~F.col("is_new"), F.col("record_id")).alias("record_id"), "lease_id", "electric_start", "electric_end",
        "total_amount", "invoice_id")
