"""Lease, room, occupant and visa operators.

All run over the whole portfolio at once. "Current" has two flavours that must not be
unified: the workbench rule (drafts inside their dates count) and the audit rule
(drafts and terminated leases excluded).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasebook.functions import rules as R
from leasebook.functions.plan import rank_within
from leasebook.schemas import MONEY
from leasebook.sources.ledger import Ledger

AS_OF = "2026-10-20"
FIRST_MONTH, LAST_MONTH = "2025-01", "2026-12"


# ---------------------------------------------------------------- shared building blocks

def current_leases(leases: DataFrame, as_of=AS_OF, exclude_draft: bool = False) -> DataFrame:
    """Leases current on ``as_of`` by the workbench rule (or the audit rule)."""
    return leases.where(R.lease_is_current("status", "start_date", "end_date", as_of, exclude_draft))


def current_lease_by_room(leases: DataFrame, rooms: DataFrame, as_of=AS_OF,
                          exclude_draft: bool = False) -> DataFrame:
    """Per room, the current lease with the latest start, then created, then id.

    Returns ``room_id, property_id`` (of the room) and the chosen lease's columns
    prefixed by nothing, plus ``candidates`` (how many leases were current).
    """
    cur = current_leases(leases, as_of, exclude_draft).alias("l").join(
        rooms.select(F.col("id").alias("room_id"), F.col("property_id").alias("room_property_id")),
        "room_id")
    payload = ["id", "representative_tenant_id", "monthly_rent", "service_water_fee"]
    packed = F.struct(F.col("start_date"), F.col("created_at"), F.col("id"),
                      F.struct(*payload).alias("row"))
    return (cur.groupBy("room_property_id", "room_id")
            .agg(F.max(packed).alias("top"), F.count(F.lit(1)).alias("candidates"))
            .select(F.col("room_id"), F.col("room_property_id").alias("property_id"),
                    F.col("top.row.id").alias("lease_id"),
                    F.col("top.row.representative_tenant_id").alias("representative_tenant_id"),
                    F.col("top.row.monthly_rent").alias("monthly_rent"),
                    F.col("top.row.service_water_fee").alias("service_water_fee"),
                    F.col("candidates")))


def rooms_with_current_lease(leases: DataFrame, as_of=AS_OF) -> DataFrame:
    """Distinct room ids holding a current lease (workbench rule)."""
    return current_leases(leases, as_of).select("room_id").distinct()


def effective_room_status(rooms: DataFrame, leases: DataFrame, as_of=AS_OF) -> DataFrame:
    """Rooms with ``effective_status``: maintenance/reserved kept, else occupied or vacant."""
    occupied = rooms_with_current_lease(leases, as_of).withColumn("_occ", F.lit(True))
    return (rooms.join(occupied, rooms.id == occupied.room_id, "left")
            .select(rooms["*"],
                    F.when(F.col("status").isin("maintenance", "reserved"), F.col("status"))
                    .when(F.col("_occ"), F.lit("occupied"))
                    .otherwise(F.lit("vacant")).alias("effective_status")))


def tenant_lease_links(leases: DataFrame, lease_tenants: DataFrame) -> DataFrame:
    """A tenant's leases: bridge rows (with move-in) union representative links.

    One row per (tenant_id, lease_id); the bridge's move-in wins when both exist.
    """
    bridge = (lease_tenants.where(F.col("tenant_id").isNotNull())
              .groupBy("tenant_id", "lease_id")
              .agg(F.min("move_in_date").alias("move_in_date"))
              .withColumn("_bridge", F.lit(1)))
    reps = (leases.where(F.col("representative_tenant_id").isNotNull())
            .select(F.col("representative_tenant_id").alias("tenant_id"),
                    F.col("id").alias("lease_id"),
                    F.lit(None).cast("date").alias("move_in_date"), F.lit(0).alias("_bridge")))
    return (bridge.unionByName(reps).groupBy("tenant_id", "lease_id")
            .agg(F.max(F.struct("_bridge", "move_in_date")).alias("_m"))
            .select("tenant_id", "lease_id", F.col("_m.move_in_date").alias("move_in_date")))


# ---------------------------------------------------------------- queries

def lease_effective_status(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Each lease's status on a day: terminated, active within its dates, else expired."""
    l = Ledger.of(spark, root).leases
    eff = R.effective_lease_status("status", "start_date", "end_date", as_of)
    return l.select(F.col("id").alias("lease_id"), F.col("status").alias("stored_status"),
                    eff.alias("effective_status"), (eff == "active").alias("is_current"))


def current_lease_per_room(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """The audit rule's current lease of every room, with the number of candidates."""
    led = Ledger.of(spark, root)
    cur = current_lease_by_room(led.leases, led.rooms, as_of, exclude_draft=True)
    return cur.select("room_id", "lease_id", "representative_tenant_id", "monthly_rent",
                      "service_water_fee", "candidates")


def room_effective_status(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Each room's stored and effective status on a day."""
    led = Ledger.of(spark, root)
    return effective_room_status(led.rooms, led.leases, as_of).select(
        F.col("id").alias("room_id"), F.col("status").alias("stored_status"), "effective_status")


def room_status_sync(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Status corrections to write: vacant to occupied and occupied to vacant only."""
    led = Ledger.of(spark, root)
    eff = effective_room_status(led.rooms, led.leases, as_of)
    return (eff.where(((F.col("status") == "vacant") & (F.col("effective_status") == "occupied"))
                      | ((F.col("status") == "occupied") & (F.col("effective_status") == "vacant")))
            .select(F.col("id").alias("room_id"), F.col("status").alias("from_status"),
                    F.col("effective_status").alias("to_status")))


def apply_room_status_sync(rooms: DataFrame, changes: DataFrame) -> DataFrame:
    """The rooms table with corrected statuses (write it as a new table version)."""
    ch = changes.select(F.col("room_id").alias("_rid"), "to_status")
    return (rooms.join(ch, rooms.id == ch._rid, "left")
            .withColumn("status", F.coalesce("to_status", "status"))
            .drop("_rid", "to_status"))


def occupancy_kpi(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Per building: total rooms, occupied and vacant by effective status."""
    led = Ledger.of(spark, root)
    eff = effective_room_status(led.rooms, led.leases, as_of)
    counts = eff.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("effective_status") == "occupied").alias("occupied"),
        F.count_if(F.col("effective_status") == "vacant").alias("vacant"))
    props = led.properties.select(F.col("id").alias("property_id"))
    return (props.join(counts, "property_id", "left")
            .select("property_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                     for c in ("total", "occupied", "vacant")]))


def room_listing_actual_rent(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Rooms with the rent of their current lease and natural-order rank per building."""
    led = Ledger.of(spark, root)
    rooms = led.rooms
    cur = current_lease_by_room(led.leases, rooms, as_of).select(
        F.col("room_id").alias("_rid"), "lease_id", F.col("monthly_rent").alias("actual_rent"))
    rows = (rooms.join(cur, rooms.id == cur._rid, "left")
            .select(F.col("id").alias("room_id"), "property_id", "room_number", "base_rent",
                    "lease_id", "actual_rent"))
    order = [R.blank_last("room_number"), R.natural_key("room_number"), F.col("room_id")]
    return rank_within(rows, "property_id", order, "room_rank")


def lease_expiry_alerts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Current leases ending within the alert window, with days left and level."""
    led = Ledger.of(spark, root)
    cur = current_leases(led.leases, as_of)
    rooms = led.rooms.select(F.col("id").alias("_rid"), "room_number")
    days = F.datediff(F.col("end_date"), R.as_date(as_of))
    return (cur.withColumn("days_left", days)
            .where(F.col("days_left") <= R.ALERT_WINDOW_DAYS)
            .join(rooms, F.col("room_id") == F.col("_rid"), "left")
            .select(F.col("id").alias("lease_id"), "room_id", "room_number", "end_date",
                    F.col("days_left").cast("int"), R.alert_level("days_left").alias("level")))


def visa_expiry_alerts(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Active visas expiring within the window, with the rooms their tenant rents now."""
    led = Ledger.of(spark, root)
    visas = (led.tenant_visas.where(F.col("status") == "active")
             .withColumn("days_left", F.datediff("expiry_date", R.as_date(as_of)))
             .where(F.col("days_left") <= R.ALERT_WINDOW_DAYS))
    links = tenant_lease_links(led.leases, led.lease_tenants)
    cur = current_leases(led.leases, as_of).select(F.col("id").alias("lease_id"), "room_id")
    rooms = led.rooms.select(F.col("id").alias("room_id"),
                             F.trim("room_number").alias("room_number"))
    tenant_rooms = (links.join(cur, "lease_id").join(rooms, "room_id")
                    .select("tenant_id", "room_number").distinct()
                    .groupBy("tenant_id")
                    .agg(F.sort_array(F.collect_list(F.struct(R.natural_key("room_number").alias("k"),
                                                              F.col("room_number").alias("n"))))
                         .alias("_rooms"))
                    .select("tenant_id", F.array_join(F.col("_rooms.n"), ", ").alias("rooms")))
    tenants = led.tenants.select(F.col("id").alias("tenant_id"), "full_name")
    return (visas.join(tenants, "tenant_id", "left").join(tenant_rooms, "tenant_id", "left")
            .select(F.col("id").alias("visa_id"), "tenant_id", "full_name", "expiry_date",
                    F.col("days_left").cast("int"), R.alert_level("days_left").alias("level"),
                    "rooms"))


def visa_lease_match(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """For each visa, the overlapping lease of its tenant, current leases first.

    The range predicate rides on the equi key ``tenant_id`` so Spark plans a hash or
    sort-merge join per tenant, never a nested loop over all leases.
    """
    led = Ledger.of(spark, root)
    visas = led.tenant_visas
    links = tenant_lease_links(led.leases, led.lease_tenants).select("tenant_id", "lease_id")
    leases = led.leases.select(
        F.col("id").alias("lease_id"), "room_id", "start_date", "end_date", "created_at",
        R.lease_is_current("status", "start_date", "end_date", as_of).alias("is_current"))
    cand = links.join(leases, "lease_id")
    v = visas.select(F.col("id").alias("visa_id"), "tenant_id", "issued_date", "expiry_date")
    overlap = ((F.col("issued_date").isNull() | (F.col("issued_date") <= F.col("end_date")))
               & (F.col("start_date") <= F.col("expiry_date")))
    hits = v.join(cand, "tenant_id").where(overlap)
    packed = F.struct(F.col("is_current"), F.col("start_date"), F.col("created_at"),
                      F.col("lease_id"), F.col("room_id"))
    best = (hits.groupBy("visa_id")
            .agg(F.max(packed).alias("_b"), F.count(F.lit(1)).alias("overlapping")))
    return (v.join(best, "visa_id", "left")
            .select("visa_id", "tenant_id", F.col("_b.lease_id").alias("lease_id"),
                    F.col("_b.room_id").alias("room_id"),
                    F.coalesce("overlapping", F.lit(0)).cast("bigint").alias("overlapping")))


def deposit_frame(leases: DataFrame, as_of=AS_OF) -> DataFrame:
    """Deposit state and buckets of every lease (display rule)."""
    status = R.deposit_status("deposit_status", "status", "start_date", "end_date", "ended_at", as_of)
    amount = F.greatest(F.lit(0).cast(MONEY), F.col("deposit_amount"))
    refunded = F.least(F.col("_amount"),
                       F.greatest(F.lit(0).cast(MONEY), F.coalesce("deposit_refunded", R.zero_money())))
    zero = R.zero_money()
    return (leases.withColumn("_status", status).withColumn("_amount", amount)
            .withColumn("_refunded", refunded)
            .select(F.col("id").alias("lease_id"), "property_id",
                    F.col("_status").alias("status"), R.money("_amount").alias("amount"),
                    F.when(F.col("_status") == "held", F.col("_amount")).otherwise(zero).cast(MONEY).alias("held"),
                    F.when(F.col("_status") == "refundable", F.col("_amount") - F.col("_refunded"))
                    .otherwise(zero).cast(MONEY).alias("refundable"),
                    R.money("_refunded").alias("refunded"),
                    F.when(F.col("_status") == "forfeited", F.col("_amount")).otherwise(zero).cast(MONEY).alias("forfeited")))


def deposit_summary(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Deposit state and buckets of every lease."""
    return deposit_frame(Ledger.of(spark, root).leases, as_of)


def deposit_refund_check(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Verdict on refunding what is left of each deposit."""
    l = Ledger.of(spark, root).leases
    status = R.deposit_status("deposit_status", "status", "start_date", "end_date", "ended_at", as_of)
    amount = R.money(F.col("deposit_amount") - F.coalesce("deposit_refunded", R.zero_money()))
    verdict = (F.when(F.col("status") != "refundable", F.lit("not_refundable"))
               .when(F.col("amount") > F.col("deposit_amount"), F.lit("too_large"))
               .when((F.col("amount") <= 0) & (F.col("deposit_amount") > 0), F.lit("not_positive"))
               .otherwise(F.lit("ok")))
    return (l.select(F.col("id").alias("lease_id"), status.alias("status"), amount.alias("amount"),
                     "deposit_amount")
            .select("lease_id", "status", "amount", verdict.alias("verdict")))


def early_termination_check(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Whether each lease could be terminated on a day, and the resulting deposit status."""
    l = Ledger.of(spark, root).leases
    day = R.as_date(as_of)
    allowed = R.lease_is_current("status", "start_date", "end_date", as_of)
    return l.select(
        F.col("id").alias("lease_id"), allowed.alias("allowed"),
        F.when(allowed, day).alias("ended_at"),
        F.when(allowed, F.when(day < F.col("end_date"), F.lit("forfeited"))
               .otherwise(F.lit("refundable"))).alias("new_deposit_status"))


def lease_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Days a room stood empty between one contract and the next."""
    l = Ledger.of(spark, root).leases.where(F.col("status") != "draft")
    eff_end = F.when((F.col("status") == "terminated") & F.col("ended_at").isNotNull(),
                     F.col("ended_at")).otherwise(F.col("end_date"))
    w = Window.partitionBy("room_id").orderBy("start_date", "created_at", "id")
    nxt = (l.withColumn("eff_end", eff_end)
           .withColumn("next_id", F.lead("id").over(w))
           .withColumn("next_start", F.lead("start_date").over(w))
           .withColumn("next_rep", F.lead("representative_tenant_id").over(w)))
    return (nxt.where(F.col("next_id").isNotNull())
            .select(F.col("id").alias("lease_id"), "room_id", F.col("next_id").alias("next_lease_id"),
                    (F.datediff("next_start", "eff_end") - 1).cast("int").alias("gap_days"),
                    F.coalesce(F.col("representative_tenant_id") == F.col("next_rep"), F.lit(False))
                    .alias("renewed")))


def occupancy_history(spark: SparkSession, root: str, first=FIRST_MONTH, last=LAST_MONTH) -> DataFrame:
    """Rooms occupied on each month's last day per building, zero-filled.

    A room is occupied when any of its leases covers the day. The covered months of a room are
    one array, so joins move a row per lease and room, not one for each of their months. They
    are merge joins: the sizes of the files say too little about exploded or gathered rows to
    let Spark broadcast them.
    """
    led = Ledger.of(spark, root)
    months = R.period_range(first, last)
    spine = F.array(*[F.lit(m) for m in months])
    eff_end = F.when(F.col("status") == "terminated",
                     F.least(F.col("end_date"), F.coalesce("ended_at", "end_date"))
                     ).otherwise(F.col("end_date"))

    def month_end(month: F.Column) -> F.Column:
        return F.last_day(R.period_first_day(month))

    covered = (led.leases.select("room_id", F.filter(spine, lambda m: month_end(m).between(F.col("start_date"), eff_end)).alias("months"))
               .groupBy("room_id").agg(F.array_distinct(F.flatten(F.collect_list("months"))).alias("months")))
    rooms = led.rooms.select(F.col("id").alias("room_id"), "property_id",
                             F.to_date("created_at").alias("created_day"))
    per = (rooms.join(covered.hint("merge"), "room_id", "left")
           .select("property_id", "created_day", "months", F.explode(spine).alias("month"))
           .where(F.col("created_day") <= month_end(F.col("month")))
           .groupBy("property_id", "month")
           .agg(F.count(F.lit(1)).alias("rooms"), F.count_if(F.array_contains("months", F.col("month"))).alias("occupied")))
    props = led.properties.select(F.col("id").alias("property_id")).withColumn("month", F.explode(spine))
    return (props.join(per.hint("merge"), ["property_id", "month"], "left")
            .select("property_id", "month",
                    F.coalesce("rooms", F.lit(0)).cast("bigint").alias("rooms"),
                    F.coalesce("occupied", F.lit(0)).cast("bigint").alias("occupied"))
            .withColumn("rate", F.when(F.col("rooms") > 0,
                                       F.col("occupied").cast("double") / F.col("rooms"))))


def tenant_rental_state(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Each tenant's rental: current lease first, else the latest, with rental start."""
    led = Ledger.of(spark, root)
    links = tenant_lease_links(led.leases, led.lease_tenants)
    leases = led.leases.select(
        F.col("id").alias("lease_id"), "room_id", "start_date",
        R.lease_is_current("status", "start_date", "end_date", as_of).alias("is_current"))
    cand = links.join(leases, "lease_id")
    packed = F.struct("is_current", "start_date", "lease_id", "room_id", "move_in_date")
    best = cand.groupBy("tenant_id").agg(F.max(packed).alias("b"))
    return best.select(
        "tenant_id", F.col("b.lease_id").alias("lease_id"), F.col("b.room_id").alias("room_id"),
        F.coalesce("b.move_in_date", "b.start_date").alias("rental_start"),
        F.when(F.col("b.is_current"), F.lit("active")).otherwise(F.lit("ended")).alias("rental_status"))


def lease_occupants(spark: SparkSession, root: str) -> DataFrame:
    """Occupants of each lease as one list, representative first and added if missing."""
    led = Ledger.of(spark, root)
    leases = led.leases.select(F.col("id").alias("lease_id"),
                               F.col("representative_tenant_id").alias("rep"))
    bridge = (led.lease_tenants.where(F.col("tenant_id").isNotNull())
              .select("lease_id", "tenant_id").distinct())
    reps = leases.where(F.col("rep").isNotNull()).select("lease_id", F.col("rep").alias("tenant_id"),
                                                         F.lit(1).alias("_from_rep"))
    members = (bridge.withColumn("_from_rep", F.lit(0)).unionByName(reps)
               .groupBy("lease_id", "tenant_id").agg(F.min("_from_rep").alias("only_rep")))
    names = led.tenants.select(F.col("id").alias("tenant_id"), "full_name")
    members = members.join(names, "tenant_id", "left").join(leases, "lease_id")
    ordered = members.select(
        "lease_id", "only_rep",
        F.struct(F.when(F.col("tenant_id") == F.col("rep"), F.lit(0)).otherwise(F.lit(1)).alias("k"),
                 F.col("tenant_id").alias("id"), F.col("full_name").alias("name")).alias("m"),
        (F.col("tenant_id") == F.col("rep")).alias("is_rep"))
    agg = ordered.groupBy("lease_id").agg(
        F.sort_array(F.collect_list("m")).alias("ms"),
        F.max(F.when(F.col("is_rep") & (F.col("only_rep") == 1), F.lit(True))).alias("rep_missing"))
    return (leases.join(agg, "lease_id", "left")
            .select("lease_id",
                    F.coalesce(F.col("ms.id"), F.array().cast("array<string>")).alias("occupant_ids"),
                    F.coalesce(F.col("ms.name"), F.array().cast("array<string>")).alias("occupant_names"),
                    F.coalesce(F.size("ms"), F.lit(0)).cast("int").alias("occupant_count"),
                    F.coalesce("rep_missing", F.lit(False)).alias("representative_missing"))
            .withColumn("occupant_count", F.when(F.col("occupant_count") < 0, 0)
                        .otherwise(F.col("occupant_count")).cast("int")))


def occupant_set_replace(spark: SparkSession, root: str) -> DataFrame:
    """New bridge rows: distinct(representative, requested ids), representative marked.

    Requests are one per lease (its representative and its current bridge ids).
    Move-in and move-out dates are kept from the first old row of the same pair.
    """
    led = Ledger.of(spark, root)
    old = led.lease_tenants.where(F.col("tenant_id").isNotNull())
    reps = (led.leases.where(F.col("representative_tenant_id").isNotNull())
            .select(F.col("id").alias("lease_id"), F.col("representative_tenant_id").alias("tenant_id")))
    wanted = old.select("lease_id", "tenant_id").unionByName(reps).distinct()
    kept = (old.groupBy("lease_id", "tenant_id")
            .agg(F.min(F.struct(F.col("move_in_date").isNull().alias("n"), "move_in_date",
                                "move_out_date")).alias("o")))
    rep_of = led.leases.select(F.col("id").alias("lease_id"), F.col("representative_tenant_id").alias("rep"))
    return (wanted.join(kept, ["lease_id", "tenant_id"], "left").join(rep_of, "lease_id", "left")
            .select("lease_id", "tenant_id",
                    F.coalesce(F.col("tenant_id") == F.col("rep"), F.lit(False)).alias("is_representative"),
                    F.col("o.move_in_date").alias("move_in_date"),
                    F.col("o.move_out_date").alias("move_out_date")))


def write_replaced_bridge(bridge: DataFrame, replacement: DataFrame, out: str) -> None:
    """Write the bridge table with every requested lease's rows replaced."""
    untouched = bridge.join(replacement.select("lease_id").distinct(), "lease_id", "left_anti")
    new_rows = replacement.join(bridge.select("lease_id", "property_id").distinct(), "lease_id", "left")
    (untouched.unionByName(new_rows, allowMissingColumns=True)
     .write.mode("errorifexists").partitionBy("property_id").parquet(out))


# ---------------------------------------------------------------- the same results stated in SQL

LEASE_EFFECTIVE_STATUS_SQL = """
SELECT id AS lease_id, status AS stored_status,
       CASE WHEN status = 'terminated' THEN 'terminated'
            WHEN start_date <= DATE '2026-10-20' AND DATE '2026-10-20' <= end_date THEN 'active'
            ELSE 'expired' END AS effective_status,
       status <> 'terminated' AND start_date <= DATE '2026-10-20' AND DATE '2026-10-20' <= end_date AS is_current
FROM leases
"""

CURRENT_LEASE_PER_ROOM_SQL = """
WITH c AS (
  SELECT l.*, r.id AS rid,
         row_number() OVER (PARTITION BY r.id ORDER BY l.start_date DESC, l.created_at DESC, l.id DESC) AS rn,
         count(*) OVER (PARTITION BY r.id) AS candidates
  FROM leases l JOIN rooms r ON r.id = l.room_id
  WHERE l.status NOT IN ('draft', 'terminated') AND l.start_date <= DATE '2026-10-20'
    AND DATE '2026-10-20' <= l.end_date)
SELECT rid AS room_id, id AS lease_id, representative_tenant_id, monthly_rent, service_water_fee, candidates
FROM c WHERE rn = 1
"""

ROOM_EFFECTIVE_STATUS_SQL = """
SELECT r.id AS room_id, r.status AS stored_status,
       CASE WHEN r.status IN ('maintenance', 'reserved') THEN r.status
            WHEN EXISTS (SELECT 1 FROM leases l WHERE l.room_id = r.id AND l.status <> 'terminated'
                         AND l.start_date <= DATE '2026-10-20' AND DATE '2026-10-20' <= l.end_date)
            THEN 'occupied' ELSE 'vacant' END AS effective_status
FROM rooms r
"""

ROOM_STATUS_SYNC_SQL = """
SELECT room_id, stored_status AS from_status, effective_status AS to_status FROM (""" + ROOM_EFFECTIVE_STATUS_SQL + """) s
WHERE (stored_status = 'vacant' AND effective_status = 'occupied')
   OR (stored_status = 'occupied' AND effective_status = 'vacant')
"""

OCCUPANCY_KPI_SQL = """
WITH s AS (SELECT r.property_id, e.effective_status FROM (""" + ROOM_EFFECTIVE_STATUS_SQL + """) e
           JOIN rooms r ON r.id = e.room_id)
SELECT p.id AS property_id, count(s.property_id) AS total,
       count(*) FILTER (WHERE s.effective_status = 'occupied') AS occupied,
       count(*) FILTER (WHERE s.effective_status = 'vacant') AS vacant
FROM properties p LEFT JOIN s ON s.property_id = p.id GROUP BY p.id
"""

LEASE_EXPIRY_ALERTS_SQL = """
SELECT l.id AS lease_id, l.room_id, r.room_number, l.end_date, (l.end_date - DATE '2026-10-20') AS days_left,
       CASE WHEN l.end_date - DATE '2026-10-20' < 0 THEN 'expired'
            WHEN l.end_date - DATE '2026-10-20' <= 7 THEN 'danger'
            WHEN l.end_date - DATE '2026-10-20' <= 30 THEN 'urgent'
            WHEN l.end_date - DATE '2026-10-20' <= 60 THEN 'warning' ELSE 'safe' END AS level
FROM leases l LEFT JOIN rooms r ON r.id = l.room_id
WHERE l.status <> 'terminated' AND l.start_date <= DATE '2026-10-20' AND DATE '2026-10-20' <= l.end_date
  AND l.end_date - DATE '2026-10-20' <= 60
"""

DEPOSIT_SUMMARY_SQL = """
WITH s AS (
  SELECT id, property_id,
         CASE WHEN trim(deposit_status) IN ('refunded', 'forfeited', 'refundable') THEN trim(deposit_status)
              WHEN status = 'draft' OR (status <> 'terminated' AND start_date <= DATE '2026-10-20'
                                        AND DATE '2026-10-20' <= end_date) THEN 'held'
              WHEN status = 'terminated' THEN CASE WHEN ended_at < end_date THEN 'forfeited' ELSE 'refundable' END
              ELSE 'refundable' END AS status,
         greatest(0, deposit_amount) AS amount,
         least(greatest(0, deposit_amount), greatest(0, coalesce(deposit_refunded, 0))) AS refunded
  FROM leases)
SELECT id AS lease_id, property_id, status, amount,
       CASE WHEN status = 'held' THEN amount ELSE 0 END AS held,
       CASE WHEN status = 'refundable' THEN amount - refunded ELSE 0 END AS refundable,
       refunded,
       CASE WHEN status = 'forfeited' THEN amount ELSE 0 END AS forfeited
FROM s
"""

DEPOSIT_REFUND_CHECK_SQL = """
WITH s AS (SELECT d.lease_id, d.status, l.deposit_amount, l.deposit_amount - coalesce(l.deposit_refunded, 0) AS amount
           FROM (""" + DEPOSIT_SUMMARY_SQL + """) d JOIN leases l ON l.id = d.lease_id)
SELECT lease_id, status, amount,
       CASE WHEN status <> 'refundable' THEN 'not_refundable' WHEN amount > deposit_amount THEN 'too_large'
            WHEN amount <= 0 AND deposit_amount > 0 THEN 'not_positive' ELSE 'ok' END AS verdict
FROM s
"""

EARLY_TERMINATION_CHECK_SQL = """
SELECT id AS lease_id, c AS allowed, CASE WHEN c THEN DATE '2026-10-20' END AS ended_at,
       CASE WHEN c THEN CASE WHEN DATE '2026-10-20' < end_date THEN 'forfeited' ELSE 'refundable' END END
         AS new_deposit_status
FROM (SELECT *, status <> 'terminated' AND start_date <= DATE '2026-10-20' AND DATE '2026-10-20' <= end_date AS c
      FROM leases)
"""

LEASE_TURNOVER_SQL = """
WITH o AS (
  SELECT id, room_id, representative_tenant_id AS rep,
         CASE WHEN status = 'terminated' AND ended_at IS NOT NULL THEN ended_at ELSE end_date END AS eff_end,
         lead(id) OVER w AS next_id, lead(start_date) OVER w AS next_start,
         lead(representative_tenant_id) OVER w AS next_rep
  FROM leases WHERE status <> 'draft'
  WINDOW w AS (PARTITION BY room_id ORDER BY start_date, created_at, id))
SELECT id AS lease_id, room_id, next_id AS next_lease_id, (next_start - eff_end - 1) AS gap_days,
       coalesce(rep = next_rep, false) AS renewed
FROM o WHERE next_id IS NOT NULL
"""

TENANT_RENTAL_STATE_SQL = """
WITH links AS (
  SELECT tenant_id, lease_id, max(b) AS b, max(move_in_date) FILTER (WHERE b = 1) AS move_in_date FROM (
    SELECT tenant_id, lease_id, 1 AS b, move_in_date FROM lease_tenants WHERE tenant_id IS NOT NULL
    UNION ALL
    SELECT representative_tenant_id, id, 0, NULL FROM leases WHERE representative_tenant_id IS NOT NULL)
  GROUP BY tenant_id, lease_id),
c AS (
  SELECT k.tenant_id, l.id AS lease_id, l.room_id, coalesce(k.move_in_date, l.start_date) AS rental_start,
         l.status <> 'terminated' AND l.start_date <= DATE '2026-10-20' AND DATE '2026-10-20' <= l.end_date AS cur,
         row_number() OVER (PARTITION BY k.tenant_id ORDER BY
           (l.status <> 'terminated' AND l.start_date <= DATE '2026-10-20' AND DATE '2026-10-20' <= l.end_date) DESC,
           l.start_date DESC, l.id DESC) AS rn
  FROM links k JOIN leases l ON l.id = k.lease_id)
SELECT tenant_id, lease_id, room_id, rental_start, CASE WHEN cur THEN 'active' ELSE 'ended' END AS rental_status
FROM c WHERE rn = 1
"""

VISA_LEASE_MATCH_SQL = """
WITH links AS (
  SELECT DISTINCT tenant_id, lease_id FROM (
    SELECT tenant_id, lease_id FROM lease_tenants WHERE tenant_id IS NOT NULL
    UNION ALL SELECT representative_tenant_id, id FROM leases WHERE representative_tenant_id IS NOT NULL)),
hits AS (
  SELECT v.id AS visa_id, l.id AS lease_id, l.room_id,
         row_number() OVER (PARTITION BY v.id ORDER BY
           (l.status <> 'terminated' AND l.start_date <= DATE '2026-10-20' AND DATE '2026-10-20' <= l.end_date) DESC,
           l.start_date DESC, l.created_at DESC, l.id DESC) AS rn,
         count(*) OVER (PARTITION BY v.id) AS overlapping
  FROM tenant_visas v JOIN links k ON k.tenant_id = v.tenant_id JOIN leases l ON l.id = k.lease_id
  WHERE (v.issued_date IS NULL OR v.issued_date <= l.end_date) AND l.start_date <= v.expiry_date)
SELECT v.id AS visa_id, v.tenant_id, h.lease_id, h.room_id, coalesce(h.overlapping, 0) AS overlapping
FROM tenant_visas v LEFT JOIN hits h ON h.visa_id = v.id AND h.rn = 1
"""

_NATURAL_KEY = """array_to_string(list_transform(regexp_extract_all(lower(trim({c})), '(\\d+|\\D+)'),
  lambda t: CASE WHEN regexp_matches(t, '^\\d')
            THEN lpad(CAST(length(coalesce(nullif(ltrim(t, '0'), ''), '0')) AS VARCHAR), 3, '0')
                 || coalesce(nullif(ltrim(t, '0'), ''), '0') ELSE t END), '')"""

ROOM_LISTING_ACTUAL_RENT_SQL = """
WITH c AS (SELECT DISTINCT ON (l.room_id) l.room_id, l.id AS lease_id, l.monthly_rent
           FROM leases l JOIN rooms r ON r.id = l.room_id
           WHERE l.status <> 'terminated' AND l.start_date <= DATE '2026-10-20' AND DATE '2026-10-20' <= l.end_date
           ORDER BY l.room_id, l.start_date DESC, l.created_at DESC, l.id DESC)
SELECT r.id AS room_id, r.property_id, r.room_number, r.base_rent, c.lease_id, c.monthly_rent AS actual_rent,
       CAST(row_number() OVER (PARTITION BY r.property_id ORDER BY
            CASE WHEN coalesce(trim(r.room_number), '') = '' THEN 1 ELSE 0 END,
            """ + _NATURAL_KEY.format(c="r.room_number") + """, r.id) AS INTEGER) AS room_rank
FROM rooms r LEFT JOIN c ON c.room_id = r.id
"""

VISA_EXPIRY_ALERTS_SQL = """
WITH links AS (SELECT DISTINCT tenant_id, lease_id FROM (
                 SELECT tenant_id, lease_id FROM lease_tenants WHERE tenant_id IS NOT NULL
                 UNION ALL SELECT representative_tenant_id, id FROM leases WHERE representative_tenant_id IS NOT NULL)),
tr AS (SELECT DISTINCT k.tenant_id, trim(r.room_number) AS room_number
       FROM links k JOIN leases l ON l.id = k.lease_id JOIN rooms r ON r.id = l.room_id
       WHERE l.status <> 'terminated' AND l.start_date <= DATE '2026-10-20' AND DATE '2026-10-20' <= l.end_date),
agg AS (SELECT tenant_id, string_agg(room_number, ', ' ORDER BY """ + _NATURAL_KEY.format(c="room_number") + """,
                                     room_number) AS rooms
        FROM tr GROUP BY tenant_id)
SELECT v.id AS visa_id, v.tenant_id, t.full_name, v.expiry_date, CAST(v.expiry_date - DATE '2026-10-20' AS INTEGER) AS days_left,
       CASE WHEN v.expiry_date - DATE '2026-10-20' < 0 THEN 'expired'
            WHEN v.expiry_date - DATE '2026-10-20' <= 7 THEN 'danger'
            WHEN v.expiry_date - DATE '2026-10-20' <= 30 THEN 'urgent'
            WHEN v.expiry_date - DATE '2026-10-20' <= 60 THEN 'warning' ELSE 'safe' END AS level,
       a.rooms
FROM tenant_visas v LEFT JOIN tenants t ON t.id = v.tenant_id LEFT JOIN agg a ON a.tenant_id = v.tenant_id
WHERE v.status = 'active' AND v.expiry_date - DATE '2026-10-20' <= 60
"""

LEASE_OCCUPANTS_SQL = """
WITH m AS (SELECT lease_id, tenant_id, min(from_rep) AS only_rep FROM (
             SELECT DISTINCT lease_id, tenant_id, 0 AS from_rep FROM lease_tenants WHERE tenant_id IS NOT NULL
             UNION ALL SELECT id, representative_tenant_id, 1 FROM leases WHERE representative_tenant_id IS NOT NULL)
           GROUP BY lease_id, tenant_id),
o AS (SELECT m.lease_id, m.tenant_id, t.full_name, l.representative_tenant_id AS rep, m.only_rep
      FROM m JOIN leases l ON l.id = m.lease_id LEFT JOIN tenants t ON t.id = m.tenant_id),
a AS (SELECT lease_id,
             list(tenant_id ORDER BY CASE WHEN tenant_id = rep THEN 0 ELSE 1 END, tenant_id) AS ids,
             list(full_name ORDER BY CASE WHEN tenant_id = rep THEN 0 ELSE 1 END, tenant_id) AS names,
             bool_or(tenant_id = rep AND only_rep = 1) AS rep_missing
      FROM o GROUP BY lease_id)
SELECT l.id AS lease_id, coalesce(a.ids, []) AS occupant_ids, coalesce(a.names, []) AS occupant_names,
       CAST(coalesce(len(a.ids), 0) AS INTEGER) AS occupant_count, coalesce(a.rep_missing, false) AS representative_missing
FROM leases l LEFT JOIN a ON a.lease_id = l.id
"""

OCCUPANCY_HISTORY_SQL = """
WITH m AS (SELECT strftime(d, '%Y-%m') AS month, CAST(last_day(d) AS DATE) AS d
           FROM range(DATE '2025-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(d)),
rm AS (SELECT r.id, r.property_id, m.month, m.d FROM rooms r CROSS JOIN m WHERE CAST(r.created_at AS DATE) <= m.d),
occ AS (SELECT rm.property_id, rm.month, count(*) AS rooms,
               count(*) FILTER (WHERE EXISTS (
                 SELECT 1 FROM leases l WHERE l.room_id = rm.id AND l.start_date <= rm.d AND (
                   (l.status <> 'terminated' AND rm.d <= l.end_date)
                   OR (l.status = 'terminated' AND rm.d <= least(l.end_date, coalesce(l.ended_at, l.end_date)))))) AS occupied
        FROM rm GROUP BY rm.property_id, rm.month)
SELECT p.id AS property_id, m.month, coalesce(o.rooms, 0) AS rooms, coalesce(o.occupied, 0) AS occupied,
       CASE WHEN coalesce(o.rooms, 0) > 0 THEN CAST(o.occupied AS DOUBLE) / o.rooms END AS rate
FROM properties p CROSS JOIN m LEFT JOIN occ o ON o.property_id = p.id AND o.month = m.month
"""

OCCUPANT_SET_REPLACE_SQL = """
WITH wanted AS (SELECT DISTINCT lease_id, tenant_id FROM (
                  SELECT lease_id, tenant_id FROM lease_tenants WHERE tenant_id IS NOT NULL
                  UNION ALL SELECT id, representative_tenant_id FROM leases WHERE representative_tenant_id IS NOT NULL)),
old AS (SELECT DISTINCT ON (lease_id, tenant_id) lease_id, tenant_id, move_in_date, move_out_date
        FROM lease_tenants WHERE tenant_id IS NOT NULL
        ORDER BY lease_id, tenant_id, move_in_date NULLS LAST, move_out_date NULLS FIRST)
SELECT w.lease_id, w.tenant_id, coalesce(w.tenant_id = l.representative_tenant_id, false) AS is_representative,
       o.move_in_date, o.move_out_date
FROM wanted w LEFT JOIN leases l ON l.id = w.lease_id
LEFT JOIN old o ON o.lease_id = w.lease_id AND o.tenant_id = w.tenant_id
"""
