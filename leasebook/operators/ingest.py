"""Loading and upserting ledger rows: meter sheets, tenant rosters, room catalogs, readings.

Upserts are expressed as joins and unions that produce the next version of a table
(plain Parquet has no in-place MERGE); guards that refuse a whole building become
semi/anti joins evaluated before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.functions import rules as R
from leasebook.functions.plan import broadcast_if_small
from leasebook.operators.cycles import cycles_frame
from leasebook.operators.reports import PERIOD, live_invoices, record_periods
from leasebook.schemas import RATE, READING
from leasebook.sources.ledger import Ledger

SHEET_SOURCE_PERIOD = "2026-10"
SHEET_TARGET_PERIOD = "2026-12"
# Meter increase applied when a sheet is derived from the previous readings.
SHEET_USAGE_STEP = "100.00"


# ---------------------------------------------------------------- meter sheet import

def sheet_from_records(led: Ledger, source_period: str = SHEET_SOURCE_PERIOD) -> DataFrame:
    """A meter sheet derived from a period's records: next readings start at the last end."""
    rooms = led.rooms.select(F.col("id").alias("room_id"), "room_number")
    recs = record_periods(led).where(F.col("period") == source_period).join(rooms, "room_id", "left")
    return recs.select("property_id", "room_number", "rent", "service_fee",
                       F.col("electric_end").alias("electric_start"),
                       (F.col("electric_end") + F.lit(SHEET_USAGE_STEP).cast(READING)).cast(READING)
                       .alias("electric_end"), R.zero_money().alias("previous_debt"))


def import_meter_sheet(led: Ledger, sheet: DataFrame, target_period: str = SHEET_TARGET_PERIOD) -> dict[str, DataFrame]:
    """Match sheet rows to rooms and leases; refuse locked or invoiced buildings.

    Returns ``records`` (the rows to upsert on billing period and room),
    ``quarantine`` (unmatched, ambiguous or repeated sheet rows), ``refused``
    (buildings whose target period is locked or already invoiced) and
    ``new_periods`` (target periods to create, status open).
    """
    bp = led.billing_periods.where(F.col("period") == target_period)
    locked = bp.where(F.col("status") == "locked").select("property_id")
    tgt_recs = record_periods(led).where(F.col("period") == target_period).select(
        F.col("id").alias("record_id"), F.col("period_property_id").alias("property_id"))
    invoiced = led.invoices.select("record_id").join(tgt_recs, "record_id").select("property_id")
    refused = locked.union(invoiced).distinct()
    counts = sheet.groupBy("property_id", "room_number").agg(F.count(F.lit(1)).alias("_copies"))
    rooms = led.rooms.select(F.col("id").alias("room_id"), "property_id", "room_number")
    room_hits = rooms.groupBy("property_id", "room_number").agg(
        F.count(F.lit(1)).alias("_rooms"), F.max("room_id").alias("room_id"))
    rows = (sheet.join(refused, "property_id", "left_anti")
            .join(counts, ["property_id", "room_number"], "left")
            .join(room_hits, ["property_id", "room_number"], "left"))
    problem = (F.when(F.col("_rooms").isNull(), F.lit("no_room"))
               .when(F.col("_rooms") > 1, F.lit("several_rooms"))
               .when(F.col("_copies") > 1, F.lit("repeated_row")))
    rows = rows.withColumn("problem", problem)
    active = led.leases.where(F.col("status") == "active")
    lease = R.top_by(active, ["room_id"], ["end_date", "id"], ["id"]).withColumnRenamed("id", "lease_id")
    good = rows.where(F.col("problem").isNull()).join(lease, "room_id", "left")
    records = good.select(
        "property_id", "room_id", "lease_id", R.money("rent").alias("rent"),
        F.col("electric_start").cast(READING).alias("electric_start"),
        F.col("electric_end").cast(READING).alias("electric_end"),
        F.lit(R.DEFAULT_ELECTRIC_RATE).cast(RATE).alias("electric_rate"),
        R.money("service_fee").alias("service_fee"), R.money("previous_debt").alias("previous_debt"),
        F.lit(0).cast(READING).alias("water_start"), F.lit(0).cast(READING).alias("water_end"),
        F.lit(0).cast(RATE).alias("water_rate"), R.zero_money().alias("other_fee"),
        R.zero_money().alias("discount"))
    have = bp.select("property_id").distinct()
    new_periods = (records.select("property_id").distinct().join(have, "property_id", "left_anti")
                   .select("property_id", F.lit(target_period).alias("period"), F.lit("open").alias("status")))
    quarantine = rows.where(F.col("problem").isNotNull()).select("property_id", "room_number", "problem")
    return {"records": records, "quarantine": quarantine, "refused": refused, "new_periods": new_periods}


def meter_sheet_import(spark: SparkSession, root: str) -> DataFrame:
    """Records produced by importing the sheet derived from 2026-10 readings into 2026-12."""
    led = Ledger.of(spark, root)
    out = import_meter_sheet(led, sheet_from_records(led))["records"]
    return out.select("property_id", "room_id", "lease_id", "rent", "electric_start", "electric_end",
                      "electric_rate", "service_fee", "previous_debt")


def upsert_by_key(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Next table version: incoming rows replace existing rows with the same key."""
    kept = existing.join(incoming.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(incoming, allowMissingColumns=True)


# ---------------------------------------------------------------- rosters

def roster_from_tenants(led: Ledger) -> DataFrame:
    """A roster with one row per tenant, values as stored (source_row = tenant id)."""
    return led.tenants.select(F.col("id").alias("source_row"), "property_id", "full_name", "date_of_birth",
                              "identity_number", "identity_type")


def merge_roster(tenants: DataFrame, roster: DataFrame) -> DataFrame:
    """Match roster rows to tenants by identity number, else by name, within a building.

    One row per roster row and matched tenant (unmatched rows once, tenant null);
    rows with a blank name are skipped (see ``roster_exceptions``).
    """
    r = roster.where(F.coalesce(F.trim("full_name"), F.lit("")) != "").withColumn(
        "_num", F.when(F.trim("identity_number") != "", F.trim("identity_number")))
    t = tenants.select(F.col("id").alias("tenant_id"), F.col("property_id").alias("_tp"),
                       F.when(F.trim("identity_number") != "", F.trim("identity_number")).alias("_tnum"),
                       F.lower(F.trim("full_name")).alias("_tname"),
                       F.col("identity_type").alias("_ttype"), F.col("date_of_birth").alias("_tdob"))
    by_id = (r.where(F.col("_num").isNotNull())
             .join(t, (F.col("property_id") == F.col("_tp")) & (F.col("_num") == F.col("_tnum")), "left"))
    derived = F.when(R.digits_only("_num"), F.lit("CCCD")).otherwise(F.lit("passport"))
    id_rows = by_id.select(
        "source_row", "tenant_id",
        F.when(F.col("tenant_id").isNotNull(), F.lit("updated_by_id")).otherwise(F.lit("inserted_with_id"))
        .alias("action"),
        derived.alias("identity_type"), F.coalesce("date_of_birth", "_tdob").alias("date_of_birth"))
    by_name = (r.where(F.col("_num").isNull())
               .join(t, (F.col("property_id") == F.col("_tp"))
                     & (F.lower(F.trim("full_name")) == F.col("_tname")), "left"))
    name_rows = by_name.select(
        "source_row", "tenant_id",
        F.when(F.col("tenant_id").isNotNull(), F.lit("updated_by_name")).otherwise(F.lit("inserted_without_id"))
        .alias("action"),
        F.when(F.col("tenant_id").isNotNull(), F.col("_ttype")).otherwise(F.lit("CCCD")).alias("identity_type"),
        F.coalesce("date_of_birth", "_tdob").alias("date_of_birth"))
    return id_rows.unionByName(name_rows)


def roster_exceptions(roster: DataFrame) -> DataFrame:
    """Roster rows that were skipped, with a note."""
    return (roster.where(F.coalesce(F.trim("full_name"), F.lit("")) == "")
            .select("source_row", "property_id", F.lit("blank name: row skipped").alias("note")))


def roster_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge a roster built from the tenants back into tenants (identity, then name)."""
    led = Ledger.of(spark, root)
    return merge_roster(led.tenants, roster_from_tenants(led))


def roster_insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows inserted only where no tenant of the building has that identity."""
    led = Ledger.of(spark, root)
    roster = roster_from_tenants(led).withColumn(
        "_num", F.when(F.trim("identity_number") != "", F.trim("identity_number")))
    keyed = roster.where(F.col("_num").isNotNull())
    first = R.top_by(keyed, ["property_id", "identity_type", "_num"], ["source_row"], ["source_row"],
                     latest=False).withColumn("_first", F.lit(True))
    existing = (led.tenants.where(F.trim("identity_number") != "")
                .select("property_id", "identity_type", F.trim("identity_number").alias("_num"))
                .distinct().withColumn("_exists", F.lit(True)))
    k = ["property_id", "identity_type", "_num"]
    keyed = (keyed.join(first, k + ["source_row"], "left").join(existing, k, "left")
             .withColumn("_ins", F.coalesce("_first", F.lit(False)) & ~F.coalesce("_exists", F.lit(False))))
    free = roster.where(F.col("_num").isNull()).withColumn("_ins", F.lit(True))
    rows = keyed.select("property_id", "_ins").unionByName(free.select("property_id", "_ins"))
    return rows.groupBy("property_id").agg(
        F.count(F.lit(1)).alias("roster_rows"), F.count_if("_ins").alias("inserted"),
        F.count_if(~F.col("_ins")).alias("ignored"))


# ---------------------------------------------------------------- room catalog

def room_catalog_seed(spark: SparkSession, root: str) -> DataFrame:
    """Seed every building with the catalog of numeric room numbers, existing rooms left alone.

    The output is buildings x numbers by definition; the building list is a fixed
    small dimension, broadcast after its size is checked.
    """
    led = Ledger.of(spark, root)
    numbers = (led.rooms.select(F.trim("room_number").alias("room_number"))
               .where(R.digits_only("room_number")).distinct())
    props = broadcast_if_small(led.properties.select(F.col("id").alias("property_id")))
    existing = led.rooms.select("property_id", F.trim("room_number").alias("room_number")).distinct()
    return (numbers.crossJoin(props).join(existing, ["property_id", "room_number"], "left_anti")
            .select("property_id", "room_number", F.substring("room_number", 1, 1).cast("int").alias("floor"),
                    F.lit("vacant").alias("status"), R.zero_money().alias("base_rent")))


# ---------------------------------------------------------------- reading submissions

def meter_record_upsert(spark: SparkSession, root: str, period: str = PERIOD) -> DataFrame:
    """Validate submitted readings per room and period and build the record to write.

    Submissions are the period's stored readings sent again. The record takes its
    cycle from the lease chosen to bill the room that month, rent and fee from the
    lease, and rates from the existing record, then the submission, then the
    building's settings. An end reading that was not entered equals the start.
    Rejections: end below start; start unconfirmed in a cycle after the first;
    the record already has a payment.
    """
    led = Ledger.of(spark, root)
    subs = record_periods(led).where(F.col("period") == period).select(
        F.col("id").alias("record_id"), "room_id", "period", F.col("period_property_id").alias("property_id"),
        "electric_start", "electric_end", "electric_end_entered", "electric_start_confirmed", "water_start",
        "water_end", "water_end_entered", F.col("electric_rate").alias("_old_rate"),
        F.col("water_rate").alias("_old_water_rate"))
    cyc = cycles_frame(led.leases, period, period)
    choice = R.top_by(cyc, ["room_id"], ["cycle_start", "created_at", "lease_id"],
                      ["lease_id", "cycle_number", "cycle_start", "cycle_end", "due_date"])
    leases = led.leases.select(F.col("id").alias("lease_id"), "monthly_rent", "service_water_fee")
    props = broadcast_if_small(led.properties.select(F.col("id").alias("property_id"),
                                                     F.col("electric_rate").alias("_p_rate"),
                                                     F.col("water_rate").alias("_p_water")))
    paid = (live_invoices(led).where((F.col("paid_amount") > 0) | F.col("status").isin("partial", "paid"))
            .select("record_id").distinct().withColumn("_paid", F.lit(True)))
    s = (subs.join(choice, "room_id", "left").join(leases, "lease_id", "left").join(props, "property_id", "left")
         .join(paid, "record_id", "left"))
    e_end = F.when(F.col("electric_end_entered"), F.col("electric_end")).otherwise(F.col("electric_start"))
    w_end = F.when(F.col("water_end_entered"), F.col("water_end")).otherwise(F.col("water_start"))
    rate = F.coalesce(F.when(F.col("_old_rate") > 0, F.col("_old_rate")), F.col("_p_rate"),
                      F.lit(R.DEFAULT_ELECTRIC_RATE).cast(RATE))
    water_rate = F.coalesce(F.col("_old_water_rate"), F.col("_p_water"), F.lit(0).cast(RATE))
    reason = (F.when(e_end < F.col("electric_start"), F.lit("end_below_start"))
              .when(w_end < F.col("water_start"), F.lit("water_end_below_start"))
              .when((F.col("cycle_number") > 1) & ~F.col("electric_start_confirmed"), F.lit("start_unconfirmed"))
              .when(F.coalesce("_paid", F.lit(False)), F.lit("has_payment")))
    return s.select(
        "record_id", "room_id", "period", "lease_id", "cycle_number",
        F.col("cycle_start").alias("period_start"), F.col("cycle_end").alias("period_end"), "due_date",
        R.money("monthly_rent").alias("rent"), R.money("service_water_fee").alias("service_fee"),
        "electric_start", e_end.cast(READING).alias("electric_end"), rate.cast(RATE).alias("electric_rate"),
        water_rate.cast(RATE).alias("water_rate"), reason.alias("reason"),
        F.when(reason.isNull(), F.lit("upsert")).otherwise(F.lit("rejected")).alias("action"))


# ---------------------------------------------------------------- documents

def document_counts_frame(attachments: DataFrame, owners: DataFrame, entity_type: str) -> DataFrame:
    """Distinct documents per owner: attachment rows plus the owner's legacy single path.

    ``attachments``: entity_type, entity_id, file_path, sort_order, created_at.
    ``owners``: id, legacy_path (nullable). The listing puts the legacy path first
    (sort -1), then attachments by sort_order and created_at.
    """
    att = attachments.where(F.col("entity_type") == entity_type).select(
        F.col("entity_id").alias("owner_id"), "file_path", F.col("sort_order").cast("int").alias("sort_key"),
        "created_at")
    legacy = owners.where(F.coalesce(F.trim("legacy_path"), F.lit("")) != "").select(
        F.col("id").alias("owner_id"), F.col("legacy_path").alias("file_path"), F.lit(-1).alias("sort_key"),
        F.lit(None).cast("timestamp").alias("created_at"))
    docs = att.unionByName(legacy)
    listing = (docs.groupBy("owner_id", "file_path")
               .agg(F.min(F.struct("sort_key", "created_at")).alias("_o"))
               .groupBy("owner_id")
               .agg(F.count(F.lit(1)).alias("documents"),
                    F.sort_array(F.collect_list(F.struct(F.col("_o.sort_key"), F.col("_o.created_at"),
                                                         F.col("file_path")))).alias("_list")))
    return (owners.select(F.col("id").alias("owner_id")).join(listing, "owner_id", "left")
            .select("owner_id", F.lit(entity_type).alias("entity_type"),
                    F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
                    F.coalesce(F.col("_list.file_path"), F.array().cast("array<string>")).alias("files")))


def document_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many different documents each tenant and lease has, and their files in order of display.

    Attachments of type legacy are the single file that an owner had before; it comes first and
    counts once if it is attached as well. Owners without documents have 0.
    """
    led = Ledger.of(spark, root)
    legacy = F.col("document_type") == "legacy"
    single = led.document_attachments.where(legacy & (F.trim("file_path") != "")).groupBy("entity_type", F.col("entity_id").alias("id")).agg(
        F.min("file_path").alias("legacy_path"))
    attached = led.document_attachments.where(~F.coalesce(legacy, F.lit(False)))

    def counted(kind: str, owners: DataFrame) -> DataFrame:
        owners = owners.select("id").join(single.where(F.col("entity_type") == kind).drop("entity_type"), "id", "left")
        return document_counts_frame(attached, owners, kind)

    return counted("tenant", led.tenants).unionByName(counted("lease", led.leases))


# ---------------------------------------------------------------- the same results stated in SQL

ROOM_CATALOG_SEED_SQL = """
WITH n AS (SELECT DISTINCT trim(room_number) AS room_number FROM rooms WHERE regexp_full_match(trim(room_number), '[0-9]+'))
SELECT p.id AS property_id, n.room_number, CAST(substr(n.room_number, 1, 1) AS INTEGER) AS floor, 'vacant' AS status,
       CAST(0 AS DECIMAL(14,2)) AS base_rent
FROM properties p CROSS JOIN n
WHERE NOT EXISTS (SELECT 1 FROM rooms r WHERE r.property_id = p.id AND trim(r.room_number) = n.room_number)
"""

ROSTER_INSERT_IF_ABSENT_SQL = """
WITH r AS (SELECT id AS source_row, property_id, identity_type,
                  CASE WHEN trim(identity_number) <> '' THEN trim(identity_number) END AS num FROM tenants),
k AS (SELECT *, row_number() OVER (PARTITION BY property_id, identity_type, num ORDER BY source_row) AS rn
      FROM r WHERE num IS NOT NULL),
ins AS (SELECT property_id, rn = 1 AND NOT EXISTS (
          SELECT 1 FROM tenants t WHERE t.property_id IS NOT DISTINCT FROM k.property_id
            AND t.identity_type IS NOT DISTINCT FROM k.identity_type AND trim(t.identity_number) = k.num) AS ins
        FROM k
        UNION ALL SELECT property_id, true FROM r WHERE num IS NULL)
SELECT property_id, count(*) AS roster_rows, count(*) FILTER (WHERE ins) AS inserted,
       count(*) FILTER (WHERE NOT ins) AS ignored
FROM ins GROUP BY property_id
"""

ROSTER_MERGE_SQL = """
WITH r AS (SELECT id AS source_row, property_id, full_name, date_of_birth,
                  CASE WHEN trim(identity_number) <> '' THEN trim(identity_number) END AS num
           FROM tenants WHERE coalesce(trim(full_name), '') <> ''),
t AS (SELECT id, property_id, CASE WHEN trim(identity_number) <> '' THEN trim(identity_number) END AS num,
             lower(trim(full_name)) AS nm, identity_type, date_of_birth FROM tenants)
SELECT r.source_row, t.id AS tenant_id,
       CASE WHEN t.id IS NOT NULL THEN 'updated_by_id' ELSE 'inserted_with_id' END AS action,
       CASE WHEN regexp_full_match(r.num, '[0-9]+') THEN 'CCCD' ELSE 'passport' END AS identity_type,
       coalesce(r.date_of_birth, t.date_of_birth) AS date_of_birth
FROM r LEFT JOIN t ON t.property_id = r.property_id AND t.num = r.num WHERE r.num IS NOT NULL
UNION ALL
SELECT r.source_row, t.id, CASE WHEN t.id IS NOT NULL THEN 'updated_by_name' ELSE 'inserted_without_id' END,
       CASE WHEN t.id IS NOT NULL THEN t.identity_type ELSE 'CCCD' END, coalesce(r.date_of_birth, t.date_of_birth)
FROM r LEFT JOIN t ON t.property_id = r.property_id AND t.nm = lower(trim(r.full_name)) WHERE r.num IS NULL
"""

METER_SHEET_IMPORT_SQL = """
WITH sheet AS (SELECT m.property_id, r.room_number, m.rent, m.service_fee, m.electric_end AS es,
                      m.electric_end + 100 AS ee
               FROM monthly_room_records m JOIN billing_periods b ON b.id = m.billing_period_id
               LEFT JOIN rooms r ON r.id = m.room_id WHERE b.period = '2026-10'),
refused AS (SELECT property_id FROM billing_periods WHERE period = '2026-12' AND status = 'locked'
            UNION SELECT b.property_id FROM invoices i JOIN monthly_room_records m ON m.id = i.record_id
                  JOIN billing_periods b ON b.id = m.billing_period_id WHERE b.period = '2026-12'),
cnt AS (SELECT property_id, room_number, count(*) AS copies FROM sheet GROUP BY ALL),
hits AS (SELECT property_id, room_number, count(*) AS n, max(id) AS room_id FROM rooms GROUP BY ALL),
lease AS (SELECT DISTINCT ON (room_id) room_id, id FROM leases WHERE status = 'active'
          ORDER BY room_id, end_date DESC, id DESC)
SELECT s.property_id, h.room_id, l.id AS lease_id, s.rent, s.es AS electric_start,
       CAST(s.ee AS DECIMAL(12,2)) AS electric_end, CAST(4000 AS DECIMAL(12,2)) AS electric_rate, s.service_fee,
       CAST(0 AS DECIMAL(14,2)) AS previous_debt
FROM sheet s JOIN cnt c ON c.property_id = s.property_id AND c.room_number = s.room_number
JOIN hits h ON h.property_id = s.property_id AND h.room_number = s.room_number
LEFT JOIN lease l ON l.room_id = h.room_id
WHERE h.n = 1 AND c.copies = 1 AND s.property_id NOT IN (SELECT property_id FROM refused WHERE property_id IS NOT NULL)
"""


# ---------------------------------------------------------------- apply steps

def _key_id(*cols) -> F.Column:
    h = F.sha2(F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def apply_meter_sheet(led: Ledger, imported: dict[str, DataFrame],
                      target_period: str = SHEET_TARGET_PERIOD) -> dict[str, DataFrame]:
    """Next versions of billing periods and records after a sheet import.

    Missing target periods are created open; each imported row overwrites the record
    of (target billing period, room) or becomes a new record. Ids of new rows derive
    from their keys, so a re-run writes the same rows.
    """
    new_periods = imported["new_periods"].select(
        _key_id("property_id", "period").alias("id"), "property_id", "period", "status",
        F.lit(None).cast("date").alias("due_date"), F.lit(None).cast("timestamp").alias("closed_at"),
        F.current_timestamp().alias("created_at"))
    periods = led.billing_periods.unionByName(new_periods)
    target = periods.where(F.col("period") == target_period).select(
        F.col("id").alias("billing_period_id"), "property_id")
    rows = imported["records"].join(target, "property_id")
    existing = led.monthly_room_records.select(F.col("id").alias("_old_id"), "billing_period_id", "room_id",
                                               "created_at")
    rows = rows.join(existing, ["billing_period_id", "room_id"], "left")
    new_records = rows.select(
        F.coalesce("_old_id", _key_id("billing_period_id", "room_id")).alias("id"), "property_id",
        "billing_period_id", "room_id", "lease_id", F.lit(None).cast("string").alias("tenant_id"),
        F.lit(None).cast("date").alias("period_start"), F.lit(None).cast("date").alias("period_end"),
        F.lit(None).cast("date").alias("due_date"), F.lit(None).cast("int").alias("cycle_number"), "rent",
        "electric_start", "electric_end", "electric_rate", F.lit(True).alias("electric_start_confirmed"),
        F.lit(True).alias("electric_end_entered"), "water_start", "water_end", "water_rate",
        F.lit(False).alias("water_end_entered"), "service_fee", "other_fee", "discount", "previous_debt",
        F.coalesce("created_at", F.current_timestamp()).alias("created_at"), F.current_timestamp().alias("updated_at"))
    return {"billing_periods": periods,
            "monthly_room_records": upsert_by_key(led.monthly_room_records, new_records, ["id"])}


def apply_roster_merge(tenants: DataFrame, roster: DataFrame, merged: DataFrame) -> DataFrame:
    """Next version of tenants after a roster merge: updates by id or name, then inserts."""
    r = roster.select("source_row", F.col("property_id").alias("_rprop"), F.trim("full_name").alias("_rname"),
                      F.when(F.trim("identity_number") != "", F.trim("identity_number")).alias("_rnum"))
    m = merged.join(r, "source_row")
    by_id = m.where(F.col("action") == "updated_by_id").select(
        F.col("tenant_id").alias("id"), "_rname", F.col("identity_type").alias("_type"),
        F.col("date_of_birth").alias("_dob"))
    by_name = m.where(F.col("action") == "updated_by_name").select(
        F.col("tenant_id").alias("id"), F.lit(None).cast("string").alias("_rname"),
        F.lit(None).cast("string").alias("_type"), F.col("date_of_birth").alias("_dob"))
    changes = R.top_by(by_id.unionByName(by_name), ["id"], ["_rname", "_type", "_dob"], ["_rname", "_type", "_dob"])
    updated = (tenants.join(changes, "id", "left")
               .withColumn("full_name", F.coalesce("_rname", "full_name"))
               .withColumn("identity_type", F.coalesce("_type", "identity_type"))
               .withColumn("date_of_birth", F.coalesce("_dob", "date_of_birth"))
               .drop("_rname", "_type", "_dob"))
    inserts = (m.where(F.col("action").startswith("inserted"))
               .select(_key_id("_rprop", "source_row").alias("id"), F.col("_rprop").alias("property_id"),
                       F.col("_rname").alias("full_name"), F.lit(None).cast("string").alias("phone"),
                       F.lit(None).cast("string").alias("nationality"), "identity_type",
                       F.col("_rnum").alias("identity_number"), "date_of_birth",
                       F.current_timestamp().alias("created_at")))
    return updated.unionByName(inserts)


def apply_room_catalog_seed(rooms: DataFrame, seeded: DataFrame) -> DataFrame:
    """Next version of rooms with the seeded rooms added (ids derived from their key)."""
    new = seeded.select(_key_id("property_id", "room_number").alias("id"), "property_id", "room_number", "floor",
                        F.lit(None).cast("decimal(8,2)").alias("area"), "base_rent", "status",
                        F.current_timestamp().alias("created_at"))
    return rooms.unionByName(new)
