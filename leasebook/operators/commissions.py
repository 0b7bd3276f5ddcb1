"""Sales-agent commissions: calculation, listing, report and leaderboard.

A commission is one twelfth of the monthly rent per full 30 days of contract,
computed by exact decimal division and rounded half up to two places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.functions import rules as R
from leasebook.functions.plan import broadcast_if_small
from leasebook.schemas import PERCENT, TOTAL
from leasebook.sources.ledger import Ledger

# Commission rate recorded on each commission (percent of a year's rent).
RATE_SNAPSHOT = "8.33"
DAYS_PER_COMMISSION_MONTH = 30


def commissions_frame(leases: DataFrame, agents: DataFrame) -> DataFrame:
    """One commission per lease that names an agent (none paid, none cancelled)."""
    days = F.datediff("end_date", "start_date")
    months = F.floor(days / DAYS_PER_COMMISSION_MONTH)
    a = broadcast_if_small(agents.select(F.col("id").alias("sales_agent_id"),
                                         F.col("full_name").alias("agent_name"),
                                         F.col("status").alias("agent_status")))
    return (leases.where(F.col("sales_agent_id").isNotNull())
            .withColumn("rental_days", days.cast("int")).withColumn("months", months.cast("int"))
            .join(a, "sales_agent_id", "left")
            .select(F.col("id").alias("lease_id"), "sales_agent_id", "property_id", "rental_days", "months",
                    "agent_name", "agent_status",
                    R.money(F.round(F.col("monthly_rent") * F.col("months"), 2)).alias("base"),
                    R.money(F.round(F.col("monthly_rent") * F.col("months") / F.lit(12), 2)).alias("amount"),
                    F.lit(RATE_SNAPSHOT).cast(PERCENT).alias("rate_snapshot"),
                    R.zero_money().alias("paid"), F.lit("pending").alias("status"),
                    "end_date", "ended_at", "start_date", "monthly_rent", F.col("status").alias("lease_status")))


def commission_calc(spark: SparkSession, root: str) -> DataFrame:
    """Commission of each lease with an agent: rental days, months, base, amount, status."""
    led = Ledger.of(spark, root)
    c = commissions_frame(led.leases, led.sales_agents)
    return c.select("lease_id", "sales_agent_id", "rental_days", "months", "base", "amount", "rate_snapshot",
                    F.coalesce(F.col("agent_status") == "active", F.lit(False)).alias("agent_active"), "status")


def commission_listing(spark: SparkSession, root: str, property_id: str | None = None,
                       sales_agent_id: str | None = None, status: str | None = None) -> DataFrame:
    """Commission list per lease with agent and building, optionally filtered."""
    led = Ledger.of(spark, root)
    c = commissions_frame(led.leases, led.sales_agents)
    if property_id:
        c = c.where(F.col("property_id") == property_id)
    if sales_agent_id:
        c = c.where(F.col("sales_agent_id") == sales_agent_id)
    if status:
        c = c.where(F.col("status") == status)
    props = broadcast_if_small(led.properties.select(F.col("id").alias("property_id"), "property_code"))
    return (c.join(props, "property_id", "left")
            .select("lease_id", "sales_agent_id", "agent_name", "property_code", "amount", "paid",
                    R.money(R.non_negative(F.col("amount") - F.col("paid"))).alias("due"), "status"))


def commission_report(spark: SparkSession, root: str) -> DataFrame:
    """Commission totals by agent, by building and overall (one grouping-sets aggregate)."""
    led = Ledger.of(spark, root)
    c = (commissions_frame(led.leases, led.sales_agents)
         .withColumn("agent_key", F.when(F.col("agent_status").isNotNull(), F.col("sales_agent_id"))
                     .otherwise(F.lit("unknown")))
         .withColumn("property_key", F.coalesce("property_id", F.lit("unknown"))))
    due = R.non_negative(F.col("amount") - F.col("paid"))
    g = c.groupingSets([["agent_key"], ["property_key"], []], "agent_key", "property_key").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("commissions"),
        R.total(F.sum("amount")).alias("amount"), R.total(F.sum("paid")).alias("paid"),
        R.total(F.sum(due)).alias("due"))
    level = (F.when(F.col("_gid") == 1, F.lit("agent")).when(F.col("_gid") == 2, F.lit("property"))
             .otherwise(F.lit("total")))
    key = (F.when(F.col("_gid") == 1, F.col("agent_key")).when(F.col("_gid") == 2, F.col("property_key"))
           .otherwise(F.lit("all")))
    return g.select(level.alias("level"), key.alias("group_key"), F.col("commissions").cast("bigint"),
                    "amount", "paid", "due")


def agent_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Per agent: contracts brought and total, paid and due commission; zeros for none."""
    led = Ledger.of(spark, root)
    c = commissions_frame(led.leases, led.sales_agents)
    per = c.groupBy("sales_agent_id").agg(
        F.count(F.lit(1)).alias("contracts"), F.sum("amount").alias("total"), F.sum("paid").alias("paid"),
        F.sum(R.non_negative(F.col("amount") - F.col("paid"))).alias("due"))
    agents = led.sales_agents.select(F.col("id").alias("sales_agent_id"), "full_name", "status")
    z = F.lit(0)
    return (agents.join(per, "sales_agent_id", "left")
            .select(F.col("sales_agent_id").alias("agent_id"), "full_name", "status",
                    F.coalesce("contracts", z).cast("bigint").alias("contracts"),
                    *[R.total(F.coalesce(x, z)).cast(TOTAL).alias(x) for x in ("total", "paid", "due")]))


def building_agent_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """For every building and sales agent: contracts there, and commission booked, paid and due.

    Commissions count for the agent they name, on leases that name any agent; cancelled ones
    add no money. Where no lease of the building names the agent, ``contracts`` is the number
    of the agent's commissions there.
    """
    led = Ledger.of(spark, root)
    leases = led.leases.where(F.col("sales_agent_id").isNotNull())
    named = leases.groupBy("property_id", F.col("sales_agent_id").alias("agent_id")).agg(F.count(F.lit(1)).alias("named"))
    live = ~F.col("status").eqNullSafe("cancelled")
    booked = (led.payables.where(F.col("payable_type") == "commission").drop("property_id")
              .join(leases.select(F.col("id").alias("lease_id"), "property_id"), "lease_id")
              .groupBy("property_id", F.col("sales_agent_id").alias("agent_id"))
              .agg(F.count(F.lit(1)).alias("commissions"), F.sum(F.when(live, F.col("amount"))).alias("total"),
                   F.sum(F.when(live, F.col("paid_amount"))).alias("paid"),
                   F.sum(F.when(live, R.non_negative(F.col("amount") - F.col("paid_amount")))).alias("due")))
    pairs = led.properties.select(F.col("id").alias("property_id")).crossJoin(led.sales_agents.select(F.col("id").alias("agent_id")))
    keys = ["property_id", "agent_id"]
    return pairs.join(named, keys, "left").join(booked, keys, "left").select(
        *keys, F.coalesce("named", "commissions", F.lit(0)).cast("bigint").alias("contracts"),
        *[R.total(F.coalesce(c, F.lit(0))).cast(TOTAL).alias(c) for c in ("total", "paid", "due")])


# ---------------------------------------------------------------- the same results stated in SQL

_COMMISSIONS = """
c AS (SELECT l.id AS lease_id, l.sales_agent_id, l.property_id, CAST(l.end_date - l.start_date AS INTEGER) AS rental_days,
             CAST(floor((l.end_date - l.start_date) / 30) AS INTEGER) AS months,
             CAST(round(l.monthly_rent * floor((l.end_date - l.start_date) / 30), 2) AS DECIMAL(14,2)) AS base,
             CAST(round(l.monthly_rent * floor((l.end_date - l.start_date) / 30) / 12, 2) AS DECIMAL(14,2)) AS amount,
             a.id AS agent_found, a.status AS agent_status, a.full_name AS agent_name
      FROM leases l LEFT JOIN sales_agents a ON a.id = l.sales_agent_id WHERE l.sales_agent_id IS NOT NULL)
"""

COMMISSION_CALC_SQL = """
WITH """ + _COMMISSIONS + """
SELECT lease_id, sales_agent_id, rental_days, months, base, amount, CAST(8.33 AS DECIMAL(5,2)) AS rate_snapshot,
       coalesce(agent_status = 'active', false) AS agent_active, 'pending' AS status
FROM c
"""

AGENT_LEADERBOARD_SQL = """
WITH """ + _COMMISSIONS + """
SELECT a.id AS agent_id, a.full_name, a.status, count(c.lease_id) AS contracts,
       CAST(coalesce(sum(c.amount), 0) AS DECIMAL(18,2)) AS total, CAST(0 AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(sum(greatest(0, c.amount)), 0) AS DECIMAL(18,2)) AS due
FROM sales_agents a LEFT JOIN c ON c.sales_agent_id = a.id GROUP BY a.id, a.full_name, a.status
"""

COMMISSION_REPORT_SQL = """
WITH """ + _COMMISSIONS + """
SELECT 'agent' AS level, CASE WHEN agent_found IS NULL THEN 'unknown' ELSE sales_agent_id END AS group_key,
       count(*) AS commissions, sum(amount) AS amount, CAST(0 AS DECIMAL(18,2)) AS paid, sum(greatest(0, amount)) AS due
FROM c GROUP BY 2
UNION ALL
SELECT 'property', coalesce(property_id, 'unknown'), count(*), sum(amount), 0, sum(greatest(0, amount)) FROM c GROUP BY 2
UNION ALL
SELECT 'total', 'all', count(*), sum(amount), 0, sum(greatest(0, amount)) FROM c
"""

COMMISSION_LISTING_SQL = """
WITH """ + _COMMISSIONS + """
SELECT c.lease_id, c.sales_agent_id, c.agent_name, p.property_code, c.amount, CAST(0 AS DECIMAL(14,2)) AS paid,
       greatest(0, c.amount) AS due, 'pending' AS status
FROM c LEFT JOIN properties p ON p.id = c.property_id
"""
