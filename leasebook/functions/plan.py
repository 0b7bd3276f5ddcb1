"""Plan-shaping helpers: size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated size a side may have to be shipped to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a DataFrame's optimized plan (no job is run)."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the plan's size estimate is under ``limit``.

    Above the limit (or without an estimate) the DataFrame is returned unchanged and
    Spark keeps a shuffle join, which adaptive execution may still turn into a
    broadcast once it has measured the real size.
    """
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def rank_within(df: DataFrame, group: str, order: list, name: str, partitions: int | None = None) -> DataFrame:
    """1-based position of each row within its ``group`` by ``order`` (a total order).

    Equal to ``row_number() over (partition by group order by ...)``, but a group
    holding a large share of the rows is not sorted by one task: rows are range
    partitioned on (group, order) so a hot group spans many partitions, each row gets
    its position inside its partition, and a small table of per-(partition, group)
    counts turns that into the position within the group.

    Range bounds come from sampling, so the partitioned rows are checkpointed to the
    shared checkpoint folder before both the positions and the counts read them.
    """
    from pyspark.sql import Window

    from leasebook.session import checkpoint_root

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = df.withColumn("_rk", F.struct(*order))
    checkpoint_root(spark)
    ranged = (keyed.repartitionByRange(n, F.col(group), F.col("_rk"))
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    local = Window.partitionBy("_part", group).orderBy("_rk")
    placed = ranged.withColumn("_pos", F.row_number().over(local))
    counts = placed.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select(F.col("_part").alias("_opart"), F.col(group).alias("_ogroup"), "_offset"))
    on = (F.col("_part") == F.col("_opart")) & F.col(group).eqNullSafe(F.col("_ogroup"))
    return (placed.join(broadcast_if_small(offsets), on)
            .withColumn(name, (F.col("_offset") + F.col("_pos")).cast("int"))
            .drop("_rk", "_part", "_pos", "_offset", "_opart", "_ogroup"))


# Session setting that switches running sums to the distributed form (for ledgers
# where one lease, room or invoice holds a large share of all rows).
DISTRIBUTED_SEQUENCES = "leasebook.sequences.distributed"


def running_within(df: DataFrame, groups: list[str], order: list, sums: dict, rank: str | None = None,
                   distributed: bool | None = None, partitions: int | None = None,
                   maxes: dict | None = None) -> DataFrame:
    """Running sums and maxima (and optionally a 1-based rank) within groups, in a total order.

    By default a window per group with a running frame. With ``distributed`` (or the
    session setting ``leasebook.sequences.distributed=true``) the rows are range
    partitioned on (group, order) and checkpointed, each partition computes local
    running sums, and per-(partition, group) totals turn them into group-wide values,
    so no group is ordered by a single task however large it is.
    """
    from pyspark.sql import Window

    spark = df.sparkSession
    if distributed is None:
        distributed = spark.conf.get(DISTRIBUTED_SEQUENCES, "false").lower() == "true"
    if not distributed:
        w = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding,
                                                                    Window.currentRow)
        out = df
        for name, value in sums.items():
            out = out.withColumn(name, F.sum(value).over(w))
        for name, value in (maxes or {}).items():
            out = out.withColumn(name, F.max(value).over(w))
        if rank:
            out = out.withColumn(rank, F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("int"))
        return out

    from leasebook.session import checkpoint_root

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = list(sums)
    max_names = list(maxes or {})
    keyed = (df.withColumn("_g", F.struct(*[F.col(g) for g in groups])).withColumn("_rk", F.struct(*order))
             .select("*", *[F.col(v).alias(f"_v{i}") if isinstance(v, str) else v.alias(f"_v{i}")
                            for i, v in enumerate(sums.values())],
                     *[F.col(v).alias(f"_x{i}") if isinstance(v, str) else v.alias(f"_x{i}")
                       for i, v in enumerate((maxes or {}).values())]))
    checkpoint_root(spark)
    ranged = (keyed.repartitionByRange(n, F.col("_g"), F.col("_rk"))
              .withColumn("_part", F.spark_partition_id())).checkpoint(eager=True)
    local = (Window.partitionBy("_part", "_g").orderBy("_rk")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = ranged.withColumn("_pos", F.row_number().over(Window.partitionBy("_part", "_g").orderBy("_rk")))
    for i in range(len(names)):
        placed = placed.withColumn(f"_l{i}", F.sum(f"_v{i}").over(local))
    for i in range(len(max_names)):
        placed = placed.withColumn(f"_lx{i}", F.max(f"_x{i}").over(local))
    totals = placed.groupBy("_part", "_g").agg(F.count(F.lit(1)).alias("_n"),
                                               *[F.sum(f"_v{i}").alias(f"_t{i}") for i in range(len(names))],
                                               *[F.max(f"_x{i}").alias(f"_tx{i}") for i in range(len(max_names))])
    before = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col("_part").alias("_opart"), F.col("_g").alias("_og"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_on"),
        *[F.sum(f"_t{i}").over(before).alias(f"_o{i}") for i in range(len(names))],
        *[F.max(f"_tx{i}").over(before).alias(f"_ox{i}") for i in range(len(max_names))])
    on = (F.col("_part") == F.col("_opart")) & F.col("_g").eqNullSafe(F.col("_og"))
    out = placed.join(broadcast_if_small(offsets), on)
    for i, name in enumerate(names):
        # like SQL SUM: null only while every value so far is null
        before_sum, local_sum = F.col(f"_o{i}"), F.col(f"_l{i}")
        out = out.withColumn(name, F.when(before_sum.isNull() & local_sum.isNull(), F.lit(None))
                             .otherwise(F.coalesce(before_sum, F.lit(0)) + F.coalesce(local_sum, F.lit(0))))
    for i, name in enumerate(max_names):
        out = out.withColumn(name, F.greatest(F.col(f"_ox{i}"), F.col(f"_lx{i}")))
    if rank:
        out = out.withColumn(rank, (F.col("_on") + F.col("_pos")).cast("int"))
    helper = ["_g", "_rk", "_part", "_pos", "_opart", "_og", "_on"] + \
        [f"_{p}{i}" for i in range(len(names)) for p in ("v", "l", "o")] + \
        [f"_{p}{i}" for i in range(len(max_names)) for p in ("x", "lx", "ox")]
    return out.drop(*helper)
