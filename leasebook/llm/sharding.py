"""Contiguous shards of nearly equal byte size, cut from a distributed prefix sum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasebook.llm.tables import corpus_table
from leasebook.sources.stored import stored


def contiguous_shards(rows: DataFrame, size: Column, order: list[str], shards: int) -> DataFrame:
    """Deal rows into ``shards`` contiguous runs, in ``order``, of nearly equal total ``size``.

    Rows are range partitioned, each partition's total is summed, and the running total of
    the partitions before it turns a row's place in its partition into its place in the
    whole table. A row goes to the shard that holds its middle byte, so a shard misses its
    target by at most one row.

    Returns the given columns with ``shard`` (from 0) and ``slot`` (place in the shard,
    gapless from 0); given columns of these names are replaced. A null size counts as 0,
    null keys come first, and rows equal in ``order`` are told apart by their place in the
    input, so one key may hold any share of the rows. An empty table gives no rows; if all
    sizes are 0, all rows are in shard 0.
    """
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row"),
                        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                        F.struct(*order).alias("key"), F.monotonically_increasing_id().alias("nth"))
    # Range bounds are sampled, so the partitioned rows are written before they are read twice.
    parts = stored(keyed.repartitionByRange("key", "nth").withColumn("part", F.spark_partition_id()), "shard-parts")

    every = Window.orderBy("part")
    before = every.rowsBetween(Window.unboundedPreceding, -1)
    totals = (parts.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
              .select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                      F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                      F.sum("bytes").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
                      .alias("bytes_total")))
    inside = Window.partitionBy("part").orderBy("key", "nth")
    start = F.sum("size").over(inside) - F.col("size") + F.col("bytes_before")
    middle = (start * 2 + F.col("size")) / F.nullif(F.col("bytes_total") * 2, F.lit(0))
    placed = (parts.join(F.broadcast(totals), "part")  # one row per partition
              .select("row", F.least(F.floor(F.coalesce(middle, F.lit(0)) * shards), F.lit(shards - 1)).cast("int").alias("shard"),
                      (F.row_number().over(inside) + F.col("rows_before")).alias("place")))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return (placed.join(F.broadcast(firsts), "shard")  # one row per shard
            .select("row.*", "shard", (F.col("place") - F.col("first")).alias("slot")))


def write_shards(sharded: DataFrame, path: str, tasks_per_shard: int = 32) -> None:
    """Write each shard to its own folder ``shard=N`` under ``path``, by several tasks each."""
    (sharded.repartition(F.col("shard"), F.col("slot") % tasks_per_shard)
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))


def document_shards(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """All documents in id order, dealt into shards of nearly equal UTF-8 size (one byte more a document)."""
    text = F.coalesce("text", F.lit(""))
    documents = corpus_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return (contiguous_shards(documents, F.col("size"), ["doc_id"], shards)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")))
