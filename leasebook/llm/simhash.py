"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.functions.components import connected_components
from leasebook.llm.tables import corpus_table, document_key
from leasebook.sources.stored import stored

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
GROUP_LIMIT = 1 << 17  # prints compared in one piece; larger block groups are split
HASH_SEED = 42


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text: each bit is set if it is set in over half of the shingles' hashes."""
    words = (text or "").encode().lower().split()  # on bytes: only A-Z are lowered
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    bounds = list(zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
    set_bits = np.zeros(BITS, np.int64)
    for at in range(0, len(bounds), 1 << 15):
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], HASH_SEED) for s, e in bounds[at:at + (1 << 15)]], "<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(set_bits * 2 > len(bounds), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit fingerprint (as a signed long) of a text column; null and wordless texts give 0."""

    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return prints(text)


def block_masks(count: int, max_distance: int) -> list[int]:
    """Bit masks of the cheapest blocking in which close prints always agree.

    Of m blocks, prints within ``max_distance`` bits agree in m - max_distance at least, so a
    table for each such choice of blocks misses no pair. More blocks make longer keys, hence
    fewer chance meetings, but more tables; the choice follows the number of prints.
    """

    def cost(blocks: int) -> float:
        kept = blocks - max_distance
        tables = len(list(combinations(range(blocks), kept)))
        return tables * (1 + count / 2 ** (BITS * kept // blocks))

    blocks = min(range(max_distance + 1, max_distance + 5), key=cost)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    return [sum(chosen) - (1 << BITS) * (sum(chosen) >= 1 << (BITS - 1))  # as a signed long
            for chosen in combinations(parts, blocks - max_distance)]


def group_links(prints: np.ndarray, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect what is connected within ``max_distance`` bits: fewer than there are prints.

    Walks from print to print and compares each only with those not reached yet, so a dense
    group of near copies takes about one pass.
    """
    left = prints
    while len(left):
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            for one in reached.pop():
                near = np.bitwise_count(left ^ one) <= max_distance
                if near.any():
                    found, left = left[near], left[~near]
                    yield np.full(len(found), one), found
                    reached.append(found)
                    if not len(left):
                        break


def sorted_links(group: np.ndarray, prints: np.ndarray, max_distance: int) -> pd.DataFrame:
    """Links within each run of equal ``group``."""
    starts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
    sizes = np.diff(starts, append=len(group))
    pairs = starts[sizes == 2]
    near = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_distance
    found = [(prints[pairs][near], prints[pairs + 1][near])]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        found += group_links(prints[start:start + size], max_distance)
    return pd.DataFrame({side: np.concatenate(links).view(np.int64) for side, links in zip("ab", zip(*found))})


def large_blocks(keyed: DataFrame, rows: int, limit: int) -> DataFrame:
    """Each ``block`` that over ``limit`` of the ``rows`` share, and into how many ``pieces`` to cut it.

    Nearly every block has few rows, so counting each would move almost all of them. Blocks are first
    counted many at a time, by a hash, and then one by one where such a lot is over the limit.
    """
    dealt = keyed.select("block", F.pmod(F.xxhash64("block"), F.lit(8 * rows // limit)).alias("lot"))
    full = dealt.groupBy("lot").count().where(F.col("count") > limit)
    return (dealt.join(F.broadcast(full), "lot", "left_semi").groupBy("block").count().where(F.col("count") > limit)
            .select("block", F.ceil(F.col("count") / limit).cast("int").alias("pieces")))


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """Links ``a``, ``b`` between distinct 64-bit prints (column ``print``) that connect all close ones.

    Every print meets those that share a block key with it, and the bit distance is checked.
    Of a group that shares a key, only links enough to connect it are returned, never all
    pairs. A group over ``group_limit`` is cut into pieces, and each two pieces meet in a
    task of their own.
    """
    count = prints.count()
    masks = block_masks(count, max_distance)
    keyed = prints.select("print", F.explode(F.array(*[
        F.struct(F.lit(i).alias("mask"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)]))
        .alias("block"))
    if count > group_limit:
        large = F.broadcast(large_blocks(keyed, count * len(masks), group_limit))  # a row for each group_limit rows at most
        keyed = keyed.join(large, "block", "left").withColumn("pieces", F.coalesce("pieces", F.lit(1)))
        own = F.pmod(F.xxhash64("print"), F.col("pieces")).cast("int")
        keyed = keyed.withColumn("own", own).select("print", "block", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("pieces") - 1),
            lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high")))).alias("piece"))
    else:
        keyed = keyed.withColumn("piece", F.struct(F.lit(0).alias("low"), F.lit(0).alias("high")))
    groups = keyed.select("print", F.xxhash64("block", "piece").alias("group"))

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        for batch in batches:
            group = np.concatenate([group, batch["group"].to_numpy()])
            values = np.concatenate([values, batch["print"].to_numpy().view(np.uint64)])
            cut = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last group may go on
            yield sorted_links(group[:cut], values[:cut], max_distance)
            group, values = group[cut:], values[cut:]
        yield sorted_links(group, values, max_distance)

    return groups.repartition("group").sortWithinPartitions("group").mapInPandas(linked, "a long, b long")


def near_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to.

    Returns ``doc_id``, ``print`` and ``component_id``, the smallest ``doc_id`` reachable over
    links of at most ``max_distance`` differing bits, with one row per input row. Equal texts
    share a fingerprint and so a group; documents without words all have fingerprint 0.
    ``component_id`` is null only if no document of the group has an id.
    """
    prints = stored(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "prints")
    return prints.join(print_groups(prints, max_distance), "print").select("doc_id", "print", "component_id")


def print_groups(prints: DataFrame, max_distance: int) -> DataFrame:
    """``component_id`` of each distinct ``print``: the smallest ``doc_id`` among connected prints."""
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")), "distinct-prints")
    groups = connected_components(near_links(distinct.select("print"), max_distance))
    of_print = (distinct.join(groups, F.col("print") == F.col("node"), "left")
                .select("print", "first_id", F.coalesce("component", "print").alias("component")))
    ids = of_print.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return of_print.join(ids, "component").select("print", "component_id")


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """Drop near copies: of each group one document stays, that with the smallest id (nulls first).

    Columns are unchanged. Rows equal in id and text are copies of each other too.
    """
    keyed = documents.select(document_key().alias("doc_id"), fingerprint(F.col("text")).alias("print"))
    kept = print_groups(stored(keyed, "prints"), MAX_DISTANCE).select(F.col("component_id").alias("key")).distinct()
    rows = documents.select(F.struct("*").alias("row"), document_key().alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def document_near_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-copy group of every document."""
    groups = near_groups(corpus_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
