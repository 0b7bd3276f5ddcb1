"""Packing tokenized documents into training sequences by minimum bin slack."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasebook.llm.tables import corpus_table, expand_texts
from leasebook.sources.stored import stored

CAPACITY = 2048
END_OF_DOCUMENT = 0
TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Byte strings and special tokens, with their ids, of a byte-level BPE ``tokenizer.json``.

    The file writes bytes as characters: printable ones as themselves, the others as the
    characters from 256 on, in order.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return ranks, special


def tokenized_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each document, ended by id 0 and cut into pieces of at most ``capacity``.

    Replaces ``text`` by ``piece`` (from 0), ``start`` (tokens before it), ``length`` and
    ``tokens`` (unsigned 32-bit little-endian ids). Only documents over ``capacity`` are cut;
    all their pieces are full but the first. A null or empty text gives the end id alone.
    The vocabulary file is read once, here, and sent to the workers.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_file))
    encoders: list[tiktoken.Encoding] = []

    def pieces(text: str | None) -> tuple:
        if not encoders:
            ranks, special = vocabulary.value
            encoders.append(tiktoken.Encoding("corpus", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special))
        ids = encoders[0].encode_to_numpy(text or "", allowed_special="all")
        ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
        starts = np.arange(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        starts = np.concatenate([[0], starts[:-1]]).astype(np.int64)
        lengths = np.diff(starts, append=len(ids)).astype(np.int32)
        return (np.arange(len(starts), dtype=np.int32), starts, lengths,
                [ids[s:s + n].tobytes() for s, n in zip(starts, lengths)])

    return expand_texts(documents, pieces, "piece int, start long, length int, tokens binary")


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Lengths (and how many of each) that fill a bin best, the longest one left included.

    Subset sums are the bits of one integer: adding a length shifts it. Lengths are added
    from the longest down until the bin can be filled exactly, so long ones are used first.
    """
    longest = max(counts)
    room = capacity - longest
    sums, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        if left <= 0:
            continue
        steps.append((length, sums))
        take = 1
        while left > 0:  # 1, 2, 4, ... copies at a time reach every number of copies
            take = min(take, left)
            sums |= sums << take * length & mask
            left -= take
            take *= 2
        if sums >> room:
            break
    rest = sums.bit_length() - 1
    chosen = {longest: 1}
    for length, before in reversed(steps):
        while not before >> rest & 1:
            rest -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def bin_plan(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Bins for ``counts`` pieces of each length, as runs of equal bins.

    The fullest combination is used as often as the counts allow, so each run uses up a
    length or nearly so: the plan has some thousand rows at most, for any number of pieces.
    A row says that pieces ``first``, ``first`` + 1, ... of ``length`` go ``per_bin`` to a bin,
    from ``bin`` on, and from place ``offset`` on in each.
    """
    counts = {length: n for length, n in counts.items() if n}
    used, rows, bins = dict.fromkeys(counts, 0), [], 0
    while counts:
        chosen = fullest_combination(counts, capacity)
        times, offset = min(counts[length] // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            rows.append((length, used[length], n, bins, offset))
            offset += n * length
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        bins += times
    return pd.DataFrame(rows, columns=["length", "first", "per_bin", "bin", "offset"]).sort_values(["length", "first"])


def fill_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Only the number of pieces of each length matters for the plan, so the driver sees at
    most ``capacity`` counts. Pieces of one length are numbered next to the data: the number
    in the partition plus those of the partitions before it. Given columns named like the
    added ones are replaced; an empty table gives no rows.
    """
    carried = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(pieces.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), "length",
                                F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("nth")), "pieces")
    counts = rows.groupBy("length", "part").count()
    plan = bin_plan({r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}, capacity)
    keys = plan["length"].to_numpy() << 44 | plan["first"].to_numpy()
    first, per_bin, bins, offsets = (plan[c].to_numpy() for c in ("first", "per_bin", "bin", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        at = np.searchsorted(keys, length << 44 | number, side="right") - 1
        nth = number - first[at]
        return pd.DataFrame({"sequence_id": bins[at] + nth // per_bin[at], "offset": offsets[at] + nth % per_bin[at] * length})

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("nth")) - 1 + F.col("earlier")
    return (rows.join(earlier, ["length", "part"]).select("row", place("length", number).alias("place"))
            .select("row.*", "place.*"))


def packed_documents(documents: DataFrame, tokenizer_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of all documents with their place in training sequences.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``tokens``, ``sequence_id`` and
    ``offset``. Tokens are stored once and shuffled once; the packing itself moves only lengths.
    """
    pieces = tokenized_pieces(documents.select("doc_id", "text"), tokenizer_file or default_tokenizer(), capacity)
    pieces = stored(pieces.withColumn("piece_row", F.monotonically_increasing_id()), "tokens")
    places = fill_sequences(pieces.select("piece_row", "length"), capacity).drop("length")
    return pieces.join(places, "piece_row").drop("piece_row")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place and token checksum of every piece of every document, in sequences of 2,048 tokens."""
    pieces = tokenized_pieces(corpus_table(spark, folder, "documents").select("doc_id", "text"), default_tokenizer())
    narrow = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return fill_sequences(narrow).withColumn("length", F.col("length").cast("long"))
