"""Removing lines and runs of lines that already occurred earlier in the corpus, by winnowing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.llm.tables import corpus_table, document_key, expand_texts
from leasebook.sources.stored import stored

WINDOW = 2
ALONE_BYTES = 20  # a shorter line, such as a closing bracket, is a repeat only beside another


def line_grams(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of what may be repeated: the hash, its first line, and the number of lines it stands for.

    Blank lines are skipped and outer white space of a line is ignored. Lines of
    ``ALONE_BYTES``, and the line of a text that has no other, stand for themselves. Shorter
    ones are hashed together with each neighbour. Of every ``WINDOW`` neighbouring lines the one
    with the smallest hash (the last of equals) is selected; short selected lines are listed as
    standing for no line, and show only which texts to compare.
    """
    lines = [(i, line.strip().encode()) for i, line in enumerate((text or "").split("\n"))]
    lines = [(i, line) for i, line in lines if line]
    count = len(lines)
    if not count:
        return np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int8)
    places = np.array([i for i, _ in lines], np.int32)
    hashes = np.array([xxhash.xxh64_intdigest(line) for _, line in lines], np.uint64)
    alone = np.array([len(line) >= ALONE_BYTES or count == 1 for _, line in lines])
    selected = np.zeros(count, bool)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, min(WINDOW, count))
    last_smallest = windows.shape[1] - 1 - windows[:, ::-1].argmin(1)
    selected[np.arange(len(windows)) + last_smallest] = True
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ hashes[1:]
    pairs = (pairs ^ (pairs >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    parts = ((hashes, alone, 1), (hashes, selected & ~alone, 0), (pairs, ~(alone[:-1] & alone[1:]), 2))
    return (np.concatenate([values[chosen] for values, chosen, _ in parts]).view(np.int64),
            np.concatenate([places[:len(chosen)][chosen] for _, chosen, _ in parts]),
            np.concatenate([np.full(chosen.sum(), size, np.int8) for _, chosen, size in parts]))


def repeated_runs(documents: DataFrame) -> DataFrame:
    """What occurred before, per document: ``doc`` and a list ``repeats`` of (line, lines).

    Single lines that occur twice or more point to the documents that share some. Only these
    are compared further: each line or pair but the first in order of id and line is a repeat.
    Aggregates are stored before they are joined, which lets Spark split a line that very many
    documents have.
    """
    keyed = documents.select(document_key().alias("doc"), "text")
    grams = stored(expand_texts(keyed, line_grams, "gram long, line int, lines byte"), "line-grams")
    single = grams.where("lines < 2")
    shared = stored(single.groupBy("gram").count().where("count > 1").select("gram"), "repeated-grams")
    sharing = single.join(shared, "gram", "left_semi").select("doc").distinct()
    near = stored(grams.where("lines > 0").join(sharing, "doc", "left_semi"), "shared-grams")
    firsts = near.groupBy("gram").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = near.join(stored(firsts.drop("n"), "first-grams"), "gram").where(F.struct("doc", "line") != F.col("first"))
    return later.groupBy("doc").agg(F.collect_list(F.struct("line", "lines")).alias("repeats"))


def without_runs(text: str, repeats: list[dict]) -> tuple[str, int]:
    """The text without its repeated lines and pairs of lines, and the number of lines removed."""
    lines = text.split("\n")
    filled = [i for i, line in enumerate(lines) if line.strip()]
    place = {line: n for n, line in enumerate(filled)}
    gone = {i for r in repeats for i in filled[place[r["line"]]:place[r["line"]] + r["lines"]]}
    return "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def with_unique_lines(documents: DataFrame) -> DataFrame:
    """Replace ``text`` by the text without repeated lines and add ``removed_lines``.

    The first occurrence, in order of ``doc_id`` (nulls first) and line, stays. A line shorter
    than ``ALONE_BYTES`` goes only with a neighbour that it had before, or as a whole text. Null and empty texts are unchanged. Rows equal in id and text
    count as one document, so both keep or lose the same lines.
    """

    @F.pandas_udf("text string, removed_lines int")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, repeats in batches:
            yield pd.DataFrame([(t, 0) if r is None or t is None else without_runs(t, list(r))
                                for t, r in zip(texts, repeats)], columns=["text", "removed_lines"])

    carried = [c for c in documents.columns if c not in ("text", "removed_lines")]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), "text", document_key().alias("doc"))
    found = rows.join(repeated_runs(documents), "doc", "left").select("row", cut("text", "repeats").alias("cut"))
    return found.select("row.*", "cut.*")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Documents without repeated lines, columns unchanged; those with nothing left are dropped."""
    cut = with_unique_lines(documents.select("doc_id", "text", F.struct("*").alias("row")))
    return (cut.where((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
            .select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns]))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated lines, and the number of lines removed."""
    return with_unique_lines(corpus_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "removed_lines", "text")
