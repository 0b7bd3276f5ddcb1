"""Quality rules whose cut-offs adapt to each language and source.

Fixed cut-offs fit one kind of text: what is normal in a forum is junk in an encyclopedia.
Here mergeable quantile sketches describe what is usual per language and source, and a
document is dropped when a measure lies far outside of that.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leasebook.llm.tables import corpus_table
from leasebook.sources.stored import stored

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks")
COUNTS_SCHEMA = ", ".join(f"{name} long" for name in COUNTS)

# Measure, the upper quantile that shows how far usual documents reach, and a small guard for
# groups without any spread. Few documents repeat themselves at all, so the spread of
# repeats shows only far up.
MEASURES = {
    "symbols": ("try_divide(n_symbols, word_chars)", 0.9, 0.02),
    "dup_lines": ("try_divide(n_dup_lines, n_lines)", 0.99, 0.05),
    "repeats": ("try_divide(n_repeat_words, n_words)", 0.99, 0.02),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.9, 0.02),
    "marks": ("try_divide(n_marks, n_words)", 0.9, 0.03),
    "word_length": ("try_divide(word_chars, n_words)", 0.9, 0.4),
}
SPREADS = 2.0  # allowed distance above the upper quantile, in distances from the median to it
STEP = 1.01  # quantiles are right within one per cent
SMALLEST = 1e-6  # what is less counts as zero
EVEN_GROUP = 200  # documents at which a group's own limit counts as much as that of the larger group around it

CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")


def repeated_words(words: list[bytes]) -> int:
    """Number of words covered by three-word windows that occur twice or more."""
    if len(words) < 4:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    windows = ids[:-2] * len(known) + ids[1:-1]
    if len(known) >= 1 << 21:  # three ids would overflow 64 bits
        windows = np.unique(windows, return_inverse=True)[1]
    windows = windows * len(known) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    found = np.concatenate([order[1:][same], order[:-1][same]])
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[found + shift] = True
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text; a null text has no words."""
    text = text or ""
    words = text.encode().split()  # on bytes: ASCII white space only
    seen: set[str] = set()
    lines = repeated_lines = 0
    for line in text.split("\n"):
        if line.strip(SPACES):
            lines += 1
            repeated_lines += line in seen
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), lines,
            repeated_lines, repeated_words(words), len(CAPITAL.findall(text)), text.count("!") + text.count("?"))


def measured(text: Column) -> Column:
    """A struct of ``COUNTS`` for a text column."""

    @F.pandas_udf(COUNTS_SCHEMA)
    def counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([text_counts(t) for t in batch], columns=list(COUNTS), dtype="int64")

    return counts(text)


def usual_ranges(documents: DataFrame) -> DataFrame:
    """Highest accepted value of each measure, per ``lang`` and ``source``.

    A sketch counts the values of a measure in a group by their magnitude, in steps of ``STEP``.
    Such counts add up: sketches of sources merge into those of languages, and these into one of
    all documents, without reading the documents again, and the result is always the same. The more
    documents a group has, the more its own limit counts beside that of the larger group. Returns a
    row per group found, with columns ``most_<measure>``.
    """
    values = F.array(*[F.struct(F.lit(name).alias("measure"), F.expr(value).cast("double").alias("value")) for name, (value, _, _) in MEASURES.items()])
    magnitude = F.when(F.col("value") > SMALLEST, F.ceil(F.log("value") / math.log(STEP))).otherwise(F.lit(None)).alias("magnitude")
    sketches = stored(documents.select("lang", "source", F.inline(values)).groupBy("lang", "source", "measure", magnitude).agg(
        F.count("*").alias("n")), "quality-sketches")

    def limits(prefix: str, *keys: str) -> DataFrame:
        """A row per group with its weight and its own limit for each measure."""
        merged = sketches.groupBy(*keys, "measure", "magnitude").agg(F.sum("n").alias("n"))
        whole = Window.partitionBy(*keys, "measure")  # a sketch has some hundred rows at most
        ranked = merged.withColumn("up_to", F.sum("n").over(whole.orderBy("magnitude"))).withColumn("n", F.sum("n").over(whole))
        value = F.coalesce(F.pow(F.lit(STEP), F.col("magnitude")), F.lit(0.0))

        def limit(name: str, upper: float, guard: float) -> Column:
            quantile = lambda q: F.min(F.when((F.col("measure") == name) & (F.col("up_to") >= q * F.col("n")), value))
            return (quantile(upper) + guard + SPREADS * (quantile(upper) - quantile(0.5))).alias(f"{prefix}_{name}")

        weight = (F.max("n") / (F.max("n") + EVEN_GROUP)).alias(f"{prefix}_weight")
        return ranked.groupBy(*keys).agg(weight, *[limit(name, upper, guard) for name, (_, upper, guard) in MEASURES.items()])

    def blended(prefix: str, around: Column, measure: str) -> Column:
        weight = F.col(f"{prefix}_weight")
        return weight * F.col(f"{prefix}_{measure}") + (1 - weight) * around

    by_language = limits("lang", "lang").withColumnRenamed("lang", "of_lang")
    return (limits("source", "lang", "source").join(by_language, F.col("lang").eqNullSafe(F.col("of_lang")), "left")
            .join(F.broadcast(limits("all")), how="left")  # a single row
            .select("lang", "source", *[blended("source", blended("lang", F.col(f"all_{m}"), m), m).alias(f"most_{m}")
                                        for m in MEASURES]))


def judged(documents: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to documents that have ``lang``, ``source`` and ``COUNTS``.

    ``base_failed``: under 50 words, or over half of the words in repeated three-word windows.
    Other documents are kept unless a measure exceeds what is usual for their language and
    source. The sketches see only documents that pass the base rules. Null languages and
    sources form groups of their own; an empty table gives no rows.
    """
    judged_rows = documents.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEAT_PERCENT))
    ranges = usual_ranges(judged_rows.where(~F.col("base_failed"))).select(
        F.struct("lang", "source").alias("group"), F.struct(*[f"most_{m}" for m in MEASURES]).alias("most"))
    within = F.lit(True)
    for name, (value, _, _) in MEASURES.items():
        within = within & (F.expr(value) <= F.col(f"most.most_{name}"))
    return (judged_rows.withColumn("group", F.struct("lang", "source")).join(ranges, "group", "left")
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(F.coalesce(within, F.lit(True))))
            .drop("group", "most"))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns unchanged.

    The texts are measured twice, once for the sketches and once for the verdict, which
    costs less than storing or shuffling them.
    """
    rows = documents.select(F.struct("*").alias("row"), "lang", "source", measured(F.col("text")).alias("counts"))
    return judged(rows.select("row", "lang", "source", "counts.*")).where("kept").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    documents = corpus_table(spark, folder, "documents").select(
        "doc_id", "lang", "source", measured(F.col("text")).alias("counts"))
    counts = stored(documents.select("doc_id", "lang", "source", "counts.*"), "quality-counts")
    return judged(counts).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                 "base_failed", "kept")
