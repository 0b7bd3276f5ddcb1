"""Grouping of spelling variants: words one edit apart, and the frequent form each rare one stands for.

One inserted, deleted or replaced letter changes how often letters occur in a word by two at
most. So words are points whose coordinates are letter counts, k-d trees cut that space into
boxes, and a word is compared only with the words of boxes within reach. An upper tree deals the
words of each length into cells for separate tasks, a lower one in each cell finds candidates,
and the order of their letters decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.sources.stored import stored

MIN_CHARS = 6
MIN_COUNT = 5
TIMES = 5  # a form must be so many times as frequent as its variant
LETTERS = 32  # coordinates; letters whose code points agree in the last five bits share one
CELL = 8192  # words dealt to a task together, about
SAMPLE = 50_000  # words that the upper trees are cut by; they set the sizes of cells, not what is found
LEAF = 256
HELD = 100_000  # words counted in memory before they are handed on
PAIRS = 1 << 22  # letters compared at once

ASCII_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def lowered(text: str) -> str:
    """The text with A to Z in lower case and all else unchanged."""
    return text.encode().translate(ASCII_LOWER).decode()


def word_counts(documents: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of all texts and their number ``n``, at least ``min_count``.

    A word is an unbroken run of ``min_chars`` Latin letters or more, in lower case. Null and
    empty texts have none.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{min_chars},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text:
                    held.update(run.findall(lowered(text)))
                if len(held) > HELD:
                    yield pd.DataFrame({"word": list(held), "n": list(held.values())})
                    held.clear()
        if held:
            yield pd.DataFrame({"word": list(held), "n": list(held.values())})

    counts = documents.select("text").mapInPandas(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def code_points(words: np.ndarray) -> np.ndarray:
    """One row of code points per word; all words must have the same length."""
    words = words.astype(str)
    return words.view(np.uint32).reshape(len(words), -1)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    places = np.arange(len(codes))[:, None] * LETTERS + codes % LETTERS
    counts = np.bincount(places.ravel(), minlength=len(codes) * LETTERS).reshape(-1, LETTERS)
    return np.minimum(counts, 127).astype(np.int8)


class Box(NamedTuple):
    """A node of a k-d tree: its bounds, and either two halves or the rows of a leaf."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    halves: tuple[Box, ...] = ()

    def near(self, points: np.ndarray, rows: np.ndarray, reach: int) -> Iterator[tuple[Box, np.ndarray]]:
        """Each leaf within ``reach`` of some of the points, with the rows of these points."""
        asked = points[rows]
        gaps = np.maximum(self.low - asked, 0) + np.maximum(asked - self.high, 0)
        rows = rows[gaps.sum(1, dtype=np.int32) <= reach]
        if len(rows) and self.halves:
            for half in self.halves:
                yield from half.near(points, rows, reach)
        elif len(rows):
            yield self, rows


def boxes(points: np.ndarray, rows: np.ndarray, leaf: int, bounds: tuple[np.ndarray, np.ndarray] | None = None) -> Box:
    """A k-d tree over some rows of ``points``, halved where they spread most.

    Boxes fit their points closely, or divide the whole of the given ``bounds`` among them.
    """
    own = points[rows]
    low, high = bounds or (own.min(0), own.max(0))
    letter = own.astype(np.float32).var(0).argmax()
    values = own[:, letter]
    if len(rows) <= leaf or values.min() == values.max():
        return Box(low, high, rows)
    cut = min(int(np.median(values)), int(values.max()) - 1)
    below, above = bounds and (low, high.copy()), bounds and (low.copy(), high)
    if bounds:
        below[1][letter], above[0][letter] = cut, cut + 1
    return Box(low, high, rows[:0], (boxes(points, rows[values <= cut], leaf, below), boxes(points, rows[values > cut], leaf, above)))


def one_edit(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether each pair of rows of code points differs by exactly one replaced or inserted letter."""
    length = shorter.shape[1]
    if longer.shape[1] == length:
        return (shorter != longer).sum(1) == 1
    start = np.minimum.accumulate(shorter == longer[:, :-1], axis=1).sum(1)
    end = np.minimum.accumulate((shorter == longer[:, 1:])[:, ::-1], axis=1).sum(1)
    return start + end >= length


def unary(counts: np.ndarray) -> np.ndarray:
    """Counts as ones, three per letter at most: a matrix product then gives what two words share."""
    return np.concatenate([counts > k for k in range(3)], axis=1).astype(np.float32)


def near_rows(asked: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``asked`` and of ``words``, which are as long or one letter longer, that are one edit apart."""
    reach = 2 if asked.shape[1] == words.shape[1] else 1
    asked_counts, word_counts_ = letter_counts(asked), letter_counts(words)
    asked_ones, word_ones = unary(asked_counts), unary(word_counts_)
    asked_sums, word_sums = asked_ones.sum(1), word_ones.sum(1)
    step = max(1, PAIRS // words.shape[1])
    found = [(np.zeros(0, int), np.zeros(0, int))]
    for leaf, rows in boxes(word_counts_, np.arange(len(words)), LEAF).near(asked_counts, np.arange(len(asked)), reach):
        for at in range(0, len(rows), 4096):
            some = rows[at:at + 4096]
            apart = asked_sums[some][:, None] + word_sums[leaf.rows] - 2 * asked_ones[some] @ word_ones[leaf.rows].T
            i, j = np.nonzero(apart <= reach)
            i, j = some[i], leaf.rows[j]
            for k in range(0, len(i), step):
                same = one_edit(asked[i[k:k + step]], words[j[k:k + step]])
                found.append((i[k:k + step][same], j[k:k + step][same]))
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def upper_trees(counts: DataFrame) -> dict[int, tuple[Box, dict[int, tuple[int, int]]]]:
    """By length of word: a tree that covers all letter counts, and the first cell and number of cells of each leaf.

    A leaf has several cells if its words, all with the same letters, are too many for one.
    """
    total = counts.count()
    one_of = -(-total // SAMPLE) or 1
    sample = counts.where(F.pmod(F.xxhash64("word"), F.lit(one_of)) == 0).select("word").toPandas()["word"]
    lengths = counts.select(F.length("word").alias("length")).distinct().toPandas()["length"]
    leaf, trees, cell = max(1, CELL // one_of), {}, 0
    whole = np.zeros(LETTERS, np.int8), np.full(LETTERS, 127, np.int8)
    for length in sorted(lengths):
        words = sample[sample.str.len() == length].to_numpy()
        points = letter_counts(code_points(words)) if len(words) else np.zeros((1, LETTERS), np.int8)
        tree, cells = boxes(points, np.arange(len(points)), leaf, whole), {}
        for box, _ in tree.near(points, np.arange(len(points)), 0):
            cells[box.low.tobytes() + box.high.tobytes()] = cell, -(-len(box.rows) // leaf)
            cell += -(-len(box.rows) // leaf)
        trees[int(length)] = tree, cells
    return trees


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one letter: ``word``, ``near`` and ``near_n``, each pair both ways.

    ``counts`` has every ``word`` once, with its number ``n``.
    """
    trees = upper_trees(counts)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, words in batch.groupby(batch["word"].str.len()):
                points = letter_counts(code_points(words["word"].to_numpy()))
                every = np.arange(len(words))
                for other, reach, asks in ((length, 0, False), (length, 2, True), (length + 1, 1, True)):
                    tree, cells = trees.get(other, (None, None))
                    for box, rows in tree.near(points, every, reach) if tree else ():
                        first, ways = cells[box.low.tobytes() + box.high.tobytes()]
                        some = words.iloc[rows].assign(asks=asks)
                        if asks:
                            for way in range(ways):
                                yield some.assign(cell=first + way)
                        else:
                            yield some.assign(cell=[first + crc32(w.encode()) % ways for w in some["word"]])

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        there, found = cell[~cell["asks"]], []
        for length, asking in cell[cell["asks"]].groupby(cell["word"].str.len()) if len(there) else ():
            i, j = near_rows(code_points(asking["word"].to_numpy()), code_points(there["word"].to_numpy()))
            one, other = asking.iloc[i], there.iloc[j]
            found.append(pd.DataFrame({"word": one["word"].to_numpy(), "near": other["word"].to_numpy(), "near_n": other["n"].to_numpy()}))
            if length < len(there["word"].iloc[0]):
                found.append(pd.DataFrame({"word": other["word"].to_numpy(), "near": one["word"].to_numpy(), "near_n": one["n"].to_numpy()}))
        return pd.concat(found) if found else pd.DataFrame({"word": [], "near": [], "near_n": []})

    dealt = counts.select("word", "n").mapInPandas(deal, "word string, n long, asks boolean, cell long")
    return dealt.groupBy("cell").applyInPandas(compare, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """For each ``word`` with a ``form``, the ``root`` reached by following forms to the last.

    Every round doubles the steps taken, and forms grow ``TIMES``-fold in frequency at each
    step, so a few rounds suffice for any corpus.
    """
    reached = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if not reached.join(further, "root", "left_semi").limit(1).count():
            return reached
        reached = stored(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "forms")


def spelling_variants(counts: DataFrame, times: int = TIMES) -> DataFrame:
    """Each word of ``counts`` (``word``, ``n``) with the form that it is a variant of.

    ``form`` is the most frequent word one edit away (of equals, the first in code-point order),
    given that it occurs at least ``times`` as often; ``root`` is where a chain of forms ends, or the word itself.
    ``n_near`` counts the words one edit away. No words give no rows.
    """
    counts = stored(counts.select("word", "n"), "word-counts")
    nearest = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best"))
    enough = -F.col("best.n") >= times * F.col("n")
    judged = stored(counts.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, F.col("best.form")).alias("form"),
        F.when(enough, -F.col("best.n")).alias("form_n")), "variants")
    roots = last_forms(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
