"""Scoring documents by masked pseudo-likelihood.

A small network sees the words on both sides of a gap and predicts the class of the missing
one, in two steps: first a group of classes, then one of its members. It is trained on the whole
corpus: every partition trains its own copy, and the copies are averaged. The most frequent
words are classes of their own, grouped by their endings, and rarer ones share a class with
others of the same ending; how likely a word is within its class follows from a table with the
count of every word of the corpus. A document's score is the sum, over all its words, of the log-probability of each word
given its neighbours, so text unlike the corpus scores low for its length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasebook.llm.tables import corpus_table, expand_texts
from leasebook.sources.stored import stored

GROUPS, MEMBERS = 16, 32
CLASSES = GROUPS * MEMBERS
FREQUENT = CLASSES - 2 * MEMBERS  # words with a class of their own; the other classes are shared
ENDING = 2  # letters
SIDE = 3  # words seen on each side
WIDTH = 24
EPOCHS = 2  # each predicts its share of the words; every word is seen in all
BATCH = 4096
ROWS = 32  # of a matrix product; so small a one stays on one thread, as all cores have tasks already
RATE = 0.1
HIGHEST = 60.0  # score of an option, whose exponential must fit a float
TEXTS = 200  # handled together

SHAPES = {"embed": (2 * SIDE, CLASSES + 1, WIDTH), "bias": (WIDTH,), "group": (WIDTH, GROUPS), "group_bias": (GROUPS,),
          "member": (GROUPS, WIDTH, MEMBERS), "member_bias": (GROUPS, MEMBERS)}
SIZE = sum(int(np.prod(shape)) for shape in SHAPES.values())
NEIGHBOURS = [i for i in range(2 * SIDE + 1) if i != SIDE]


def parts_of(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The network's arrays, as views of one flat array."""
    parts, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        parts[name] = flat[at:at + size].reshape(shape)
        at += size
    return parts


def new_network() -> np.ndarray:
    return np.random.default_rng(0).normal(0, 0.1, SIZE).astype(np.float32)


def by_ending(words: list[bytes]) -> list[bytes]:
    """Words in order of their last letters, so that neighbours have similar uses."""
    return sorted(words, key=lambda word: word[::-1])


@cache
def shared_classes() -> np.ndarray:
    """The class of a word that has none of its own, by its last two bytes as a number. Words of one byte come after all others."""
    endings = [number.to_bytes(2, "little") for number in range(2**16)] + [bytes([code]) for code in range(256)]
    return np.array([FREQUENT + crc32(ending) % (CLASSES - FREQUENT) for ending in endings], np.int16)


class WordIds:
    """Finds the classes of all words of some texts at once.

    Words of up to 16 bytes are told apart by their length and their first and last eight bytes,
    read as numbers; longer ones are looked up one by one.
    """

    def __init__(self, frequent: list[bytes]):
        self.long = {word: i for i, word in enumerate(frequent) if len(word) > 16}
        short = [(i, word) for i, word in enumerate(frequent) if len(word) <= 16]
        head, tail, length = self.numbers(*self.words_of([word.decode() for _, word in short])[:3])
        keys = self.keys(head, tail, length)
        order = np.argsort(keys)
        self.head, self.tail, self.length, self.sorted = head[order], tail[order], length[order], keys[order]
        self.classes = np.array([i for i, _ in short], np.int16)[order]

    @staticmethod
    def words_of(texts: list[str | None]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
        """The texts as bytes, where each word starts and ends there, and how many words each text has."""
        encoded = [(text or "").encode() for text in texts]
        data = b" " * 8 + b" ".join(encoded).lower() + b" " * 8
        codes = np.frombuffer(data, np.uint8)
        edges = np.flatnonzero(np.diff((codes == 32) | (codes - np.uint8(9) < 5))) + 1
        starts, ends = edges[::2], edges[1::2]
        upto = np.searchsorted(starts, 8 + np.cumsum([len(text) + 1 for text in encoded], dtype=np.int64))
        return data, starts, ends, np.diff(upto, prepend=0)

    @staticmethod
    def numbers(data: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The first and the last eight bytes of each word, and its length."""
        eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        length = ends - starts
        unused = (64 - 8 * np.minimum(length, 8)).astype(np.uint64)
        return eight[starts] << unused, eight[ends - 8] >> unused, length

    @staticmethod
    def keys(head: np.ndarray, tail: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (head * np.uint64(0x9E3779B97F4A7C15) ^ tail) * np.uint64(0xD6E8FEB86659FD93) + length.astype(np.uint64)

    def of(self, texts: list[str | None]) -> list[np.ndarray]:
        data, starts, ends, counts = self.words_of(texts)
        head, tail, length = self.numbers(data, starts, ends)
        codes = np.frombuffer(data, np.uint8)
        last = codes[ends - 1].astype(np.int64)
        ids = shared_classes()[np.where(length > 1, codes[ends - 2] + 256 * last, 2**16 + last)]
        if len(self.sorted):
            at = np.minimum(np.searchsorted(self.sorted, self.keys(head, tail, length)), len(self.sorted) - 1)
            known = (self.head[at] == head) & (self.tail[at] == tail) & (self.length[at] == length)
            ids[known] = self.classes[at[known]]
        for i in np.flatnonzero(length > 16) if self.long else ():
            ids[i] = self.long.get(data[starts[i]:ends[i]], ids[i])
        return np.split(ids, np.cumsum(counts)[:-1]) if len(counts) else []


def gaps(texts: list[np.ndarray] | list[list[int]], epoch: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Neighbours and the word itself for every word of some texts, or those of an epoch; ``CLASSES`` stands for no word."""
    sizes = np.array([len(text) for text in texts], np.int64)
    if not sizes.sum():
        return np.zeros((0, 2 * SIDE), np.int16), np.zeros(0, np.int16)
    text_of_word = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(text_of_word)) + SIDE * (text_of_word + 1)
    ids = np.full(at[-1] + SIDE + 1, CLASSES, np.int16)
    ids[at] = np.concatenate(texts)
    if epoch is not None:
        places = np.arange(len(text_of_word)) - (np.cumsum(sizes) - sizes)[text_of_word]
        at = at[places % EPOCHS == epoch]
    return np.stack([ids[at + i - SIDE] for i in NEIGHBOURS], axis=1), ids[at]


def epoch_gaps(texts: list[np.ndarray] | list[list[int]], epoch: int) -> tuple[np.ndarray, np.ndarray]:
    """The gaps that an epoch trains on. Over all epochs each word of each text is predicted once."""
    return gaps(texts, epoch)


def product(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Matrix product, ``ROWS`` rows at a time. A row's result does not depend on the rows around it."""
    return np.matmul(blocks(rows), matrix).reshape(-1, matrix.shape[1])[:len(rows)]


def blocks(rows: np.ndarray) -> np.ndarray:
    """Rows in blocks of ``ROWS``, the last one filled up with zeros."""
    filled = np.zeros((-(-len(rows) // ROWS) * ROWS, rows.shape[1]), np.float32)
    filled[:len(rows)] = rows
    return filled.reshape(-1, ROWS, rows.shape[1])


def hidden_layer(network: dict[str, np.ndarray], neighbours: np.ndarray) -> np.ndarray:
    hidden = np.tile(network["bias"], (len(neighbours), 1))
    for k in range(2 * SIDE):
        hidden += network["embed"][k][neighbours[:, k]]
    return np.tanh(hidden, out=hidden)


def choices(words: np.ndarray) -> Iterator[tuple[slice, str, int | slice, np.ndarray]]:
    """The choices that lead to the classes of sorted words: rows, name and place of the weights, and what is right.

    All rows choose a group, then those of each group one of its members.
    """
    groups, members = np.divmod(words, MEMBERS)
    yield slice(None), "group", slice(None), groups
    starts = np.searchsorted(groups, np.arange(GROUPS + 1))
    for group in np.flatnonzero(np.diff(starts)):
        rows = slice(starts[group], starts[group + 1])
        yield rows, "member", int(group), members[rows]


def choice_scores(network: dict[str, np.ndarray], hidden: np.ndarray, name: str, place: int | slice) -> np.ndarray:
    """Score of every option, for each row."""
    scores = product(hidden, network[name][place])
    scores += network[f"{name}_bias"][place]
    return np.clip(scores, -HIGHEST, HIGHEST, out=scores)


def log_probabilities(network: dict[str, np.ndarray], neighbours: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Log-probability of the class of the word in each gap."""
    order = np.argsort(words, kind="stable")
    hidden, logs = hidden_layer(network, neighbours[order]), np.zeros(len(words), np.float32)
    for rows, name, place, right in choices(words[order]):
        scores = choice_scores(network, hidden[rows], name, place)
        given = scores[np.arange(len(right)), right]
        logs[rows] += given - np.log(product(np.exp(scores, out=scores), np.ones((scores.shape[1], 1), np.float32))[:, 0])
    logs[order] = logs.copy()
    return logs


def train(flat: np.ndarray, squares: np.ndarray, neighbours: np.ndarray, words: np.ndarray) -> None:
    """One Adagrad step, in place."""
    order = np.argsort(words, kind="stable")
    neighbours, words = neighbours[order], words[order]
    network, gradient = parts_of(flat), np.zeros_like(flat)
    change, hidden = parts_of(gradient), hidden_layer(network, neighbours)
    back = np.zeros_like(hidden)
    for rows, name, place, right in choices(words):
        seen = hidden[rows]
        error = choice_scores(network, seen, name, place)
        np.exp(error, out=error)
        error /= (error @ np.ones(error.shape[1], np.float32))[:, None]
        error[np.arange(len(right)), right] -= 1
        change[name][place] = seen.T @ error
        change[f"{name}_bias"][place] = error.sum(0)
        back[rows] += error @ network[name][place].T
    back *= 1 - hidden * hidden
    change["bias"][:] = back.sum(0)
    for k in range(2 * SIDE):
        order = np.argsort(neighbours[:, k], kind="stable")
        seen = neighbours[order, k]
        first = np.flatnonzero(np.diff(seen, prepend=-1))
        change["embed"][k][seen[first]] = np.add.reduceat(back[order], first)
    squares += gradient * gradient
    flat -= RATE * gradient / np.sqrt(squares + 1e-8)


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in all documents, as ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = Counter(word for text in batch["text"] if text for word in text.encode().lower().split())
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return documents.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> list[bytes]:
    """The words with a class of their own: the most frequent ones, of equals the first in the alphabet."""
    return by_ending([bytes(row["word"]) for row in counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()])


def rare_word_logs(documents: DataFrame, counts: DataFrame, frequent: list[bytes]) -> DataFrame:
    """Mean log-probability, within their classes, of the words of each text that share a class.

    Returns ``text_key`` and ``mean_log``; texts without such words are left out. A mean, unlike
    a sum, is the same for one copy of a text and for many.
    """
    known = frozenset(frequent)

    def rare_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
        found = Counter((text or "").encode().lower().split())
        rare = [word for word in found if word not in known]
        hashes = np.array([xxhash.xxh64_intdigest(word, 42) for word in rare], np.uint64)  # as Spark's xxhash64
        return hashes.view(np.int64), np.array([found[word] for word in rare], np.int64)

    own_class = documents.sparkSession.createDataFrame([(word,) for word in frequent], "word binary")
    rare = (counts.join(F.broadcast(own_class), "word", "left_anti")
            .select(F.xxhash64("word").alias("word"), "n", (F.crc32(F.substring("word", -ENDING, ENDING)) % (CLASSES - FREQUENT)).alias("class")))
    classes = rare.groupBy("class").agg(F.sum("n").alias("of_class"))
    logs = rare.join(F.broadcast(classes), "class").select("word", F.log(F.col("n") / F.col("of_class")).alias("log"))
    words = stored(expand_texts(documents.select(text_key().alias("text_key"), "text"), rare_words, "word long, times long"), "rare-words")
    return stored(words.join(logs, "word").groupBy("text_key").agg(
        (F.sum(F.col("times") * F.col("log")) / F.sum("times")).alias("mean_log")), "rare-word-logs")


def text_key() -> F.Column:
    """Identity of a text, in 96 bits."""
    return F.struct(F.xxhash64("text").alias("long"), F.hash("text").alias("short"))


def trained_network(documents: DataFrame, frequent: list[bytes]) -> np.ndarray:
    """Train on every word of every document. What the driver gets is one network, whatever the size of the corpus.

    In each epoch a partition starts from the last average; its result is weighted by the
    number of words it saw, and summed weight by weight next to the data.
    """
    flat = new_network()
    for epoch in range(EPOCHS):

        def fit(batches: Iterator[pd.DataFrame], start: np.ndarray = flat, number: int = epoch) -> Iterator[pd.DataFrame]:
            own, squares, ids, seen = start.copy(), np.zeros(SIZE, np.float32), WordIds(frequent), 0
            for batch in batches:
                for at in range(0, len(batch), TEXTS):
                    neighbours, words = epoch_gaps(ids.of(batch["text"].iloc[at:at + TEXTS].tolist()), number)
                    for i in range(0, len(words), BATCH):
                        train(own, squares, neighbours[i:i + BATCH], words[i:i + BATCH])
                    seen += len(words)
            if seen:
                yield pd.DataFrame({"weight": np.arange(-1, SIZE), "value": np.append(1.0, own) * seen})

        sums = documents.select("text").mapInPandas(fit, "weight int, value double").groupBy("weight").agg(F.sum("value").alias("value"))
        values = sums.toPandas().sort_values("weight")["value"].to_numpy()
        if len(values):
            flat = (values[1:] / values[0]).astype(np.float32)
    return flat


def scored_documents(documents: DataFrame) -> DataFrame:
    """Add ``n_words`` and ``log_likelihood``, the summed log-probability of all words of ``text``.

    Null and empty texts have no words and score 0. Given columns of these names are
    replaced. Documents with equal texts get equal scores.
    """
    counts = stored(word_counts(documents), "word-counts")
    frequent = frequent_words(counts)
    network = documents.sparkSession.sparkContext.broadcast(trained_network(documents, frequent))

    @F.pandas_udf("n_words long, n_rare long, class_logs double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parts, ids = parts_of(network.value), WordIds(frequent)
        for batch in batches:
            scores = []
            for at in range(0, len(batch), TEXTS):
                texts = ids.of(batch.iloc[at:at + TEXTS].tolist())
                neighbours, words = gaps(texts)
                logs = [log_probabilities(parts, neighbours[i:i + BATCH], words[i:i + BATCH]) for i in range(0, len(words), BATCH)]
                sizes = np.array([len(text) for text in texts])
                text_of_word = np.repeat(np.arange(len(texts)), sizes)
                scores.append(pd.DataFrame({
                    "n_words": sizes, "n_rare": np.bincount(text_of_word[words >= FREQUENT], minlength=len(texts)),
                    "class_logs": np.bincount(text_of_word, np.concatenate(logs) if logs else None, len(texts)).astype(float)}))
            yield pd.concat(scores)

    carried = [F.col(f"`{c}`") for c in documents.columns if c not in ("n_words", "log_likelihood")]
    scored = documents.select(F.struct(*carried).alias("row"), score("text").alias("text_score"), text_key().alias("text_key"))
    within_classes = F.coalesce(F.col("text_score.n_rare") * F.col("mean_log"), F.lit(0.0))
    return scored.join(rare_word_logs(documents, counts, frequent), "text_key", "left").select(
        "row.*", "text_score.n_words", (F.col("text_score.class_logs") + within_classes).alias("log_likelihood"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-likelihood of every document under a network trained on all of them."""
    scored = scored_documents(corpus_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    return scored.withColumn("per_word", F.col("log_likelihood") / F.nullif("n_words", F.lit(0)))
