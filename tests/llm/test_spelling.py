"""Spelling variants against a comparison of all pairs of words. The words are made up."""

from __future__ import annotations

import random

import pytest

from leasebook.llm import spelling


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    cuts = range(len(b))
    return (any(b[:i] + b[i + 1:] == a for i in cuts) if len(a) < len(b)
            else len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def all_pairs(counts: dict[str, int], times: int) -> set[tuple]:
    near = {w: [o for o in counts if one_apart(w, o)] for w in counts}
    best = {w: min(found, key=lambda o: (-counts[o], o)) for w, found in near.items() if found}
    form = {w: o for w, o in best.items() if counts[o] >= times * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("cell", [4, 8192])
def test_variants_equal_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "LEAF", 3)
    rnd = random.Random(cell)
    words = {"".join(rnd.choice("abéz") for _ in range(rnd.choice([3, 4, 4, 5, 6]))) for _ in range(400)}
    words |= {"".join(rnd.sample("aaaabbbb", 8)) for _ in range(60)}  # the same letters in other orders
    words |= {"x" * 3000, "x" * 3001, "x" * 2999 + "y"}
    counts = {w: rnd.choice([1, 2, 5, 30, 200]) for w in sorted(words)}
    found = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long"), 5).collect()
    assert len(found) == len(counts) and {tuple(r) for r in found} == all_pairs(counts, 5)


def test_counted_words(spark):
    rows = [(1, "Éclair Straße straße! ab"), (1, "Éclair Straße straße! ab"), (2, None), (3, ""), (4, "abc1def-STRASSE")]
    found = spelling.word_counts(spark.createDataFrame(rows, "doc_id long, text string"), 4, 2)
    assert {tuple(r) for r in found.collect()} == {("Éclair", 2), ("straße", 4)}


def test_no_words(spark, tmp_path):
    path = str(tmp_path / "empty")
    spark.createDataFrame([], "text string, word string, n int").write.parquet(path)
    assert spelling.spelling_variants(spelling.word_counts(spark.read.parquet(path))).collect() == []
