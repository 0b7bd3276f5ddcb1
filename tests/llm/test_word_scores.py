"""Every word has a probability of its own, also the rare ones (texts made up for the test)."""

from __future__ import annotations

from math import log

import pytest

from zlib import crc32

from leasebook.llm import lm_scoring


def test_words_of_one_class_score_by_their_counts(spark):
    usual = " ".join(f"usual{i}" for i in range(lm_scoring.FREQUENT))
    known, odd = "known-ing", "odd-ing"  # words with the same ending share a class
    texts = [usual] * 20 + [f"usual1 {known} usual2"] * 7 + [f"usual1 {odd} usual2"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.log_likelihood for r in lm_scoring.scored_documents(documents).collect()}
    assert len({scores[i] for i in range(20, 27)}) == 1
    assert scores[20] - scores[27] == pytest.approx(log(7))


def test_classes_of_many_words_equal_those_found_one_by_one():
    """Texts made up for the test, with odd white space, control characters and long words."""
    frequent = [b"the", b"a", b"exactly8", b"sixteen-letters-", b"a-word-of-more-than-sixteen-letters", "\u00e9t\u00e9".encode()]
    texts = ["The  a\x0bcat", None, "", " \t", "a\u00a0b \0x x \0 exactly8 exactly9 exactly8s", "sixteen-letters- sixteen+letters- \u00c9t\u00e9 \u00e9t\u00e9",
             "a-word-of-more-than-sixteen-letters a-word-of-more-than-sixteen-Letters a-word-of+more-than-sixteen-letters"]

    def class_of(word: bytes) -> int:
        ending = crc32(word[-lm_scoring.ENDING:]) % (lm_scoring.CLASSES - lm_scoring.FREQUENT)
        return frequent.index(word) if word in frequent else lm_scoring.FREQUENT + ending

    found = lm_scoring.WordIds(frequent).of(texts)
    assert [ids.tolist() for ids in found] == [[class_of(word) for word in (text or "").encode().lower().split()] for text in texts]
    assert lm_scoring.WordIds([]).of([]) == []
