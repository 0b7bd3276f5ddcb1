"""Every document job on a small made-up table with nulls, repeats, ties and clashing columns."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from leasebook.functions.components import connected_components
from leasebook.llm import fingerprints, lm_scoring, packing, quality, sharding, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, slot string, piece string"


def prose(start: int, count: int = 120) -> str:
    return " ".join(f"word{(i * 7919 + start) % 100003}" + ("\n" if i % 10 == 9 else "") for i in range(count))


@pytest.fixture(scope="module")
def documents(spark):
    texts = {1: prose(0), 2: prose(0), 3: prose(500_000), 4: None, 5: "", 6: " \n", 7: "a b", 8: prose(77, 5000),
             9: prose(31) + " " + prose(500_000, 60)}
    rows = [(i, text, None if i == 3 else "en", "s", 0, "x", "y") for i, text in texts.items()]
    return spark.createDataFrame(rows + [rows[0], (None, "no id", None, None, None, None, None)], SCHEMA).cache()


def test_near_copies(documents):
    groups = {r.doc_id: r.component_id for r in simhash.near_groups(documents).collect()}
    assert groups[1] == groups[2] == 1 and groups[4] == groups[5] == groups[6] == 4 and groups[3] == 3
    kept = [r.doc_id for r in simhash.keep_one_of_each_group(documents).collect()]
    assert len(kept) == len(set(kept)) and {1, 3} <= set(kept) and not {2, 5, 6} & set(kept)


def test_shards_are_contiguous_and_even(documents):
    rows = sharding.contiguous_shards(documents, F.length("text"), ["doc_id"], 3).orderBy("shard", "slot").collect()
    assert len(rows) == documents.count()
    assert [r.doc_id or 0 for r in rows] == sorted(r.doc_id or 0 for r in rows)
    for shard in {r.shard for r in rows}:
        assert [r.slot for r in rows if r.shard == shard] == list(range(sum(r.shard == shard for r in rows)))


def test_packing_fills_sequences_without_gaps(documents):
    rows = packing.packed_documents(documents, capacity=64).collect()
    by_sequence: dict[int, list] = {}
    for r in rows:
        assert len(r.tokens) == 4 * r.length
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64


def test_quality_and_likelihood_of_odd_rows(documents):
    judged = quality.judged(documents.select("doc_id", "lang", "source", quality.measured(F.col("text")).alias("c"))
                            .select("doc_id", "lang", "source", "c.*"))
    kept = {r.doc_id: r.kept for r in judged.collect()}
    assert kept[1] and kept[3] and not kept[4] and not kept[7] and len(kept) == 10
    scores = {r.doc_id: r for r in lm_scoring.scored_documents(documents).collect()}
    assert scores[4].log_likelihood == 0 and scores[1].log_likelihood == scores[2].log_likelihood < 0


def test_likeness_equals_sets(spark):
    letters = [". ".join(f"Part {i}" for i in range(a, b)) for a, b in ((0, 3), (1, 60), (30, 200), (0, 0))]
    pairs = spark.createDataFrame([(a, b) for a in letters for b in letters], "a string, b string")
    digests = pairs.select("a", "b", fingerprints.paragraph_digests(F.col("a")).alias("x"), fingerprints.paragraph_digests(F.col("b")).alias("y"))
    cells = [fingerprints.fixed_sketch(F.col(c)) for c in "xy"]
    for r in digests.select("a", "b", fingerprints.likeness(F.col("x"), F.col("y"), *cells).alias("near")).collect():
        a, b = (set(re.split(r"(?<=[.]) ", t)) - {""} for t in (r.a, r.b))
        assert r.near == pytest.approx(len(a & b) / len(a | b) if a | b else 1)


def test_large_blocks_are_found_without_moving_all_prints(spark):
    """Forty made-up prints that differ in two bits from each other, and some far from all others."""
    prints = spark.createDataFrame([(1 << i,) for i in range(40)] + [(0x5A5A5A5A * i,) for i in range(3, 9)], "print long").localCheckpoint()
    in_pieces = simhash.near_links(prints, group_limit=10)
    assert "SortMergeJoin" not in in_pieces._jdf.queryExecution().executedPlan().toString()
    found, want = ({tuple(r) for r in connected_components(links).collect()} for links in (in_pieces, simhash.near_links(prints)))
    assert found == want and len(found) >= 40

    blocks = spark.createDataFrame([(i % 7 if i < 300 else i,) for i in range(900)] + [(None,)] * 25, "block int")
    assert {tuple(r) for r in simhash.large_blocks(blocks, 925, 20).collect()} == {(None, 2), *((i, 3) for i in range(7))}
