"""Limits follow what a group of documents is like (counts made up for the test)."""

from __future__ import annotations

from leasebook.llm import quality


def counted(spark, rows):
    """Documents of 100 words and 500 characters from (source, symbols, repeated words)."""
    values = [(i, "en", source, 100, 500, symbols, 10, 0, repeats, 10, 0) for i, (source, symbols, repeats) in enumerate(rows)]
    return spark.createDataFrame(values, "doc_id long, lang string, source string, " + quality.COUNTS_SCHEMA)


def test_a_usual_minority_is_kept_and_outliers_are_not(spark):
    tables = [("mixed", 50 * (i % 10 < 3), 0) for i in range(400)]
    songs = [("songs", 0, 25 * (i % 10 == 0)) for i in range(400)]
    outliers = [("songs", 200, 0), ("mixed", 400, 0)]
    kept = {r.doc_id: r.kept for r in quality.judged(counted(spark, tables + songs + outliers)).collect()}
    assert all(kept[i] for i in range(800)) and not kept[800] and not kept[801]


def test_limits_change_little_with_one_more_document(spark):
    others = [("other", 0, 0)] * 2000
    limits = []
    for count in (199, 200):
        rows = others + [("own", 10 * (i % 10), 0) for i in range(count)]
        ranges = quality.usual_ranges(counted(spark, rows)).where("source = 'own'")
        limits.append(ranges.first()["most_symbols"])
    assert limits[0] > 0.05 and abs(limits[1] - limits[0]) < 0.01
