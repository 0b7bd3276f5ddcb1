"""Document jobs on written tables without usable documents, and with columns named like theirs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leasebook.llm import fingerprints, line_dedup, lm_scoring, quality

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize("rows", [[], [(1, "too short", "en", "a", 9), (2, None, None, None, None), (3, "", "en", "a", 0)]])
def test_no_usable_documents(spark, tmp_path, rows):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(str(tmp_path / "documents"))
    documents = spark.read.parquet(str(tmp_path / "documents"))
    assert quality.keep_good_documents(documents).collect() == []
    assert line_dedup.drop_repeated_lines(documents).count() == len(rows)
    assert lm_scoring.scored_documents(documents).count() == len(rows)


def test_columns_named_like_those_of_the_jobs(spark):
    documents = spark.createDataFrame([(1, "one line that repeats\nx", 5, "k", 0.5), (2, "one line that repeats\ny", 6, "k", 0.5)],
                                      "doc_id long, text string, removed_lines int, text_key string, mean_log double")
    found = line_dedup.drop_repeated_lines(documents).orderBy("doc_id").collect()
    assert [(r.text, r.removed_lines, r.text_key) for r in found] == [("one line that repeats\nx", 5, "k"), ("y", 6, "k")]
    assert {(r.text_key, r.mean_log) for r in lm_scoring.scored_documents(documents).collect()} == {("k", 0.5)}


def test_versions_without_common_lines(spark):
    """Two made-up texts of so many different lines that sketches of their groups fail."""
    texts = spark.createDataFrame([("\n".join(f"a{i} {n}" for i in range(65_200)), "\n".join(f"b{i} {n}" for i in range(65_200))) for n in range(2)],
                                  "ours string, theirs string")
    digests = texts.select(*[fingerprints.paragraph_digests(F.col(c)).alias(c) for c in texts.columns])
    cells = digests.select("*", *[fingerprints.fixed_sketch(F.col(c)).alias(f"{c}_cells") for c in texts.columns])
    near = fingerprints.likeness(*map(F.col, ("ours", "theirs", "ours_cells", "theirs_cells")))
    assert [r[0] for r in cells.select(near).collect()] == [0.0, 0.0]
