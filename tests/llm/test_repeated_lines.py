"""Single lines, pairs and one-line texts are found wherever they are repeated (texts made up for the test)."""

from __future__ import annotations

from leasebook.llm import line_dedup


def test_no_repeat_depends_on_chance(spark):
    texts, expected = [], []
    for i in range(30):
        notice, pair, short = f"This notice number {i} is repeated.", f"a{i}\nb{i}", f"No {i}"
        texts += [f"x{i}\n{notice}\ny{i}\n{pair}\n}}", short, f"u{i}\n{notice}\nv{i}", f"s{i}\n{pair}\nt{i}", short, f"q{i}\n}}\nr{i}"]
        expected += [texts[-6], short, f"u{i}\nv{i}", f"s{i}\nt{i}", "", texts[-1]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = {r.doc_id: r.text for r in line_dedup.with_unique_lines(documents).collect()}
    assert [cut[i] for i in range(len(texts))] == expected
