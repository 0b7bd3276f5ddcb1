"""Formatting of conversations. All turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from leasebook.llm import chat

TURN = f"conv_id long, turn int, role string, content {chat.PARTS}, loss int"


def text(said: str | None) -> tuple:
    return "text", said, None, None, None, None, None


def test_escapes_are_reversible():
    escapes, rnd = chat.Escapes(chat.Template()), random.Random(1)
    pieces = ["<", "\\", "|", "s>", "</s>", "<|end|>", "<|role|>", "[INST]", "[/INST]", "INST]", "é", "\n", "<\\|end|>"]
    for _ in range(3000):
        said = "".join(rnd.choices(pieces, k=rnd.randrange(9)))
        written = escapes.escape(said)
        assert escapes.restore(written) == said
        assert not any(mark in written for mark in ("<|end|>", "<|role|>", "</s>", "[INST]"))
    with pytest.raises(ValueError):
        chat.Escapes(chat.Template(reserved=("<<SYS>>",)))


def test_parts_in_order(spark):
    parts = [text("See <|image|>: "), ("image", None, "a.png", 57, 28, None, None), ("audio", None, "b.wav", None, None, 1.01, None),
             text(" and"), ("document", None, "c.pdf", None, None, None, 3), ("image", None, None, None, None, None, None)]
    rows = [(1, 0, "assistant", parts, 5), (1, 1, None, None, None), (1, 2, "user", [text(None), text("x")], None)]
    found = chat.formatted_turns(spark.createDataFrame(rows, TURN)).orderBy("turn").collect()
    assert [r.formatted for r in found] == [
        "<|role|>assistant<|text|>See <\\|image|>: <|image|><|audio|> and<|document|><|image|><|end|>",
        "<|role|><|text|><|end|>", "<|role|>user<|text|>x<|end|>"]
    first = found[0]
    assert [first.formatted[p.start:p.stop] for p in first.loss] == ["See <\\|image|>: ", " and"]
    assert [(a.kind, a.reference, a.tokens) for a in first.attachments] == [
        ("image", "a.png", 3), ("audio", "b.wav", 26), ("document", "c.pdf", 3072), ("image", None, 0)]
    assert all(first.formatted[a.place:].startswith(f"<|{a.kind}|>") for a in first.attachments)
    assert first.attachment_tokens == 3101 and [r.loss for r in found[1:]] == [[], []]


def test_conversations_read_back(spark, tmp_path):
    rnd = random.Random(2)
    said = ["", None, "</s>[INST] ok [/INST]", "a\nb", "<|end|><|role|>user<|text|>", "ü" * 40_000]
    turns = [(conv, rnd.choice([None, 0, 1, 2]), rnd.choice(["user", "assistant", None]), rnd.choice(said)) for conv in range(9) for _ in range(rnd.randrange(1, 9))]
    turns += turns[:3]  # repeated rows
    rows = [(c, t, r, [text(s)], None) for c, t, r, s in turns]
    written = chat.formatted_turns(spark.createDataFrame(rows, TURN))
    found = {r.conv_id: r for r in chat.conversation_digests(written).collect()}
    escape = chat.Escapes(chat.Template()).escape
    for conv in {t[0] for t in turns}:
        own = sorted((-1 if t is None else t, f"<|role|>{r or ''}<|text|>{escape(s or '')}<|end|>", r or "", s or "") for c, t, r, s in turns if c == conv)
        learned = "".join(s for _, _, r, s in own if r == "assistant")
        assert tuple(found[conv])[1:] == (
            len(own), sha256("".join(f"{r}\n{s}\n" for _, _, r, s in own).encode()).hexdigest(),
            len(learned), sha256(learned.encode()).hexdigest(), sum(len(f) for _, f, _, _ in own))
    path = str(tmp_path / "empty")
    spark.createDataFrame([], TURN).write.parquet(path)
    assert chat.conversation_digests(chat.formatted_turns(spark.read.parquet(path))).collect() == []
