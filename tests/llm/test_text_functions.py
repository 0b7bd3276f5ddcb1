"""Functions that run inside tasks, against brute force on small made-up texts."""

from __future__ import annotations

import os
from collections import Counter
from math import exp
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from leasebook.llm import line_dedup, lm_scoring, packing, quality, simhash, warc


def test_repeated_words_equal_brute_force():
    random = Random(1)
    for _ in range(200):
        words = [random.choice([b"a", b"b", b"c"]) for _ in range(random.randrange(30))]
        seen = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        assert quality.repeated_words(words) == len(covered)


def test_text_counts_of_odd_texts():
    assert quality.text_counts(None) == quality.text_counts("") == (0,) * 8
    assert quality.text_counts("a#\n\na#\nb")[:6] == (3, 5, 2, 3, 1, 0)


def test_block_masks_miss_no_close_pair():
    random = Random(2)
    for count in (10, 10**6, 10**9):
        masks = simhash.block_masks(count, 4)
        for _ in range(300):
            flipped = sum(1 << bit for bit in random.sample(range(64), 4))
            assert any(mask & flipped == 0 for mask in masks)


def test_group_links_connect_what_is_close():
    prints = np.array([0, 1, 3, 0xFF00, 0xFF01, 2**63], np.uint64)
    linked = {frozenset(map(int, pair)) for a, b in simhash.group_links(prints, 1) for pair in zip(a, b)}
    assert linked == {frozenset((0, 1)), frozenset((1, 3)), frozenset((0xFF00, 0xFF01)), frozenset((0, 2**63))}


def test_bins_hold_all_pieces_and_little_slack():
    counts = {7: 30, 50: 4, 33: 12, 60: 9, 100: 2}
    plan = packing.bin_plan(dict(counts), 100)
    bins, placed = Counter(), Counter()
    ends = plan.groupby("length")["first"].shift(-1)
    for row, end in zip(plan.itertuples(), ends):
        last = counts[row.length] if end != end else int(end)
        for n in range(last - row.first):
            bins[row.bin + n // row.per_bin] += row.length
            placed[row.length] += 1
    assert placed == counts and max(bins.values()) <= 100
    assert len(bins) <= -(-sum(k * n for k, n in counts.items()) // 100) + 1


def test_vocabulary_gives_the_ids_of_the_tokenizers_library():
    import tiktoken
    path = packing.default_tokenizer()
    ranks, special = packing.read_vocabulary(path)
    encoder = tiktoken.Encoding("test", pat_str=packing.WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)
    library = Tokenizer.from_file(path)
    for text in ("", "It's  a\n\n test", "Ärger   – 東京 🙂 12345", "a <|endoftext|> b", "   x\t\ty  "):
        assert encoder.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids


def test_repeated_lines_and_pairs_are_removed():
    text = "one\ntwo\n\nthree\nfour"
    assert line_dedup.without_runs(text, [{"line": 1, "lines": 2}, {"line": 3, "lines": 2}]) == ("one\n", 3)
    assert line_dedup.without_runs(text, [{"line": 3, "lines": 1}]) == ("one\ntwo\n\nfour", 1)
    assert line_dedup.without_runs(text, []) == (text, 0)


@pytest.mark.parametrize("payload", [b"", b"\r\n", b"a\r\n\r\nb", b"\r\n\r\n\r\n", b"WARC/1.1\r\n\r\n"])
def test_records_end_by_length(payload):
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(payload) + payload
    found = list(warc.parsed_records(((record + warc.GAP) * 3).split(warc.GAP)))
    assert [r["payload"] for r in found] == [payload] * 3


def test_network_learns_to_fill_gaps():
    ids = [[i % 5 for i in range(400)]]  # made-up text that repeats five words in order
    flat, squares = lm_scoring.new_network(), np.zeros(lm_scoring.SIZE, np.float32)
    neighbours, words = lm_scoring.gaps(ids)
    before = lm_scoring.log_probabilities(lm_scoring.parts_of(flat), neighbours, words).mean()
    for _ in range(60):
        lm_scoring.train(flat, squares, neighbours, words)
    after = lm_scoring.log_probabilities(lm_scoring.parts_of(flat), neighbours, words).mean()
    assert before < -5 and after > -0.1


def test_training_predicts_every_word_once():
    texts = [list(range(11)), [], [20], list(range(30, 47))]
    trained = [lm_scoring.epoch_gaps(texts, epoch)[1].tolist() for epoch in range(lm_scoring.EPOCHS)]
    assert sorted(sum(trained, [])) == sorted(sum(texts, []))


def test_log_probabilities_do_not_depend_on_other_gaps():
    network = lm_scoring.parts_of(lm_scoring.new_network())
    neighbours, words = lm_scoring.gaps([[i % 7 for i in range(100)]])
    whole = lm_scoring.log_probabilities(network, neighbours, words)
    for start, end in ((0, 0), (0, 1), (5, 36), (9, 41), (40, 73), (99, 100)):
        assert lm_scoring.log_probabilities(network, neighbours[start:end], words[start:end]).tolist() == whole[start:end].tolist()
