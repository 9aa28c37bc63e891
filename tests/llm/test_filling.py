"""Sequences filled by length combinations: exact tokens, no padding, and a least-squares optimum."""

import os
import zlib
from collections import defaultdict
from itertools import combinations_with_replacement

import numpy as np
import pytest
from tokenizers import Tokenizer

from clinicflow.llm import filling

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_combinations_are_all_that_fill_a_sequence():
    got = sorted(tuple(c) for g in filling.combinations(23) for c in g.T.tolist())
    assert got == [c for c in combinations_with_replacement(range(24), 3) if sum(c) == 23]


def test_repeat_counts_are_a_least_squares_optimum():
    rng = np.random.default_rng(1)
    histogram = rng.integers(0, 200, 25).astype(float)
    combos, counts = filling.repeat_counts(histogram, 24, sweeps=20_000)
    left = histogram.copy()
    np.subtract.at(left, combos.ravel(), np.repeat(counts, 3))
    left[0] = 0
    gain = {tuple(c): left[list(c)].sum() for g in filling.combinations(24) for c in g.T.tolist()}
    assert (counts > 0).all() and max(gain.values()) < 1
    assert all(abs(gain[tuple(c)]) < 1 for c in combos.tolist())


def check(rows, got, capacity):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = defaultdict(list)
    for i, text in rows:
        want[i].append(np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        pieces[r["id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == want.keys()
    for i, found in pieces.items():
        assert sum(r["length"] for r in found) == sum(map(len, want[i]))
        if len(want[i]) == 1:
            at = 0
            for r in sorted(found, key=lambda r: r["start"]):
                assert r["start"] == at and r["doc_tokens"] == len(want[i][0])
                at += r["length"]
                assert zlib.crc32(want[i][0][r["start"] : at].tobytes()) == r["ids_crc32"]
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= capacity and (at == capacity or at.bit_count() == 1)
    return sequences


@pytest.mark.parametrize("block", [2_000, 1 << 20])
def test_every_token_lies_once_in_a_full_sequence(spark, monkeypatch, block):
    """Also with null and repeated ids, and documents packed in several blocks."""
    monkeypatch.setattr(filling, "BLOCK_TOKENS", block)
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(["one", "Two", "three,", "é"], rng.integers(1, 90))) for _ in range(900)]
    rows = list(enumerate(texts)) + [(2**60 + 1, None), (2001, ""), (2002, " \n"), (2003, "word " * 70_000), (None, "a b"), (None, "a b")]
    rows += rows[:2]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, task int, start string").repartition(2)
    got = filling.pack(df, "doc_id", "text", TOKENIZER, capacity=128).collect()
    sequences = check(rows, got, 128)
    uncut = sum(r["length"] == r["doc_tokens"] for r in got)
    assert len(sequences) <= sum(r["length"] for r in got) / 128 + 7 * 2 * 12 and uncut > 600


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert filling.pack(empty, "doc_id", "text", TOKENIZER).count() == 0
