"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from clinicflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def plain_ranks(docs, queries, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = {}
    for key, text in queries:
        scored = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // length if length else 50
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(terms(text)) if t in c)
            scored += [(-score, i)] if score > 0 else []
        out |= {(key, r): (i, -s) for r, (s, i) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)] + ["É", "e", "x9", "İ", "don't", "\x1c"]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([3, 20, 60])))) for i in range(1500)]
    docs += [(2000 + i, docs[i // 20][1].upper()) for i in range(400)] + docs[:3]
    docs += [(5000, None), (5001, ""), (5002, " .,\n"), (5003, "w1 " * 70_000 + "w2")]
    queries = [(i, " ".join(rng.choices(words, k=rng.choice([1, 5, 40])))) for i in range(60)]
    return docs, queries + [(100, None), (101, "unseen"), (102, docs[0][1] + " " + docs[0][1])]


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_scoring_everything(spark, monkeypatch, tables, small):
    """Also when documents lie in many shards, steps and blocks, and queries are asked in parts."""
    docs, queries = tables
    if small:
        monkeypatch.setattr(search, "QUERY_BLOCK", 25)
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame([(i, t, 1) for i, t in queries], "item_id long, text string, rank int")
    got = search.rank(df, "doc_id", "text", asked, "item_id", "text", top=7).collect()
    assert {(r["query"], r["rank"]): (r["id"], r["score"]) for r in got} == plain_ranks(docs, queries, 7)
    assert len(got) == len({(r["query"], r["rank"]) for r in got})


def test_blocks_are_rejected_unopened(monkeypatch):
    """Rare terms decide, so most blocks of common terms stay packed, with the same result."""
    monkeypatch.setattr(search, "STEP_DOCS", 256)
    rng = np.random.default_rng(1)
    n, top = 20_000, 10
    lists = [np.flatnonzero(rng.random(n) < p) for p in (0.9, 0.8, 0.5, 0.01, 0.002)]
    docs, terms = np.concatenate(lists), np.repeat(np.arange(5), [len(x) for x in lists])
    parts, order = rng.integers(1, 1000, len(docs)), np.argsort(docs, kind="stable")
    shard = search.Shard(docs[order], terms[order], parts[order], n, 5)
    opened, unpack = [], shard.unpack
    monkeypatch.setattr(shard, "unpack", lambda blocks: opened.append(len(blocks)) or unpack(blocks))
    weights = np.array([1, 2, 5, 400, 900])
    found, scores = shard.search(np.arange(5), weights, 1, top)
    want = np.bincount(docs, parts * weights[terms], n).astype(int)
    best = np.sort(want)[::-1][:top]
    assert np.array_equal(np.sort(scores)[::-1][:top], best) and (want[found] == scores).all()
    assert sum(opened) < len(shard.parts) / 2


def test_missing_rows_and_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b"), (4, "c"), (5, "d")], "id long, text string")
    asked = spark.createDataFrame([(None, "A"), (None, "b"), (1, "zzz")], "q string, text string")
    got = [tuple(r) for r in search.rank(docs, "id", "text", asked, "q", "text", top=2).sort("rank").collect()]
    assert [r[:3] for r in got] == [(None, 1, None), (None, 2, None)]
    assert search.rank(docs.where("false"), "id", "text", asked, "q", "text").count() == 0
    assert search.rank(docs, "id", "text", asked.where("false"), "q", "text").count() == 0
