"""The language model: exact counts, a proper distribution, exact gradients and held-out gain."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from clinicflow.llm import language_model as lm

SMALL = lm.Settings(hidden=8, classes=4, class_words=4, common=40, rounds=2, lanes=4, window=8)


@pytest.fixture(scope="module")
def scored(spark):
    """Made-up texts in two vocabularies; a text keeps to one of them."""
    rng = np.random.default_rng(1)
    texts = [" ".join(f"{'ab'[i % 2]}{int(k)}" for k in rng.zipf(1.6, rng.integers(1, 80)) if k < 500) for i in range(500)]
    texts += [None, "", "A1 \n a1 x", "b1 " * 5000]
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "id long, text string, row int, word string")
    return texts, df, lm.score_texts(df, "id", "text", df.where("id % 5 > 0"), SMALL).toPandas().set_index("id")


def test_base_scores_follow_counts(scored):
    texts, _, got = scored
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 5 for w in t)
    total = sum(counts.values())
    assert len(got) == len(texts) and set(got["train_tokens"]) == {total}
    for i, t in enumerate(tokens):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in t)
        assert (got["n_tokens"][i], got["n_known"][i]) == (len(t), sum(counts[w] > 0 for w in t))
        assert got["base_score"][i] == pytest.approx(base)


def test_model_beats_counts_on_held_out_texts(scored):
    _, _, got = scored
    held = got[(got.index % 5 == 0) & (got.index < 500)]
    assert held["score"].sum() > held["base_score"].sum() + 0.05 * held["n_tokens"].sum()


def test_probabilities_sum_to_one(spark):
    """Over all known words and one unseen word for each ending."""
    texts = spark.createDataFrame([(bytearray(f"w{i % 7} x{i} y{i % 50}", "utf-8"),) for i in range(200)], "text binary")
    counts = lm.word_counts(texts)
    v = lm.vocabulary(counts, SMALL)
    rng = np.random.default_rng(2)
    net = lm.Network.initial(v, SMALL)
    net.p["class"] = rng.normal(size=net.p["class"].shape).astype(np.float32)
    h = rng.normal(size=(1, SMALL.hidden)).astype(np.float32)
    total = 0.0
    known = [(bytes(r["word"]), r["n"]) for r in counts.collect()] + [(b"unseen" + bytes([c]), 0) for c in range(97, 97 + lm.ENDINGS)]
    for word, n in known:
        _, units, _ = lm.encode(word, v)
        unit = units[0] if word else v.units[v.rank[b""]]
        logp = net.losses(h, np.array([unit]))[0][0]
        total += math.exp(logp) * (1 if unit < v.learned else (n + 1) / v.mass[unit - v.learned])
    assert total == pytest.approx(1, abs=1e-4)


def test_gradients_equal_differences():
    rng = np.random.default_rng(3)
    v = lm.Vocabulary({}, rng.integers(1, 50, 16), np.arange(16), rng.uniform(1, 9, 2 * lm.ENDINGS), 100, 16, 16)
    net = lm.Network.initial(v, replace(SMALL, hidden=5))
    net.p = {k: (a + rng.normal(0, 0.2, a.shape)).astype(np.float64) for k, a in net.p.items()}
    inputs, targets = rng.integers(0, 48, (2, 6, 3))
    targets[4:, 2] = -1
    fresh = np.zeros((6, 3), bool)
    fresh[3, 1] = True
    h = rng.normal(size=(3, 5))
    grads, _, before = net.gradients(inputs, targets, fresh, h)
    for k, a in net.p.items():
        for _ in range(6):
            at = tuple(rng.integers(0, n) for n in a.shape)
            a[at] += 1e-2
            up = net.gradients(inputs, targets, fresh, h)[2]
            a[at] -= 2e-2
            down = net.gradients(inputs, targets, fresh, h)[2]
            a[at] += 1e-2
            assert grads[k][at] == pytest.approx((up - down) / 2e-2, abs=5e-3), k


def test_state_is_carried_across_windows():
    rng = np.random.default_rng(4)
    v = lm.Vocabulary({}, rng.integers(1, 50, 16), np.arange(16), rng.uniform(1, 9, 2 * lm.ENDINGS), 100, 16, 16)
    net = lm.Network.initial(v, SMALL)
    net.p["class"] += rng.normal(0, 1, net.p["class"].shape).astype(np.float32)
    texts = [rng.integers(0, 48, n) for n in (1, 300, 64, 65, 7)]
    h, want = np.zeros((1, SMALL.hidden), np.float32), 0.0
    for before, unit in zip([texts[1][-1], *texts[1][:-1]], texts[1]):
        h = net.states(np.array([[before]]), np.zeros((1, 1), bool), h)[-1]
        want += net.losses(h.copy(), np.array([unit]))[0][0]
    assert net.score(texts)[1] == pytest.approx(want, rel=1e-4)


def test_network_learns_from_every_text(spark):
    """However many tokens there are: each word stands in one text alone, and its inputs must change."""
    texts = spark.createDataFrame([(i, bytearray(f"w{i} " * 20, "utf-8")) for i in range(60)], "id long, text binary")
    s = lm.Settings(hidden=4, classes=8, class_words=8, lanes=1, window=4, task_tokens=10**9)
    v = replace(lm.vocabulary(lm.word_counts(texts), s), tokens=10**9)
    change = np.abs(lm.train(texts, v, s).p["input"] - lm.Network.initial(v, s).p["input"]).max(axis=1)
    assert (change[[v.rank[f"w{i}".encode()] for i in range(60)]] > 1e-4).all()


def test_without_texts(spark, scored):
    _, df, _ = scored
    got = lm.score_texts(df.where("id < 3"), "id", "text", df.where("false"), SMALL).collect()
    assert len(got) == 3 and {r["train_tokens"] for r in got} == {0} and all(r["n_known"] == 0 for r in got)
