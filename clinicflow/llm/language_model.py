"""Log-likelihood of whole documents under a gated recurrent language model.

The network reads one word at a time and carries its state through the whole document. The next
word's probability is factored: first its class, then the word within the class. Frequent words
have learned classes; all others share classes by frequency and ending, within which they keep
their corpus frequencies. So every word has a probability, however rare.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.common import prepare, text_bytes

#: The token after the last word of each text. No word is empty.
END = b""
ENDINGS = 16


@dataclass(frozen=True)
class Settings:
    """Parameters of the model.

    The network learns from every training text once, a part of them in each of ``rounds``.
    ``common`` words travel to every task; counts of rarer ones are joined.
    """

    hidden: int = 24
    classes: int = 32
    class_words: int = 32
    common: int = 1 << 17
    rounds: int = 4
    task_tokens: int = 250_000
    lanes: int = 32
    window: int = 16
    rate: float = 0.12
    seed: int = 3


@dataclass(frozen=True)
class Vocabulary:
    """Common words by falling count, and how much the classes of all others hold."""

    rank: dict[bytes, int]
    counts: np.ndarray
    units: np.ndarray
    mass: np.ndarray
    tokens: int
    types: int
    learned: int


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case."""
    return text.lower().split()


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    seen: Counter[bytes] = Counter()

    def rows() -> pd.DataFrame:
        return pd.DataFrame({"word": list(seen.keys()), "n": list(seen.values())})

    for pdf in batches:
        for text in pdf["text"]:
            seen.update(words_of(text))
        seen[END] += len(pdf)
        if len(seen) > 300_000:
            yield rows()
            seen.clear()
    yield rows()


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, n)`` over all rows of ``texts (text binary)``, ends included. Counted per task first."""
    return texts.select("text").mapInPandas(_count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ending(word: bytes) -> int:
    return word[-1] % ENDINGS if word else 0


def vocabulary(counts: DataFrame, s: Settings) -> Vocabulary:
    """The part of the counts that every task needs; its size is bounded by ``s.common``."""
    # Counts in steps of about 4 %; only words above the step that makes them too many are fetched.
    step = F.floor(16 * F.log2("n"))
    least, taken = 1 << 40, 0
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), key=lambda r: -r["step"]):
        taken += r["count"]
        if taken > s.common:
            break
        least = r["step"]
    top = counts.where(step >= least).toPandas().sort_values(["n", "word"], ascending=[False, True])
    words, n = [bytes(w) for w in top["word"]], top["n"].to_numpy(np.int64)
    learned = s.classes * s.class_words
    endings = np.fromiter(map(_ending, words), np.int64, len(words))
    units = np.where(np.arange(len(words)) < learned, np.arange(len(words)), learned + endings)
    ending = F.when(F.length("word") > 0, F.conv(F.hex(F.expr("substring(word, -1, 1)")), 16, 10).cast("int") % ENDINGS).otherwise(0)
    sums = counts.groupBy(ending.alias("e")).agg(F.sum(F.col("n") + 1).alias("m"), F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    everything = np.zeros(ENDINGS)
    for r in sums:
        everything[r["e"]] = r["m"]
    common = np.bincount(endings[learned:], n[learned:] + 1, ENDINGS)
    rare = everything - np.bincount(endings, n + 1, ENDINGS) + 1  # words never seen count as one more
    return Vocabulary({w: i for i, w in enumerate(words)}, n, units, np.concatenate([np.maximum(common, 1e-6), rare]),
                      sum(r["n"] for r in sums), sum(r["v"] for r in sums), learned)


def encode(text: bytes, v: Vocabulary) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Rank of each token (-1: not common), its unit of the network, and the words not common."""
    words = [*words_of(text), END]
    ranks = np.fromiter((v.rank.get(w, -1) for w in words), np.int64, len(words))
    units = v.units[ranks] if len(v.units) else np.zeros(len(words), np.int64)
    rare = np.flatnonzero(ranks < 0)
    others = [words[i] for i in rare.tolist()]
    units[rare] = v.learned + ENDINGS + np.fromiter(map(_ending, others), np.int64, len(others))
    return ranks, units, others


class Network:
    """Gated recurrent network over units, in numpy. ``p`` holds its parameters."""

    def __init__(self, p: dict[str, np.ndarray], s: Settings):
        self.p, self.s = p, s
        self.past = {k: np.full_like(a, 1e-3) for k, a in p.items()}

    @classmethod
    def initial(cls, v: Vocabulary, s: Settings) -> Network:
        """A network that gives corpus frequencies until it has learned more."""
        rng = np.random.default_rng(s.seed)
        h = s.hidden
        known = np.full(v.learned, 1e-3)
        known[: min(v.learned, len(v.counts))] = v.counts[: v.learned]
        by_class = known.reshape(s.classes, s.class_words)
        of_class = np.concatenate([by_class.sum(axis=1), v.mass])
        p = {"input": rng.normal(0, 0.3, (v.learned + 2 * ENDINGS, 3 * h)), "state": rng.normal(0, h**-0.5, (h, 3 * h)),
             "class": np.zeros((h, len(of_class))), "class_bias": np.log(of_class / of_class.sum()),
             "word": np.zeros((s.classes, h, s.class_words)),
             "word_bias": np.log(by_class / by_class.sum(axis=1, keepdims=True))}
        return cls({k: a.astype(np.float32) for k, a in p.items()}, s)

    def states(self, inputs: np.ndarray, fresh: np.ndarray, h: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step of a window ``[step, lane]``; where ``fresh``, a text begins from zero."""
        n, u = self.s.hidden, self.p["state"]
        gates, cand = np.ascontiguousarray(u[:, : 2 * n]), np.ascontiguousarray(u[:, 2 * n :])
        out = np.empty((*inputs.shape, n), np.float32)
        for t in range(len(inputs)):
            x = self.p["input"][inputs[t]]
            if fresh[t].any():
                h = np.where(fresh[t][:, None], np.float32(0), h)
            g = h @ gates
            g += x[:, : 2 * n]
            np.negative(g, out=g)
            np.exp(np.minimum(g, 60, out=g), out=g)
            g += 1
            np.reciprocal(g, out=g)
            z, r = g[:, :n], g[:, n:]
            c = np.tanh((r * h) @ cand + x[:, 2 * n :])
            if keep is not None:
                keep.append((h, z, r, c))
            h = h + z * (c - h)
            out[t] = h
        return out

    def losses(self, h: np.ndarray, targets: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each target's unit after state ``h``, and the gradient of its sum by ``h``."""
        p, s = self.p, self.s
        learned = s.classes * s.class_words
        group = np.where(targets < learned, targets // s.class_words, targets - learned + s.classes)
        logp, at, slope = _softmax(h @ p["class"] + p["class_bias"], group, grads is not None)
        dh = None
        if grads is not None:
            grads["class"] = h.T @ slope
            grads["class_bias"] = slope.sum(axis=0)
            grads["word"], grads["word_bias"] = np.zeros_like(p["word"]), np.zeros_like(p["word_bias"])
            dh = slope @ p["class"].T
        order = np.argsort(group, kind="stable")
        ends = np.searchsorted(group[order], np.arange(s.classes + 1))
        for k in range(s.classes):
            some = order[ends[k] : ends[k + 1]]
            if len(some):
                hk = h[some]
                part, _, slope = _softmax(hk @ p["word"][k] + p["word_bias"][k], targets[some] % s.class_words, grads is not None)
                logp[some] += part
                if grads is not None:
                    grads["word"][k], grads["word_bias"][k] = hk.T @ slope, slope.sum(axis=0)
                    dh[some] += slope @ p["word"][k].T
        return logp, dh

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, fresh: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray, float]:
        """Gradients of a window's log-likelihood, cut off at its start; its last state and likelihood."""
        n, steps = self.s.hidden, []
        out = self.states(inputs, fresh, h, steps)
        grads: dict[str, np.ndarray] = {}
        live = targets.ravel() >= 0
        logp, d = self.losses(out.reshape(-1, n)[live], targets.ravel()[live], grads)
        dh_out = np.zeros((targets.size, n), np.float32)
        dh_out[live] = d
        dh_out = dh_out.reshape(out.shape)
        u = self.p["state"]
        dx, du, dh = np.empty((*inputs.shape, 3 * n), np.float32), np.zeros_like(u), np.zeros_like(h)
        for t in reversed(range(len(inputs))):
            before, z, r, c = steps[t]
            dh = dh + dh_out[t]
            dc = dh * z * (1 - c * c)
            dz = dh * (c - before) * z * (1 - z)
            drh = dc @ u[:, 2 * n :].T
            dr = drh * before * r * (1 - r)
            dx[t] = np.hstack([dz, dr, dc])
            du[:, : 2 * n] += before.T @ dx[t][:, : 2 * n]
            du[:, 2 * n :] += (r * before).T @ dc
            dh = dh * (1 - z) + drh * r + dx[t][:, : 2 * n] @ u[:, : 2 * n].T
            dh[fresh[t]] = 0
        flat, order = inputs.ravel(), np.argsort(inputs.ravel(), kind="stable")
        here, starts = np.unique(flat[order], return_index=True)
        grads["state"], grads["input"] = du, np.zeros_like(self.p["input"])
        grads["input"][here] = np.add.reduceat(dx.reshape(-1, 3 * n)[order], starts)
        return grads, out[-1], float(logp.sum())

    def train(self, texts: list[np.ndarray]) -> int:
        """One pass of truncated backpropagation over texts given as units; returns the tokens seen."""
        tokens = 0
        for inputs, targets, fresh, _, h in _windows(texts, self.s.lanes, self.s.window, self.s.hidden):
            grads, last, _ = self.gradients(inputs, targets, fresh, h)
            h[:] = last
            seen = int((targets >= 0).sum())
            tokens += seen
            for k, g in grads.items():
                g /= max(seen, 1)
                self.past[k] += g * g
                self.p[k] += self.s.rate * g / np.sqrt(self.past[k])
        return tokens

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each whole text's units."""
        total = np.zeros(len(texts))
        for inputs, targets, fresh, owner, h in _windows(texts, 512, 64, self.s.hidden):
            out = self.states(inputs, fresh, h)
            h[:] = out[-1]
            live = targets.ravel() >= 0
            logp, _ = self.losses(out.reshape(-1, self.s.hidden)[live], targets.ravel()[live])
            total += np.bincount(owner.ravel()[live], logp, len(texts))
        return total


def _softmax(logits: np.ndarray, targets: np.ndarray, slope: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    rows = np.arange(len(logits))
    logits -= logits.max(axis=1, keepdims=True)
    chosen = logits[rows, targets].astype(np.float64)
    e = np.exp(logits, out=logits)
    total = e.sum(axis=1)
    logp = chosen - np.log(total)
    if not slope:
        return logp, rows, None
    e /= -total[:, None]
    e[rows, targets] += 1
    return logp, rows, e


def _windows(texts: list[np.ndarray], lanes: int, window: int, hidden: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts laid end to end in lanes of like length, a window at a time.

    Yields inputs, targets (-1 beyond a lane's end), where texts begin, whose token it is, and the
    lanes' states, which the caller brings up to date. Finished lanes fall away.
    """
    if not texts:
        return
    lanes = min(lanes, len(texts))
    length, content = np.zeros(lanes, np.int64), [[] for _ in range(lanes)]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        lane = int(np.argmin(length))
        content[lane].append(i)
        length[lane] += len(texts[i])
    order = np.argsort(-length, kind="stable")
    size = -(-int(length.max()) // window) * window
    targets, owner = np.full((size, lanes), -1, np.int32), np.zeros((size, lanes), np.int32)
    inputs, fresh = np.zeros((size, lanes), np.int32), np.zeros((size, lanes), bool)
    for column, lane in enumerate(order):
        at = 0
        for i in content[lane]:
            end = at + len(texts[i])
            targets[at:end, column], owner[at:end, column], fresh[at, column] = texts[i], i, True
            inputs[at, column], inputs[at + 1 : end, column] = texts[i][-1], texts[i][:-1]
            at = end
    h = np.zeros((lanes, hidden), np.float32)
    for t in range(0, size, window):
        live = int((length > t).sum())
        part = np.s_[t : t + window, :live]
        yield inputs[part], targets[part], fresh[part], owner[part], h[:live]


def _flat(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([a.ravel() for a in p.values()])


def _shaped(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    cuts = np.cumsum([a.size for a in like.values()])[:-1]
    return {k: part.reshape(a.shape).astype(np.float32) for (k, a), part in zip(like.items(), np.split(flat, cuts), strict=True)}


def _mean(pdf: pd.DataFrame) -> pd.DataFrame:
    weight = pdf["tokens"].to_numpy(float)
    mean = sum(w * np.frombuffer(b, np.float32) for w, b in zip(weight, pdf["params"], strict=True)) / weight.sum()
    return pd.DataFrame({"tokens": [int(weight.sum())], "params": [mean.astype(np.float32).tobytes()]})


def train(texts: DataFrame, v: Vocabulary, s: Settings) -> Network:
    """Learn from ``texts (id, text binary)``: tasks train on their own texts, then are averaged.

    Each round goes on from the last average with texts not seen before; together they see all.
    """
    net = Network.initial(v, s)
    sc = texts.sparkSession.sparkContext
    words = sc.broadcast(v)
    draw = F.pmod(F.xxhash64("id", F.lit(s.seed)), F.lit(1 << 20)) / (1 << 20)
    for turn in range(s.rounds):
        params = net.p

        def learn(batches: Iterator[pd.DataFrame], params: dict = params) -> Iterator[pd.DataFrame]:
            own = Network({k: a.copy() for k, a in params.items()}, s)
            tokens = sum(own.train([encode(t, words.value)[1] for t in pdf["text"]]) for pdf in batches)
            if tokens:
                yield pd.DataFrame({"tokens": [tokens], "params": [_flat(own.p).tobytes()]})

        low, high = turn / s.rounds, (turn + 1) / s.rounds
        tasks = max(1, round(v.tokens / s.rounds / s.task_tokens))
        learned = texts.where((draw >= low) & (draw < high)).repartition(tasks, "id").mapInPandas(learn, "tokens long, params binary")
        # Averaged in a few groups first, so the driver gets as many rows at any size.
        means = (learned.withColumn("g", F.pmod(F.xxhash64("params"), F.lit(8))).groupBy("g")
                 .applyInPandas(lambda pdf: _mean(pdf), "tokens long, params binary").toPandas())
        if len(means):
            net = Network(_shaped(np.frombuffer(_mean(means)["params"][0], np.float32), net.p), s)
    return net


def _gathered(batches: Iterator[pd.DataFrame], size: int = 24_000_000) -> Iterator[pd.DataFrame]:
    """Batches of about ``size`` bytes of text: one very long text then delays few others."""
    some, held = [], 0
    for pdf in batches:
        some.append(pdf)
        held += int(pdf["text"].map(len).sum())
        if held >= size:
            yield pd.concat(some, ignore_index=True)
            some, held = [], 0
    if some:
        yield pd.concat(some, ignore_index=True)


def _score(net: Network, words, s: Settings) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v = words.value
        logs = np.log10(v.counts + 1.0)
        within = np.concatenate([np.zeros(v.learned), np.log10(v.mass)])
        for pdf in _gathered(batches):
            coded = [encode(t, v) for t in pdf["text"]]
            model = net.score([units for _, units, _ in coded]) / np.log(10)
            base = np.array([logs[ranks[ranks >= 0]].sum() for ranks, _, _ in coded])
            model += [logs[ranks[ranks >= v.learned]].sum() - within[units].sum() for ranks, units, _ in coded]
            yield pd.DataFrame({"id": pdf["id"], "n_tokens": [len(r) for r, _, _ in coded], "common": [int((r >= 0).sum()) for r, _, _ in coded],
                                "base": base, "model": model, "rare": [rare for _, _, rare in coded]})

    return run


def score_texts(docs: DataFrame, id_col: str, text_col: str, training: DataFrame, s: Settings = Settings()) -> DataFrame:
    """Log10-probability of every whole text of ``docs`` after learning from ``training``.

    Both have the named columns; a null text is empty, which leaves only its end to predict.
    Returns ``id, n_tokens, n_known, train_tokens, base_score, score``. The base score is that of
    single-word frequencies with one added to each count. Without training texts all words are unknown.
    """
    spark = docs.sparkSession
    prepare(spark)

    def texts(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))

    counts = word_counts(texts(training)).checkpoint()
    v = vocabulary(counts, s)
    net = train(texts(training), v, s)
    kind = docs.schema[id_col].dataType.simpleString()
    scored = (texts(docs).mapInPandas(_score(net, spark.sparkContext.broadcast(v), s),
                                      f"id {kind}, n_tokens long, common long, base double, model double, rare array<binary>")
              .checkpoint().withColumn("row", F.monotonically_increasing_id()))
    # Common words never reach this join, so no key is frequent.
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row")
            .agg(F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.count("*").alias("found")))
    logs, found = F.coalesce("logs", F.lit(0.0)), F.coalesce("found", F.lit(0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("common") + found).alias("n_known"), F.lit(v.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * float(np.log10(v.tokens + v.types + 1))).alias("base_score"),
        (F.col("model") + logs).alias("score"))
