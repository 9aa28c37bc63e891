"""Toxicity scores from a factorization machine over hashed terms.

An additive model gives every term one weight and misses pairs that are harmful only together,
such as an insult beside the mention of a group. A factorization machine also gives every term a
short vector; the product of two terms' vectors is the weight of the pair.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.common import prepare, text_bytes

#: Lower-cases A-Z and turns ASCII punctuation into spaces, so "Fool!!" and "fool" are one term.
_PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + string.punctuation.encode(),
                         string.ascii_lowercase.encode() + b" " * len(string.punctuation))


STEM_BYTES = 5


@dataclass(frozen=True)
class Settings:
    """Parameters of the model.

    ``max_rows`` bounds the labelled texts it is fitted on (chosen by hash, both classes); every
    text is scored. ``min_texts`` is how many of those texts a term must occur in.
    """

    buckets: int = 1 << 22
    factors: int = 4
    max_rows: int = 20_000
    min_texts: int = 20
    epochs: int = 5
    rate: float = 0.05
    decay: float = 0.15
    seed: int = 7


@dataclass(frozen=True)
class Machine:
    """Fitted weights: sorted term hashes with a weight and a factor vector each."""

    terms: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float


def hashed_terms(text: bytes, buckets: int) -> np.ndarray:
    """Sorted distinct hashes of the terms of a whole text: its words and their stems.

    A stem is a word's first ``STEM_BYTES`` bytes, so an insult is known in forms never seen.
    """
    words = set(text.translate(_PLAIN).split())
    words |= {b"^" + w[:STEM_BYTES] for w in words if len(w) >= STEM_BYTES}
    return np.unique((np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets).astype(np.int32))


def _sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive blocks of rows; an empty block sums to zero."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    ends = np.cumsum(sizes)
    return total[ends] - total[ends - sizes]


def _margins(w: np.ndarray, v: np.ndarray, bias: float, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of texts whose terms have weights ``w`` and vectors ``v``, and their vector sums."""
    both = _sums(np.column_stack([w - 0.5 * (v * v).sum(axis=1), v]), sizes)
    sums = both[:, 1:]
    return bias + both[:, 0] + 0.5 * (sums * sums).sum(axis=1), sums


def fit_machine(texts: list[np.ndarray], labels: np.ndarray, s: Settings) -> Machine:
    """Fit by AdaGrad on the logistic loss, both classes weighing the same.

    Without texts of both classes the machine knows no term and scores every text alike.
    """
    labels = np.asarray(labels, dtype=float)
    share = labels.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        return Machine(np.zeros(0, np.int32), np.zeros(0), np.zeros((0, s.factors)), 4.0 if share else -4.0)
    terms, seen = np.unique(np.concatenate(texts), return_counts=True)
    terms = terms[seen >= min(s.min_texts, max(1, len(texts) // 20))]
    known = [np.searchsorted(terms, t[np.isin(t, terms, assume_unique=True)]) for t in texts]
    rng = np.random.default_rng(s.seed)
    w, v, bias = np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), s.factors)), 0.0
    gw, gv, gb = np.full(len(terms), 1e-2), np.full(v.shape, 1e-2), 1e-2
    weight = np.where(labels > 0, 0.5 / share, 0.5 / (1 - share))
    for _ in range(s.epochs):
        for batch in np.array_split(rng.permutation(len(texts)), max(1, len(texts) // 64)):
            sizes = np.array([len(known[i]) for i in batch])
            flat = np.concatenate([known[i] for i in batch])
            wf, vf = w[flat], v[flat]
            margin, sums = _margins(wf, vf, bias, sizes)
            # A long text has many more terms; its step is spread over them.
            error = weight[batch] * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) / len(batch)
            each = np.repeat(error, sizes)
            here, at = np.unique(flat, return_inverse=True)
            dw = np.bincount(at, each, len(here)) + s.decay * w[here] / 10
            dv = np.column_stack([np.bincount(at, each * (np.repeat(sums[:, f], sizes) - vf[:, f]), len(here))
                                  for f in range(s.factors)]) + s.decay * v[here]
            gw[here] += dw * dw
            gv[here] += dv * dv
            gb += error.sum() ** 2
            w[here] -= s.rate * dw / np.sqrt(gw[here])
            v[here] -= s.rate * dv / np.sqrt(gv[here])
            bias -= s.rate * error.sum() / np.sqrt(gb)
    return Machine(terms, w, v, float(bias))


def score_terms(texts: list[np.ndarray], m: Machine) -> np.ndarray:
    """Probability of the toxic class for each text's hashed terms."""
    sizes = np.array([len(t) for t in texts])
    flat = np.concatenate([np.zeros(0, np.int32), *texts])
    at = np.searchsorted(m.terms, flat)
    hit = np.zeros(len(flat), bool)
    inside = at < len(m.terms)
    hit[inside] = m.terms[at[inside]] == flat[inside]
    counts = np.bincount(np.repeat(np.arange(len(texts)), sizes)[hit], minlength=len(texts))
    margin, _ = _margins(m.weights[at[hit]], m.vectors[at[hit]], m.bias, counts)
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _fit_rows(s: Settings):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for pdf in batches for row in zip(pdf["terms"], pdf["label"], strict=True)]
        m = fit_machine([np.asarray(t, np.int32) for t, _ in rows], np.array([y for _, y in rows], float), s)
        # The bias travels as a last row without a term.
        yield pd.DataFrame({"term": [*m.terms, -1], "weight": [*m.weights, m.bias],
                            "vector": [*m.vectors.tolist(), [0.0] * s.factors]})
    return run


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
          s: Settings = Settings()) -> Machine:
    """Fit the machine on the texts of ``docs`` that ``labels`` marks 0 or 1.

    Rows with another or no label, or a null id, teach nothing. At most ``s.max_rows`` texts are
    used, up to half of them toxic; they are picked by a hash of the id, so reruns agree.
    """
    prepare(docs.sparkSession)
    marks = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna()
    order = [F.xxhash64("id"), F.col("id")]
    picked = [marks.where(F.col("label") == y).orderBy(*order).limit(s.max_rows // 2) for y in (0, 1)]
    buckets = s.buckets

    @F.pandas_udf("array<int>")
    def terms(texts: pd.Series) -> pd.Series:
        return pd.Series([hashed_terms(t, buckets) for t in texts])

    # At most max_rows ids and labels are broadcast, so no text is shuffled.
    chosen = (docs.select(F.col(id_col).alias("id"), text_bytes(text_col).alias("text"))
              .join(F.broadcast(picked[0].unionByName(picked[1])), "id")
              .select("id", terms("text").alias("terms"), "label"))
    rows = (chosen.repartition(1).sortWithinPartitions("id").select("terms", "label")
            .mapInPandas(_fit_rows(s), "term int, weight double, vector array<double>").toPandas())
    if rows.empty:
        return fit_machine([], np.zeros(0), s)
    known = rows["term"] >= 0
    fitted = rows[known]
    vectors = np.array(fitted["vector"].tolist(), float).reshape(len(fitted), s.factors)
    return Machine(fitted["term"].to_numpy(np.int32), fitted["weight"].to_numpy(float), vectors,
                   float(rows.loc[~known, "weight"].iloc[0]))


def toxicity(text: str | Column, machine: Machine, s: Settings = Settings()) -> Column:
    """Probability that a whole text is toxic; a null text scores like an empty one."""
    buckets = s.buckets

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(score_terms([hashed_terms(t, buckets) for t in texts], machine))

    return score(text_bytes(text))
