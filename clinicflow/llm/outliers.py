"""Quality rules: statistics of each text, and robust multivariate outliers among them.

A mean and covariance taken over all texts are pulled towards the junk they should expose. The
minimum covariance determinant keeps, per language and source, the share of texts whose
statistics scatter least, and measures every text's distance from those.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.common import prepare, spread_small, text_bytes

_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
#: ASCII white space and the bytes that continue a code point.
_NOT_WORD_CHARS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_marks long, n_lines long"

#: Languages and sources whose estimates are sent to every task, some 20 MB.
MOST_CELLS = 100_000


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that stand in a window of ``width`` words found at least twice in the text."""
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    seen = Counter(windows)
    if len(seen) == len(windows):
        return 0
    covered = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.fromiter((seen[w] > 1 for w in windows), bool, len(windows)))
    np.add.at(covered, starts, 1)
    np.add.at(covered, starts + width, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def text_statistics(text: bytes) -> tuple[int, ...]:
    """The values of ``STATISTICS`` for one whole text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    size = len(text)
    return (len(words), len(text.translate(None, _NOT_WORD_CHARS)), size - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), size - len(text.translate(None, _UPPER)),
            size - len(text.translate(None, _MARKS)), len(lines))


def statistics(text: str | Column) -> Column:
    """Struct of the statistics of a text; all zero for a null text."""
    names = [part.split()[0] for part in STATISTICS.split(",")]

    @F.pandas_udf(STATISTICS)
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=names, dtype="int64")

    # Else a filter on the statistics would be moved before them, and every text measured twice.
    return measure.asNondeterministic()(text_bytes(text))


@dataclass(frozen=True)
class Settings:
    """Parameters of the estimate.

    ``core`` is the share of texts the estimate rests on and ``consistency`` what makes their
    covariance that of all texts, were these normal. ``floor`` is the least spread of a
    statistic, so that a source of near-identical texts does not reject all others. A text goes
    beyond a squared distance of ``cutoff``, which one in 10^9 normal texts would pass. Cells of
    fewer than ``min_rows`` texts are pooled.
    """

    core: float = 0.75
    consistency: float = 1.61
    floor: float = 0.02
    cutoff: float = 48.0
    min_rows: int = 50
    steps: int = 5


def vector(stats: str) -> list[Column]:
    """Transformed statistics: word length, and the shares of capitals and of punctuation.

    Repetition is left to its own rule: one shared passage says little about a text's quality.
    """
    s = F.col(stats)
    chars = F.greatest(s["word_chars"], F.lit(1))
    return [F.log((s["word_chars"] + 1) / (s["n_words"] + 1)), F.sqrt(s["n_upper"] / chars),
            F.sqrt(s["n_marks"] / chars)]


def repeats_too_much(stats: str, min_words: int = 50, most_percent: int = 50) -> Column:
    """The plain rules: too few words, or too large a share of them in repeated windows."""
    s = F.col(stats)
    return (s["n_words"] < min_words) | (100 * s["n_repeat_words"] > most_percent * s["n_words"])


def _cell(*keys: Column) -> Column:
    """One number for a combination of keys, a null being a value of its own."""
    return F.xxhash64(*(part for k in keys for part in (k.isNull(), k)))


def _pooled(rows: DataFrame, lang: str, source: str, min_rows: int) -> DataFrame:
    """``(_own, cell)``: where each language and source is estimated.

    Small combinations join those of their language, and what is still small joins one last pool.
    """
    counts = rows.groupBy(F.col(lang).alias("_l"), F.col(source).alias("_s")).agg(F.count("*").alias("_n"))
    large = F.col("_n") >= min_rows
    own = _cell(F.col("_l"), F.col("_s"))
    of_lang = F.sum(F.when(~large, F.col("_n"))).over(Window.partitionBy("_l"))
    cell = F.when(large, own).when(of_lang >= min_rows, _cell(F.col("_l"))).otherwise(F.lit(0))
    return counts.select(own.alias("_own"), cell.alias("_cell"))


def _inverse(covariances: pd.Series, floor: float) -> pd.Series:
    def one(flat: np.ndarray) -> np.ndarray:
        size = int(len(flat) ** 0.5)
        return np.linalg.inv(np.reshape(flat, (size, size)) + np.eye(size) * floor**2).ravel()

    return covariances.map(one)


def _squared_distance(size: int) -> Column:
    """Mahalanobis distance of ``_x`` from ``_centre`` under ``_inverse``."""
    gap = [F.col("_x")[i] - F.col("_centre")[i] for i in range(size)]
    return sum((gap[i] * gap[j] * F.col("_inverse")[i * size + j] for i in range(size) for j in range(size)), F.lit(0.0))


def fit(rows: DataFrame, stats: str, lang: str, source: str, s: Settings = Settings()) -> DataFrame:
    """Estimates ``(_own, _centre, _inverse)`` for each language and source of ``rows``.

    Starts from medians and quartiles. Each step keeps the ``core`` share of every cell that
    lies nearest and takes its mean and covariance, whose determinant never grows. All steps are
    grouped aggregates with partial sums, so a cell with a third of all texts is spread over tasks.
    ``rows`` is read once per step and should be compact and materialised.
    """
    prepare(rows.sparkSession)
    size = len(vector(stats))
    floor = s.floor
    inverse = F.pandas_udf(lambda flat: _inverse(flat, floor), "array<double>")
    pools = _pooled(rows, lang, source, s.min_rows).checkpoint()
    points = (rows.select(_cell(F.col(lang), F.col(source)).alias("_own"), F.array(*vector(stats)).alias("_x"))
              .join(spread_small(pools, MOST_CELLS), "_own").select("_cell", "_x").checkpoint())
    quartiles = [F.percentile_approx(F.col("_x")[i], [0.25, 0.5, 0.75], 1000).alias(f"_q{i}") for i in range(size)]
    spread = [((F.col(f"_q{i}")[2] - F.col(f"_q{i}")[0]) / 1.349) for i in range(size)]
    flat = F.array(*(spread[i] * spread[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size)))
    few = pools.limit(MOST_CELLS + 1).count() <= MOST_CELLS
    found = (points.groupBy("_cell").agg(*quartiles)
             .select("_cell", F.array(*(F.col(f"_q{i}")[1] for i in range(size))).alias("_centre"),
                     inverse(flat).alias("_inverse")).checkpoint())
    for _ in range(s.steps):
        measured = points.join(F.broadcast(found) if few else found, "_cell").select("_cell", "_x", _squared_distance(size).alias("_d"))
        near = measured.groupBy("_cell").agg(F.percentile_approx("_d", s.core, 1000).alias("_most"))
        moments = [F.avg(F.col("_x")[i]).alias(f"_m{i}") for i in range(size)]
        moments += [F.covar_pop(F.col("_x")[i], F.col("_x")[j]).alias(f"_c{i}{j}") for i in range(size) for j in range(size)]
        flat = F.array(*(F.col(f"_c{i}{j}") * s.consistency for i in range(size) for j in range(size)))
        found = (measured.join(F.broadcast(near) if few else near, "_cell").where(F.col("_d") <= F.col("_most")).groupBy("_cell").agg(*moments)
                 .select("_cell", F.array(*(F.col(f"_m{i}") for i in range(size))).alias("_centre"),
                         inverse(flat).alias("_inverse")).checkpoint())
    return pools.join(found, "_cell").select("_own", "_centre", "_inverse")


def with_distance(rows: DataFrame, estimates: DataFrame, stats: str, lang: str, source: str, out: str) -> DataFrame:
    """Add each row's squared distance from the estimate of its language and source.

    Null where there is no estimate. The estimates hold one row per language and source; up to
    ``MOST_CELLS`` of them go to every task, and the rows stay where they are.
    """
    columns = [F.col(c) for c in rows.columns]
    tagged = rows.withColumns({"_own": _cell(F.col(lang), F.col(source)), "_x": F.array(*vector(stats))})
    return tagged.join(spread_small(estimates, MOST_CELLS), "_own", "left").select(*columns, _squared_distance(len(vector(stats))).alias(out))
