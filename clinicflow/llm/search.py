"""Ranked lexical search: the best documents for each query of a set, by Block-Max MaxScore.

A first pass counts the queries' terms in every whole text. Each task then indexes the documents it
holds, in shards whose posting lists are packed in blocks that keep their highest score part, and
searches them for every query. As soon as enough documents are found, the terms of a query fall in
two: those that together can't lift a document into the result are non-essential, and only the lists
of the others are read through. The blocks of a non-essential list are unpacked only where a
candidate could still make it, judged by the block's own maximum. Every task hands on its best
documents for each query, and Spark merges these.

Scores are whole numbers, so they don't depend on the order of additions. A term's weight is
``floor(1000 * ln((2N + 2) / (2df + 1)))`` and its part in a document is
``1e9 * tf div (1000 * tf + 20 * m)``, where m grows with the document's length from 50.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.common import prepare, text_bytes

#: Stands for a missing document id inside the search.
NO_ID = -(1 << 63)
#: Queries that are searched in one pass over the index.
QUERY_BLOCK = 5_000
#: Most documents and postings of a shard. Numbers of documents in it take 16 bits.
SHARD_DOCS = 1 << 16
SHARD_POSTINGS = 4_000_000
#: Postings of a block.
BLOCK = 64
#: Documents that are scored together before the bar for the next ones is set again.
STEP_DOCS = 1 << 13

#: ASCII letters in lower case and digits stay, other ASCII characters part terms, the rest stays.
_FOLD = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a text in UTF-8: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split()


class Shard:
    """Posting lists of some documents, packed in blocks.

    A block holds its first document's number, the steps to the following ones and their score
    parts. Lists are padded to whole blocks with parts of zero.
    """

    #: ``docs`` numbers each posting's document, in rising order.
    def __init__(self, docs: np.ndarray, terms: np.ndarray, parts: np.ndarray, n_docs: int, n_terms: int):
        order = np.argsort(terms, kind="stable")
        docs, terms, parts = docs[order], terms[order], parts[order]
        counts = np.bincount(terms, minlength=n_terms)
        blocks = -(-counts // BLOCK)
        self.starts = np.r_[0, np.cumsum(blocks)]
        place = np.arange(len(docs)) + np.repeat(self.starts[:-1] * BLOCK - np.r_[0, np.cumsum(counts)[:-1]], counts)
        padded = np.zeros(self.starts[-1] * BLOCK, np.int64)
        filled = np.zeros(len(padded), bool)
        padded[place], filled[place] = docs, True
        # Padding repeats the last document of its list, so that its step is zero.
        padded = padded[np.maximum.accumulate(np.where(filled, np.arange(len(padded)), 0))].reshape(-1, BLOCK)
        values = np.zeros(len(filled), np.uint32)
        values[place] = parts
        self.parts = values.reshape(-1, BLOCK)
        self.first, self.last = padded[:, 0].copy(), padded[:, -1].copy()
        self.steps = np.diff(padded, axis=1, prepend=padded[:, :1]).astype(np.uint16)
        self.block_max = self.parts.max(axis=1).astype(np.int64) if len(self.parts) else np.zeros(0, np.int64)
        self.term_max = np.zeros(n_terms, np.int64)
        np.maximum.at(self.term_max, np.repeat(np.arange(n_terms), blocks), self.block_max)
        self.n_docs = n_docs

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and score parts of some blocks."""
        docs = self.first[blocks, None] + np.cumsum(self.steps[blocks], axis=1, dtype=np.int64)
        return docs.ravel(), self.parts[blocks].ravel().astype(np.int64)

    def search(self, terms: np.ndarray, weights: np.ndarray, bar: int, top: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``top`` best, and their scores; ``bar`` is the least that counts.

        Documents that reach the bar exactly are kept, since the smaller id decides between equals.
        """
        bounds = self.term_max[terms] * weights
        order = np.argsort(bounds, kind="stable")
        order = order[bounds[order] > 0]
        terms, weights, bounds = terms[order], weights[order], bounds[order]
        below = np.cumsum(bounds)  # what this term and those with lower bounds can add at most
        found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for begin in range(0, self.n_docs, STEP_DOCS):
            end = min(begin + STEP_DOCS, self.n_docs)
            essential = int(np.searchsorted(below, bar, side="left"))
            if essential == len(terms):
                break  # no document can reach the bar any more
            score = np.zeros(end - begin, np.int64)
            for i in range(essential, len(terms)):
                self._add(score, terms[i], weights[i], begin, end)
            near = np.flatnonzero(score)
            for i in range(essential - 1, -1, -1):
                near = near[score[near] + below[i] >= bar]
                if not near.size:
                    break
                near = self._refine(score, near, terms[i], weights[i], below[i] - bounds[i], bar, begin, end)
            near = near[score[near] >= max(bar, 1)]
            found.append(near + begin)
            scores.append(score[near])
            if near.size:
                best = np.concatenate(scores)
                if len(best) >= top:
                    bar = max(bar, int(np.partition(best, len(best) - top)[len(best) - top]))
                    keep = best >= bar
                    found, scores = [np.concatenate(found)[keep]], [best[keep]]
        return np.concatenate(found), np.concatenate(scores)

    def _blocks(self, term: int, begin: int, end: int) -> tuple[int, int]:
        """The term's blocks that reach into a range of documents."""
        a, b = self.starts[term], self.starts[term + 1]
        return a + np.searchsorted(self.last[a:b], begin), a + np.searchsorted(self.first[a:b], end)

    def _add(self, score: np.ndarray, term: int, weight: int, begin: int, end: int) -> None:
        docs, parts = self.unpack(np.arange(*self._blocks(term, begin, end)))
        inside = (docs >= begin) & (docs < end) & (parts > 0)
        score[docs[inside] - begin] += parts[inside] * weight

    def _refine(self, score: np.ndarray, near: np.ndarray, term: int, weight: int, rest: int, bar: int, begin: int,
                end: int) -> np.ndarray:
        """Add a non-essential term to the candidates whose block could lift them over the bar.

        Returns the candidates that are left: those below the bar even with the block's maximum and
        all that the other terms can add are dropped before the block is unpacked.
        """
        a, b = self._blocks(term, begin, end)
        if a == b:
            return near
        at = a + np.searchsorted(self.last[a:b], near + begin)
        inside = at < b
        at = np.minimum(at, b - 1)
        inside &= self.first[at] <= near + begin
        hope = score[near] + np.where(inside, self.block_max[at] * weight, 0) + rest >= bar
        near, at, inside = near[hope], at[hope], inside[hope]
        docs, parts = self.unpack(np.unique(at[inside]))
        wanted = np.zeros(end - begin, bool)
        wanted[near] = True
        held = (docs >= begin) & (docs < end) & (parts > 0)
        docs, parts = docs[held] - begin, parts[held]
        held = wanted[docs]
        score[docs[held]] += parts[held] * weight
        return near


def _counter(numbers: dict[bytes, int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Counts of the numbered terms in each text, and of all its terms."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for text in pdf["text"]:
                terms = terms_of(text)
                counts = Counter(map(numbers.get, terms))
                counts.pop(None, None)
                rows.append((len(terms), list(counts), list(counts.values())))
            yield pd.concat([pdf[["id"]], pd.DataFrame(rows, columns=["n", "terms", "counts"], index=pdf.index)], axis=1)

    return run


def _searcher(queries: list[np.ndarray], weights: np.ndarray, docs: int, length: int,
              top: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The ``top`` best of a task's documents for each query."""
    def index(ids: list, rows: list[pd.DataFrame]) -> tuple[Shard, np.ndarray]:
        pdf = pd.concat(rows, ignore_index=True)
        sizes = pdf["terms"].str.len().to_numpy(np.int64)
        tf = np.concatenate(pdf["counts"].tolist()).astype(np.int64)
        m = np.repeat(50 + 50 * pdf["n"].to_numpy(np.int64) * docs // length, sizes)
        parts = 1_000_000_000 * tf // (1000 * tf + 20 * m)
        terms = np.concatenate(pdf["terms"].tolist()).astype(np.int64)
        return Shard(np.repeat(np.arange(len(pdf)), sizes), terms, parts, len(pdf), len(weights)), np.concatenate(ids)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

        def search(ids: list, rows: list[pd.DataFrame]) -> None:
            shard, known = index(ids, rows)
            for q, terms in enumerate(queries):
                old, reached = best[q]
                bar = int(reached[-1]) if len(reached) == top else 1
                found, scores = shard.search(terms, weights[terms], bar, top)
                found, scores = np.r_[old, known[found]], np.r_[reached, scores]
                order = np.lexsort((found, -scores))[:top]
                best[q] = found[order], scores[order]

        ids, rows, n_docs, n_postings = [], [], 0, 0
        for pdf in batches:
            more = int(pdf["terms"].str.len().sum())
            if rows and (n_docs + len(pdf) > SHARD_DOCS or n_postings + more > SHARD_POSTINGS):
                search(ids, rows)
                ids, rows, n_docs, n_postings = [], [], 0, 0
            ids.append(pdf["id"].to_numpy(np.int64))
            rows.append(pdf)
            n_docs, n_postings = n_docs + len(pdf), n_postings + more
        if rows:
            search(ids, rows)
        if not best:
            return
        sizes = [len(found) for found, _ in best]
        yield pd.DataFrame({"number": np.repeat(np.arange(len(best)), sizes), "id": np.concatenate([b[0] for b in best]),
                            "score": np.concatenate([b[1] for b in best])})

    return run


def _search_block(docs: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """The best documents for the queries of one block, which are few enough to send to every task."""
    asked = [(r["query"], terms_of(b" ".join(r["texts"]))) for r in queries.collect()]
    numbers = {t: i for i, t in enumerate(sorted(set().union(*(terms for _, terms in asked))))}
    known = [np.array(sorted({numbers[t] for t in terms}), np.int64) for _, terms in asked]
    counted = docs.mapInPandas(_counter(numbers), "id long, n long, terms array<int>, counts array<int>").checkpoint()
    n_docs, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row per term of the queries.
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(numbers))]
    kind = queries.schema["query"].dataType.simpleString()
    keys = docs.sparkSession.createDataFrame([(i, key) for i, (key, _) in enumerate(asked)], f"number int, query {kind}")
    order = Window.partitionBy("number").orderBy(F.desc("score"), "id")
    return (counted.where(F.size("terms") > 0)
            .mapInPandas(_searcher(known, np.array(weights, np.int64), n_docs, length, top), "number int, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(keys, "number")
            .select("query", "rank", F.nullif("id", F.lit(NO_ID)).alias("id"), "score"))


def rank(docs: DataFrame, id_col: str, text_col: str, queries: DataFrame, query_col: str, query_text_col: str,
         top: int = 50) -> DataFrame:
    """The ``top`` documents with the highest scores above zero for each query; the smaller id wins ties.

    ``id_col`` holds whole numbers; no id counts as the smallest. Null texts have no terms. A document
    that stands several times is ranked as often. Queries with equal ids, null among them, are one
    query with the terms of all. Columns: query, rank, id, score.
    """
    prepare(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(id_col), F.lit(NO_ID)).cast("long").alias("id"), text_bytes(text_col).alias("text"))
    asked = (queries.select(F.col(query_col).alias("query"), text_bytes(query_text_col).alias("text"))
             .groupBy("query").agg(F.collect_set("text").alias("texts")))
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    block = F.pmod(F.xxhash64("query"), F.lit(blocks))
    return reduce(DataFrame.unionByName, (_search_block(docs, asked.where(block == b), top) for b in range(blocks)))
