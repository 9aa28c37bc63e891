"""Documents packed into full token sequences, most of them uncut, by counts of length combinations.

Up to three lengths that add up to a sequence exactly make a combination. How often to use each is a
non-negative least-squares problem: the lengths used should match the histogram of all documents'
lengths. The solution is one small vector, so each task fills sequences with its own documents in these
proportions and no text is shuffled. What rounding leaves over is laid end to end and cut where a
sequence is full; the last sequences of a task are cut at powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.common import prepare, text_bytes
from clinicflow.llm.tokens import WordEncoder, tokenizer_path

#: Tokens whose documents a task packs together.
BLOCK_TOKENS = 16_000_000


def combinations(capacity: int) -> list[np.ndarray]:
    """All (a, b, c) with a <= b <= c and a + b + c = capacity, in groups with equal b - a.

    A length of 0 stands for nothing, so pairs and single lengths are among them. In a group, every
    length occurs at most once in each place.
    """
    groups = []
    for apart in range(capacity // 2 + 1):
        a = np.arange(0, (capacity - 2 * apart) // 3 + 1 if capacity >= 2 * apart else 0)
        a = a[capacity - 2 * a - apart >= a + apart]
        if len(a):
            groups.append(np.stack([a, a + apart, capacity - 2 * a - apart]))
    return groups


def repeat_counts(histogram: np.ndarray, capacity: int, sweeps: int = 40) -> tuple[np.ndarray, np.ndarray]:
    """How often to use each combination so that the lengths used come nearest to the histogram.

    Least squares with counts of zero or more, by gradient steps over one group of combinations after
    another. ``histogram[n]`` counts the documents of n tokens. Returns the combinations with a
    positive count, the most used first, and their counts.
    """
    groups = combinations(capacity)
    counts = [np.zeros(g.shape[1]) for g in groups]
    left = np.array(histogram[: capacity + 1], float)
    left[0] = 0
    for _ in range(sweeps):
        for g, x in zip(groups, counts):
            # A length is in at most three places of a group and a combination has three: 9 bounds the curvature.
            change = np.maximum(left[g].sum(axis=0) / 9, -x)
            x += change
            np.subtract.at(left, g.ravel(), np.tile(change, 3))
            left[0] = 0
    used, x = np.concatenate(groups, axis=1), np.concatenate(counts)
    order = np.argsort(-x, kind="stable")[: np.count_nonzero(x > 1e-3 * max(1, x.max(initial=0)))]
    return used[:, order].T, x[order]


def fill(lengths: np.ndarray, combos: np.ndarray, shares: np.ndarray, capacity: int) -> tuple[list[list[int]], list[int]]:
    """Sequences filled exactly by whole documents, and the documents left over.

    Each combination is used as often as its share of these documents says, rounded up, while there are
    documents of its lengths.
    """
    stock: dict[int, list[int]] = {}
    for i, n in enumerate(lengths.tolist()):
        stock.setdefault(n, []).append(i)
    full = []
    for combo, share in zip(combos.tolist(), np.ceil(shares * len(lengths)).tolist()):
        lists = [stock.get(n, ()) for n in combo if n]
        if not all(lists):
            continue
        for _ in range(int(share)):
            taken = []
            for items in lists:
                if not items:
                    break
                taken.append(items.pop())
            else:
                full.append(taken)
                continue
            for i in taken:  # a list ran dry, so this one is undone
                stock[int(lengths[i])].append(i)
            break
    return full, sorted(i for items in stock.values() for i in items)


def cuts(total: int, capacity: int) -> np.ndarray:
    """Ends of the sequences that ``total`` tokens in a row are cut into: full ones, then powers of two."""
    rest = total % capacity
    sizes = [1 << k for k in range(rest.bit_length() - 1, -1, -1) if rest >> k & 1]
    return np.cumsum([capacity] * (total // capacity) + sizes, dtype=np.int64)


def _encoder(path: str, capacity: int, end_id: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Full pieces of each text without their ids, and the rest of it with them."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder.of(path)
        for pdf in batches:
            for at in range(0, len(pdf), 256):
                some, rows = pdf.iloc[at : at + 256], []
                for i, ids in zip(some.index, encoder.encode(some["text"].tolist())):
                    ids += end
                    whole = len(ids) // (4 * capacity)
                    full = [zlib.crc32(ids[k * 4 * capacity : (k + 1) * 4 * capacity]) for k in range(whole)]
                    rest = np.frombuffer(ids, "<u4", offset=whole * 4 * capacity)
                    small = rest.astype("<u2") if rest.max(initial=0) < 1 << 16 else rest
                    rows.append((full, len(rest), small.tobytes(), len(ids) // 4))
                yield pd.concat([some[["id"]], pd.DataFrame(rows, some.index, ["full", "length", "ids", "doc_tokens"])], axis=1)

    return run


def _filler(combos: np.ndarray, shares: np.ndarray, capacity: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pieces of a task's documents with their sequences."""
    def block(pdf: pd.DataFrame, sequence: int) -> tuple[list[tuple], int]:
        rows = []
        lengths, totals = pdf["length"].to_numpy(), pdf["doc_tokens"].tolist()
        ids = [np.frombuffer(x, "<u2" if len(x) == 2 * n else "<u4").astype("<u4") for x, n in zip(pdf["ids"], lengths)]

        def put(i: int, begin: int, end: int, offset: int) -> None:
            start = totals[i] - int(lengths[i]) + begin
            rows.append((i, start, end - begin, zlib.crc32(ids[i][begin:end].tobytes()), sequence, offset))

        for i, full in enumerate(pdf["full"]):
            for k, crc in enumerate(full):
                rows.append((i, k * capacity, capacity, crc, sequence, 0))
                sequence += 1
        some = np.flatnonzero(lengths)
        full, rest = fill(lengths[some], combos, shares, capacity)
        for members in full:
            offset = 0
            for i in some[members].tolist():
                put(i, 0, int(lengths[i]), offset)
                offset += int(lengths[i])
            sequence += 1
        ends, n, offset, begun = cuts(int(lengths[some[rest]].sum()), capacity).tolist(), 0, 0, 0
        for i in some[rest].tolist():
            begin = 0
            while begin < lengths[i]:
                end = min(int(lengths[i]), begin + ends[n] - begun - offset)
                put(i, begin, end, offset)
                offset, begin = offset + end - begin, end
                if begun + offset == ends[n]:
                    begun, offset, n, sequence = ends[n], 0, n + 1, sequence + 1
        return rows, sequence

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, sequence = [], 0, None

        def flush() -> pd.DataFrame:
            nonlocal sequence
            pdf = pd.concat(held, ignore_index=True)
            sequence = int(pdf["task"].iloc[0]) << 40 if sequence is None else sequence
            rows, sequence = block(pdf, sequence)
            out = pd.DataFrame(rows, columns=["row", "start", "length", "ids_crc32", "sequence_id", "offset"])
            return pdf[["id", "doc_tokens"]].take(out.pop("row")).reset_index(drop=True).join(out)

        for pdf in batches:
            held.append(pdf)
            size += int(pdf["length"].sum())
            if size >= BLOCK_TOKENS:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return run


def pack(docs: DataFrame, id_col: str, text_col: str, tokenizer: str | None = None, capacity: int = 2048,
         end_id: int = 1) -> DataFrame:
    """One row per piece: its place in its document, and its sequence and offset there.

    Each text's ids are followed by ``end_id``; a null text is empty and leaves only that. ``tokenizer``
    is the path of a tokenizer file that drops white space; by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names. Every sequence holds ``capacity`` tokens or a power of two, so
    none needs padding. Rows with equal or null ids are packed each on its own.
    Columns: id, doc_tokens, start, length, ids_crc32, sequence_id, offset.
    """
    prepare(docs.sparkSession)
    # Ids travel as text, since pandas would turn whole numbers beside nulls into floats.
    encoded = (docs.select(F.col(id_col).cast("string").alias("id"), text_bytes(text_col).alias("text"))
               .mapInPandas(_encoder(tokenizer_path(tokenizer), capacity, end_id),
                            "id string, full array<long>, length long, ids binary, doc_tokens long").checkpoint())
    # At most one row per length below the capacity.
    histogram = np.zeros(capacity + 1)
    for length, count in encoded.groupBy("length").count().collect():
        histogram[length] = count
    combos, counts = repeat_counts(histogram, capacity)
    shares = counts / max(1, histogram[1:].sum())
    # The checkpoint fixes which task holds a row, so numbers stay the same when a task is redone.
    return (encoded.withColumn("task", F.spark_partition_id())
            .mapInPandas(_filler(combos, shares, capacity),
                         "id string, doc_tokens long, start long, length long, ids_crc32 long, sequence_id long, offset long")
            .withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)))
