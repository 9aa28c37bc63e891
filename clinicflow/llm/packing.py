"""Packing documents into as few fixed-length training sequences as possible.

Documents are put where they fit best, longest first. A local search then empties the last
sequences: it moves documents out, or exchanges one or two of them for a shorter one elsewhere.
Each exchange fills a fuller sequence further, so the sum of squared fills grows until it ends.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.common import prepare, text_bytes
from clinicflow.llm.tokens import WordEncoder, tokenizer_path

#: Pieces packed together by one task. Each group leaves at most one sequence part empty.
GROUP_PIECES = 50_000


def pieces(docs: DataFrame, id_col: str, text_col: str, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of each text with ``end_id`` after it.

    A text that fits is one piece; a null text is empty and leaves only its end.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder.of(tokenizer)
        try:
            for pdf in batches:
                rows = []
                for at in range(0, len(pdf), 256):
                    some = pdf.iloc[at : at + 256]
                    for key, ids in zip(some["id"], encoder.encode(some["text"].tolist()), strict=True):
                        ids += end
                        for i, start in enumerate(range(0, len(ids), 4 * capacity)):
                            part = ids[start : start + 4 * capacity]
                            rows.append((key, i, start // 4, len(part) // 4, zlib.crc32(part)))
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])
        finally:
            encoder.forget()

    # Ids travel as text, since pandas would turn whole numbers beside nulls into floats.
    return (docs.select(F.col(id_col).cast("string").alias("id"), text_bytes(text_col).alias("text"))
            .mapInPandas(cut, "id string, piece int, start long, length long, ids_crc32 long"))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Bin of each item: longest first, into the fullest bin that has room."""
    bins = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit r of rooms: some bin has exactly r left
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target, made = capacity, made, made + 1
        by_room[room - size].append(target)
        rooms |= 1 << room - size
        bins[i] = target
    return bins


def empty_bins(lengths: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Exchange items between bins to empty as many as possible, each in turn from the emptiest."""
    bins = bins.copy()
    room = capacity - np.bincount(bins, lengths).astype(np.int64)
    fewest = -(-int(lengths.sum()) // capacity)
    tried = np.zeros(len(room), bool)
    while (room < capacity).sum() > fewest and (left := (room < capacity) & (room > 0) & ~tried).any():
        donor = int(np.argmax(np.where(left, room, -1)))
        tried[donor] = True
        _drain(lengths, bins, room, donor, capacity)
    return np.unique(bins, return_inverse=True)[1]


def _leaving(lengths: np.ndarray, own: np.ndarray) -> Iterator[list[int]]:
    """One item of a bin, then two, longest first. Equal lengths are interchangeable, so each stands once."""
    own = own[np.argsort(-lengths[own], kind="stable")]
    _, first, count = np.unique(-lengths[own], return_index=True, return_counts=True)
    yield from ([int(own[i])] for i in first)
    for (i, n), (j, _) in combinations_with_replacement(zip(first, count), 2):
        if i != j or n > 1:
            yield [int(own[i]), int(own[j] if i != j else own[i + 1])]


def _drain(lengths: np.ndarray, bins: np.ndarray, room: np.ndarray, donor: int, capacity: int) -> None:
    """Empty one bin, as far as it goes, by moves and exchanges that each leave it emptier.

    Items only go to bins that are at least as full, so each step raises the sum of squared fills.
    """
    while (own := np.flatnonzero(bins == donor)).size:
        free = np.where(room <= room[donor], room, 0)
        free[donor] = 0
        others = np.flatnonzero(free[bins] > 0)
        # An item makes way for anything longer that its bin has room for.
        size, most = lengths[others], lengths[others] + free[bins[others]]
        makes_way = np.cumsum(np.bincount(size + 1, minlength=capacity + 2) - np.bincount(most + 1, minlength=capacity + 2)) > 0
        makes_way[: free.max() + 1] = True
        out = next((x for x in _leaving(lengths, own) if (n := int(lengths[x].sum())) <= capacity and makes_way[n]), None)
        if out is None:
            return
        moved = int(lengths[out].sum())
        if moved <= free.max():
            target = int(np.argmin(np.where(free >= moved, free, capacity + 1)))
        else:
            back = int(others[np.argmin(np.where((size < moved) & (most >= moved), size, capacity + 1))])
            target = int(bins[back])
            moved -= int(lengths[back])
            bins[back] = donor
        bins[out] = target
        room[target] -= moved
        room[donor] += moved


def _pack(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["row", "piece"], ignore_index=True)
        lengths = pdf["length"].to_numpy(np.int64)
        bins = empty_bins(lengths, best_fit(lengths, capacity), capacity)
        pdf["sequence_id"] = pdf["pack"].to_numpy(np.int64) * (1 << 32) + bins
        pdf["offset"] = pdf.groupby("sequence_id")["length"].cumsum() - pdf["length"]
        return pdf.drop(columns=["pack", "row"])

    return run


def pack(docs: DataFrame, id_col: str, text_col: str, tokenizer: str | None = None, capacity: int = 4096,
         end_id: int = 1) -> DataFrame:
    """One row per piece: where it lies in its document, and in which sequence at which offset.

    ``tokenizer`` is the path of a tokenizer file that drops white space; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names. Only documents longer than a
    sequence are cut. Columns: id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    prepare(docs.sparkSession)
    cut = pieces(docs, id_col, text_col, tokenizer_path(tokenizer), capacity, end_id).checkpoint()
    packs = -(-cut.count() // GROUP_PIECES) or 1
    # The checkpoint fixes the rows' places, so their numbers stay the same when a task is redone.
    numbered = cut.withColumn("row", F.monotonically_increasing_id())
    return (numbered.withColumn("pack", F.pmod(F.xxhash64("row"), F.lit(packs))).groupBy("pack")
            .applyInPandas(_pack(capacity), "id string, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
            .withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)))
