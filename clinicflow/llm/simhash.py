"""Near-duplicate texts by SimHash fingerprints and bit-sliced distances.

Fingerprints that differ in at most ``radius`` of 64 bits must agree on some blocks of bits, so
only those are compared. A group is compared as vertical bit planes: one word holds the same bit
of 64 fingerprints, and bitwise counters add up 64 distances at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.common import prepare, text_bytes
from clinicflow.operators.components import connected_components

_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: For each byte, its eight bits spread over the eight bytes of a word.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
#: Most fingerprints of one group that a task compares with each other at once.
GROUP_ROWS = 4096
#: Small groups are compared together, in tiles of at least so many fingerprints.
TILE_ROWS = 512


def fingerprint(text: bytes, width: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    set_bits = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, len(starts), 255 * 256):
        pairs = zip(starts[at : at + 255 * 256].tolist(), ends[at : at + 255 * 256].tolist(), strict=True)
        hashes = np.array([digest(joined[a:b], 42) for a, b in pairs], np.uint64)
        lanes = _SPREAD[np.pad(hashes, (0, -len(hashes) % 255)).view(np.uint8)].reshape(-1, 255, 8)
        # A byte holds a count of up to 255.
        set_bits += lanes.sum(axis=1, dtype=np.uint64).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * set_bits > len(starts), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(text: str | Column, width: int) -> Column:
    """Fingerprint of each whole text; a null text has none of the words and gets 0."""

    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return of(text_bytes(text))


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: row k holds bit k of all fingerprints, 64 to a word."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    padded = np.pad(bits, ((0, -len(bits) % 64), (0, 0)))
    return np.packbits(np.ascontiguousarray(padded.T), axis=1, bitorder="little").view(np.uint64)


def links(prints: np.ndarray, radius: int) -> np.ndarray:
    """Packed matrix: bit j of row i tells whether fingerprints i and j differ in at most ``radius`` bits."""
    planes, n = _planes(prints), len(prints)
    words = planes.shape[1]
    out = np.zeros((n, words), np.uint64)
    digits = max(1, int(radius).bit_length())
    for first in range(0, n, 1024):
        part = prints[first : first + 1024]
        row, word = (x.ravel() for x in np.indices((len(part), words)))
        count = [np.zeros(len(row), np.uint64) for _ in range(digits)]
        over = np.zeros(len(row), np.uint64)
        for k in range(64):
            mine = np.where(part >> np.uint64(k) & np.uint64(1), _ALL, np.uint64(0))
            carry = planes[k][word] ^ mine[row]
            for digit in count:
                digit ^= carry
                carry &= ~digit
            over |= carry
            if k % 8 == 7:
                far = over | _more(count, radius)
                alive = far != _ALL
                # Blocks whose 64 distances all exceed the radius are given up.
                if k == 63 or not alive.all():
                    row, word, over, far = row[alive], word[alive], over[alive], far[alive]
                    count = [digit[alive] for digit in count]
        out[first + row, word] = ~far
    if n % 64:
        out[:, -1] &= np.uint64((1 << n % 64) - 1)
    return out


def _more(count: list[np.ndarray], limit: int) -> np.ndarray:
    """Lanes whose binary counter, least digit first, exceeds ``limit``."""
    more, equal = np.zeros_like(count[0]), np.full_like(count[0], _ALL)
    for i in reversed(range(len(count))):
        if limit >> i & 1:
            equal &= count[i]
        else:
            more |= equal & count[i]
            equal &= ~count[i]
    return more


def spanning_pairs(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (member, first member) that connect what a packed link matrix connects."""
    degree = np.bitwise_count(linked).sum(axis=1)
    left = np.zeros(linked.shape[1] * 64, bool)
    left[: len(linked)] = degree > 1
    members, firsts = [], []
    while left.any():
        root = int(np.argmax(left))
        left[root] = False
        front = np.array([root])
        while len(front):
            reach = np.bitwise_or.reduce(linked[front], axis=0)
            front = np.flatnonzero(np.unpackbits(reach.view(np.uint8), bitorder="little").astype(bool) & left)
            left[front] = False
            members.append(front)
            firsts.append(np.full(len(front), root))
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *members]), np.concatenate([none, *firsts])


def _tiles(batches: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    """Fingerprints of whole groups, small ones together. Rows arrive ordered by group."""
    rest: list[pd.DataFrame] = []
    for pdf in batches:
        rest.append(pdf)
        if sum(map(len, rest)) < TILE_ROWS:
            continue
        rows = pd.concat(rest, ignore_index=True)
        keys = rows[["table", "key", "tile"]].to_numpy()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        prints = rows["print"].to_numpy(np.int64).view(np.uint64)
        begin = 0
        # The last group may go on in the next batch.
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            if b - begin >= TILE_ROWS:
                yield np.unique(prints[begin:b])
                begin = b
        rest = [rows.iloc[begin:]]
    if rest:
        yield np.unique(pd.concat(rest)["print"].to_numpy(np.int64).view(np.uint64))


def _compare(radius: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for prints in _tiles(batches):
            member, first = spanning_pairs(links(prints, radius))
            signed = prints.view(np.int64)
            yield pd.DataFrame({"a": signed[member], "b": signed[first]})

    return run


def block_keys(prints: Column, blocks: int, agreeing: int) -> list[Column]:
    """Every choice of ``agreeing`` of the blocks that 64 bits are cut into, each as one number."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    cut = [(F.shiftrightunsigned(prints, a).bitwiseAND((1 << b - a) - 1), b - a) for a, b in zip(edges, edges[1:])]
    keys = []
    for chosen in combinations(cut, agreeing):
        key = F.lit(0).cast("long")
        for block, width in chosen:
            key = F.shiftleft(key, width).bitwiseOR(block)
        keys.append(key)
    return keys


def near_pairs(prints: DataFrame, radius: int) -> DataFrame:
    """Pairs ``(a, b)`` that connect all distinct fingerprints ``print`` within the radius.

    With more fingerprints there are more blocks and longer keys, so groups stay small. A group
    beyond ``GROUP_ROWS`` is cut into parts by hash, and every two parts meet in a tile of their own.
    """
    total = prints.count()
    blocks = radius + 1
    while total >> (64 * (blocks - radius) // blocks) > GROUP_ROWS // 2 and blocks < 2 * radius:
        blocks += 1
    keys = block_keys(F.col("print"), blocks, blocks - radius)
    keyed = (prints.select("print", F.posexplode(F.array(*keys)).alias("table", "key")))
    large = (keyed.groupBy("table", "key").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_ROWS)
             .withColumn("parts", F.ceil(F.col("n") * 2 / GROUP_ROWS).cast("long")))
    part = F.pmod(F.xxhash64("print"), F.coalesce("parts", F.lit(1)))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    tiled = (keyed.join(large, ["table", "key"], "left").withColumn("part", part).withColumn("other", other)
             .select("table", "key", "print",
                     (F.least("part", "other") * (1 << 31) + F.greatest("part", "other")).alias("tile")))
    order = ["table", "key", "tile"]
    return tiled.repartition(*order).sortWithinPartitions(*order).mapInPandas(_compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str, text_col: str, width: int = 4, radius: int = 4) -> DataFrame:
    """``(id, print, component)`` per row: its fingerprint and the least id of its group.

    Texts link when their fingerprints differ in at most ``radius`` bits, and groups are what
    links connect. Texts without words share fingerprint 0. A null id is never a group's name
    unless the group has no other. Copies are one fingerprint and are never paired up.
    """
    prepare(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), fingerprints(text_col, width).alias("print")).checkpoint()
    distinct = marked.groupBy("print").agg(F.min("id").alias("least")).checkpoint()
    roots = connected_components(near_pairs(distinct.select("print"), radius))
    rooted = distinct.join(roots, distinct["print"] == roots["node"], "left").select(
        "print", "least", F.coalesce("root", "print").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component")), "root").select("print", "component")
    return marked.join(named, "print").select("id", "print", "component")
