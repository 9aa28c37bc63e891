"""Near-duplicate embeddings by learned binary codes.

Iterative quantisation rotates the vectors so that the signs of their components lose as little
as possible. Close vectors then agree on all bits of some keys; one table for each key brings them
together, and their cosine is taken from the original vectors. Larger inputs have longer keys and,
as these agree less often, more of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.common import prepare
from clinicflow.operators.components import connected_components
from clinicflow.llm.simhash import spanning_pairs

#: Vectors that the rotation is fitted on, chosen by hash. All vectors are coded and compared.
SAMPLE_ROWS = 10_000
#: Share of the pairs right at the least cosine that are to meet in some table. Closer pairs meet more often.
MEETING = 0.97
#: Putting a vector into one more table costs as much as comparing it with so many others.
TABLE_COST = 128
#: Most vectors of one bucket that a task compares with each other at once.
GROUP_ROWS = 1024


def learn_rotation(sample: np.ndarray, bits: int = 64, steps: int = 30, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Centre and projection whose signs are the code of a vector.

    Alternates between the best codes for a rotation and the best rotation for the codes.
    """
    centre = sample.mean(axis=0)
    _, _, axes = np.linalg.svd(sample - centre, full_matrices=False)
    rng = np.random.default_rng(seed)
    width = sample.shape[1]
    projections = []
    while sum(p.shape[1] for p in projections) < bits:
        base = axes[:bits].T if not projections else np.linalg.qr(rng.normal(size=(width, width)))[0]
        points = (sample - centre) @ base
        turn = np.linalg.qr(rng.normal(size=(points.shape[1], points.shape[1])))[0]
        for _ in range(steps):
            u, _, v = np.linalg.svd(np.where(points @ turn > 0, 1.0, -1.0).T @ points)
            turn = (u @ v).T
        projections.append(base @ turn)
    return centre, np.hstack(projections)[:, :bits]


def key_sizes(vectors: int, sample: np.ndarray, centre: np.ndarray, least_cosine: float) -> tuple[int, int]:
    """Bits of a key and number of tables that compare ``vectors`` of one label at the least cost.

    Whatever the length of the keys, there are as many tables as ``MEETING`` asks for. Keys without
    bits, which compare all with all, are left where the vectors lie too close to be told apart.
    """
    reach = np.quantile(np.linalg.norm(sample - centre, axis=1), np.linspace(0.005, 0.995, 100))
    # A bit tells two vectors apart as often as a random plane through the centre parts them.
    apart = 2 / np.pi * np.arcsin(np.minimum(1, np.sqrt(max(0, 2 - 2 * least_cosine)) / np.maximum(2 * reach, 1e-12)))
    tables = np.arange(1, 257)
    best = (float(vectors), 0, 1)
    for bits in range(1, 41):
        missed = ((1 - (1 - apart) ** bits) ** tables[:, None]).mean(axis=1)
        enough = tables[missed <= 1 - MEETING]
        if len(enough):
            best = min(best, (float(enough[0] * (TABLE_COST + vectors / 2**bits)), bits, int(enough[0])))
    return best[1:]


def table_keys(vectors: np.ndarray, centre: np.ndarray, projection: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """Key of each vector in each table, made of bits that no other table uses."""
    signs = (vectors - centre) @ projection[:, : bits * tables] > 0
    return signs.reshape(len(vectors), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _compare(least_cosine: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.array(rows["unit"].tolist(), np.float64)
        # A pair that meets in several tables counts in the first.
        keys = np.array(rows["keys"].tolist(), np.int64)
        bucket = rows[["label", "table", "key", "tile"]].to_numpy(np.int64)
        linked = np.zeros((len(x), -(-len(x) // 64) * 64), bool)
        starts = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]).any(axis=1)])
        part = rows["part"].to_numpy()
        for a, b in zip(starts, [*starts[1:], len(x)], strict=True):
            near = x[a:b] @ x[a:b].T >= least_cosine
            np.fill_diagonal(near, False)
            for earlier in range(bucket[a, 1]):
                near &= keys[a:b, earlier, None] != keys[None, a:b, earlier]
            if bucket[a, 3] >> 31 != bucket[a, 3] & (1 << 31) - 1:
                near &= part[a:b, None] != part[None, a:b]
            linked[a:b, a:b] = near
        ids, many = rows["least"].to_numpy(), rows["copies"].to_numpy(np.float64)
        counts = (linked[:, : len(x)] @ many).astype(np.int64)
        packed = np.packbits(linked, axis=1, bitorder="little").view(np.uint64)
        root = np.full(len(x), -1)
        np.fill_diagonal(linked, True)
        member, first = spanning_pairs(np.packbits(linked, axis=1, bitorder="little").view(np.uint64)) if packed.any() else (root[:0], root[:0])
        root[member] = first
        out = pd.DataFrame({"a": ids, "b": np.where(root >= 0, ids[root], ids), "links": counts})
        return out[(counts > 0) | (root >= 0)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame()
        for pdf in batches:
            rest = pd.concat([rest, pdf], ignore_index=True)
            bucket = rest[["label", "table", "key", "tile"]].to_numpy(np.int64)
            starts = np.flatnonzero(np.r_[True, (bucket[1:] != bucket[:-1]).any(axis=1)])
            begin = 0
            # The last bucket may go on in the next batch.
            for i, end in enumerate(starts[1:], 2):
                if i == len(starts) or starts[i] - begin > GROUP_ROWS:
                    yield links_of(rest.iloc[begin:end].reset_index(drop=True))
                    begin = end
            rest = rest.iloc[begin:]
        if len(rest):
            yield links_of(rest.reset_index(drop=True))

    return run


def near_duplicates(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, least_cosine: float = 0.93) -> DataFrame:
    """``(id, n_links, component)``: linked vectors of each, and the least id reachable by links.

    Vectors link when their labels and lengths are equal and their cosine is at least
    ``least_cosine``. One that is null or zero, holds a null or non-finite component, or has no label,
    links with nothing. Rows with equal or missing ids are vectors of their own; a component of rows
    without ids has none. Equal vectors are compared once and counted as many, and each length is
    compared by itself. The links returned are exact; a few pairs near the threshold may share no key
    and be missed.
    """
    prepare(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
                          F.col(label_col).cast("long").alias("label"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    sound = F.coalesce((norm > 0) & (norm < float("inf")) & ~F.isnan(norm), F.lit(False)) & F.col("label").isNotNull()
    # The checkpoint fixes the rows' numbers.
    marked = (rows.select("id", "label", F.when(sound, F.transform("v", lambda x: x / norm)).alias("unit"))
              .withColumn("width", F.coalesce(F.size("unit"), F.lit(-1))).checkpoint().withColumn("row", F.monotonically_increasing_id()))
    widths = [w for w, n in marked.groupBy("width").count().collect() if w > 0 and n > 1]
    alone = marked.where(~F.col("width").isin(widths)).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return reduce(DataFrame.unionByName, (_of_one_width(marked.where(F.col("width") == w), least_cosine) for w in widths), alone)


def _of_one_width(marked: DataFrame, least_cosine: float) -> DataFrame:
    """``(id, n_links, component)`` of rows ``(row, id, label, unit)`` with unit vectors of one length."""
    distinct = (marked.groupBy("label", "unit").agg(F.min("row").alias("least"), F.min("id").alias("id"), F.count("*").alias("copies"))
                .checkpoint())
    sample = distinct.select("unit").orderBy(F.xxhash64("unit")).limit(SAMPLE_ROWS).toPandas()["unit"]
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    sample = np.array(sample.tolist())
    bits, tables = key_sizes(largest, sample, sample.mean(axis=0), least_cosine)
    centre, projection = learn_rotation(sample, max(1, bits * tables))

    @F.pandas_udf("array<bigint>")
    def keys(units: pd.Series) -> pd.Series:
        return pd.Series(list(table_keys(np.array(units.tolist()).reshape(len(units), -1), centre, projection, bits, tables)))

    coded = distinct.withColumn("keys", keys("unit")).checkpoint()
    keyed = coded.select("label", "least", F.posexplode("keys").alias("table", "key"))
    buckets = (keyed.groupBy("label", "table", "key").agg(F.count("*").alias("n")).where("n > 1")
               .withColumn("parts", F.when(F.col("n") > GROUP_ROWS, F.ceil(F.col("n") * 2 / GROUP_ROWS)).otherwise(1).cast("long")))
    tiled = (keyed.join(buckets, ["label", "table", "key"]).withColumn("part", F.pmod(F.xxhash64("least"), "parts"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .withColumn("tile", F.least("part", "other") * (1 << 31) + F.greatest("part", "other")))
    order = ["label", "table", "key", "tile"]
    meeting = tiled.select(*order, "part", "least").join(coded.select("least", "keys", "unit", "copies"), "least")
    found = (meeting.repartition(*order).sortWithinPartitions(*order)
             .mapInPandas(_compare(least_cosine), "a long, b long, links long").checkpoint())
    roots = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("least")).agg(F.sum("links").alias("links"))
    named = (distinct.join(links, "least", "left").join(roots, F.col("least") == F.col("node"), "left")
             .select("label", "unit", "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "least").alias("root")))
    names = named.groupBy("root").agg(F.min("id").alias("component"))
    return (marked.join(named.drop("id").join(names, "root"), ["label", "unit"])
            .select("id", F.col("n_links").cast("long").alias("n_links"), "component"))
