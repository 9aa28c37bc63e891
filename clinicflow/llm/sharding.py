"""Sharding documents evenly while copies of a text stay together.

Groups of copies are seated whole, largest first, each in the fullest shard that has room for it.
Documents without copies then fill every shard to its exact size.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.common import running_total
from clinicflow.session import shared_dir


def _first_beyond(position: Column, bounds: list[int]) -> Column:
    """Index of the first bound above a position, counted from 0."""
    return F.size(F.filter(F.array(*(F.lit(b).cast("long") for b in bounds)), lambda b: b <= position))


def seats(groups: list[tuple[int, int]], want: list[int]) -> tuple[list[tuple[int, int, int, int, int]], list[int]]:
    """Runs ``(size of their groups, begin, end, shard, first slot)``, and the seats left in each shard.

    ``groups`` has pairs of a size and how many groups have it; runs count rows in the order of
    groups by falling size. A group larger than a shard fills whole shards, and its rest is seated
    like a group. One that finds no room is cut, but only after all others are seated.
    """
    room, runs, whole, late, at = list(want), [], [], [], 0

    def seat(size: int, begin: int, rows: int, shard: int) -> None:
        runs.append((size, begin, begin + rows, shard, want[shard] - room[shard]))
        room[shard] -= rows

    for size, many in sorted(groups, reverse=True):
        if size <= max(want):
            whole.append((size, many, size, at))
            at += size * many
            continue
        for _ in range(many):
            end = at + size
            while end - at > max(room):
                full = max(room)
                seat(size, at, full, room.index(full))
                at += full
            whole.append((end - at, 1, size, at))
            at = end
    for rows, many, size, begin in sorted(whole, reverse=True):
        for shard in sorted(range(len(room)), key=room.__getitem__):
            if fitting := min(many, room[shard] // rows):
                seat(size, begin, fitting * rows, shard)
                begin, many = begin + fitting * rows, many - fitting
        late += [(rows, size, begin + i * rows) for i in range(many)]
    for rows, size, begin in late:
        while rows:
            some = min(rows, max(room))
            seat(size, begin, some, room.index(max(room)))
            begin, rows = begin + some, rows - some
    return runs, room


def assign(docs: DataFrame, id_col: str, text_col: str, shards: int = 40) -> DataFrame:
    """``(id, size, text_crc32, shard, slot)`` per row, with row counts at most one apart.

    Documents with equal texts (a null text equals only null texts) stay together. Size is the
    text's UTF-8 bytes plus 16. ``slot`` numbers a shard's rows from 0. Only groups that no shard has
    room for are cut; one that holds a third of all rows fills whole shards.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + 16).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.xxhash64(F.col(text_col).isNull(), text).alias("same")).checkpoint()
    # The checkpoint fixes the rows' places, so they can be numbered by them.
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    total = rows.count()
    quota = total // shards
    want = [quota + (s < total % shards) for s in range(shards)]
    groups = rows.groupBy("same", "text_crc32", "size").agg(F.count("*").alias("n")).where("n > 1")
    sizes = [(r["n"], r["many"]) for r in groups.groupBy("n").agg(F.count("*").alias("many")).collect()]
    runs, left = seats(sizes, want)
    linked = rows.join(groups.withColumnRenamed("n", "copies"), ["same", "text_crc32", "size"]).withColumn("one", F.lit(1))
    order = [F.col("copies").desc(), F.col("same"), F.col("text_crc32"), F.col("size"), F.col("row")]
    numbered = running_total(linked.select("copies", "same", "text_crc32", "size", "row", "one"), order, "one", "n")
    # Few sizes differ: their sum is at most the number of rows.
    run = docs.sparkSession.createDataFrame(runs, "copies long, begin long, end long, shard int, first long")
    seated = (numbered.join(F.broadcast(run), "copies").where((F.col("n") > F.col("begin")) & (F.col("n") <= F.col("end")))
              .select("row", "shard", (F.col("first") + F.col("n") - 1 - F.col("begin")).alias("slot")))
    placed = rows.drop("same").join(seated, "row", "left").checkpoint()
    # All others go where seats are left, in the order of their rows.
    free = list(accumulate(left))
    kept = [w - k for w, k in zip(want, left, strict=True)]
    loose = running_total(placed.where("shard is null").drop("shard", "slot").withColumn("one", F.lit(1)), [F.col("row")], "one", "n")
    shard = _first_beyond(F.col("n") - 1, free)
    start = F.array(*(F.lit(k - f) for k, f in zip(kept, [0, *free], strict=False)))[F.col("shard")]
    loose = loose.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("n") - 1 + start).cast("long"))
    columns = ["id", "size", "text_crc32", "shard", "slot"]
    return placed.where("shard is not null").select(*columns).unionByName(loose.select(*columns))
