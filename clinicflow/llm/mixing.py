"""Mixing sources to target weights by weighted fair queueing.

Every source sends its shuffled documents, again and again up to a limit. A document's virtual
finish time is what its source has sent so far divided by the source's weight. Taking documents
in order of that time until the budget is spent gives each source its weighted share, and what a
small source cannot fill goes to the others by their weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.common import prepare, running_total

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_passes: int = 3) -> DataFrame:
    """``(source, source_size, weight, target)`` for sources that share the total size of all.

    Sources in code-point order, null last, take the weights in turn. No target exceeds
    ``most_passes`` times its source; the excess is shared again by weight.
    """
    # From here on there is one row per source.
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, weights))[F.pmod(turn, F.lit(len(weights)))]
    sources = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * most_passes)
    # Sources in the order in which a rising level, their target per unit of weight, fills them.
    full_at = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = full_at.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = F.coalesce(F.sum("most").over(full_at.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - filled) / F.sum("weight").over(rest)
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "weight",
                    F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")).alias("target")))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_passes: int = 3, seed: int = 1,
        shuffle_by: str = "id") -> DataFrame:
    """How often the mix takes each row of ``docs (id, source, size)``.

    Returns ``id, size, source_size, target, passes, taken``: the source's size and target, the
    number of times the row is taken (0 to ``most_passes``) and the size that makes. Rows with a
    null source form one source. The total never exceeds the size of ``docs``; each source ends
    within a document of its target. A source is ordered in ranges, so one that holds a third of
    all rows is spread over tasks. Rows are shuffled by a hash of ``shuffle_by``. Reruns agree.
    """
    prepare(docs.sparkSession)
    sizes = docs.select("id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(shuffle_by, F.lit(seed)).alias("shuffled")).checkpoint()
    targets = source_targets(sizes, weights, most_passes).checkpoint()
    # The checkpoint fixes the rows' places, which tell repeated rows apart.
    rows = sizes.withColumn("row", F.monotonically_increasing_id())
    order = [F.col(c) for c in ("source", "shuffled", "id", "row")]
    sent = running_total(rows, order, "size", "sent")
    earlier = F.coalesce(F.sum("source_size").over(
        Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    queued = (sent.alias("s").join(targets.withColumn("earlier", earlier).alias("t"),
                                   F.col("s.source").eqNullSafe(F.col("t.source")))
              .select("id", "row", "size", "source_size", "target", "weight", (F.col("sent") - F.col("earlier")).alias("sent")))
    passes = F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))).alias("pass")
    finish = (F.col("sent") + F.col("pass") * F.col("source_size")) / F.col("weight")
    timed = queued.select("*", passes).withColumn("finish", finish).drop("weight", "sent")
    spent = running_total(timed, [F.col(c) for c in ("finish", "id", "row", "pass")], "size", "spent")
    budget = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("budget"))
    # One row: the budget.
    return (spent.crossJoin(F.broadcast(budget)).groupBy("row", "id", "size", "source_size", "target")
            .agg(F.count_if(F.col("spent") <= F.col("budget")).alias("passes"))
            .select("id", "size", "source_size", "target", "passes", (F.col("size") * F.col("passes")).alias("taken")))
