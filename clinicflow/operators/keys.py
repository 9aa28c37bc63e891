"""Order-preserving key assignment without a single-task global window.

Rows are range-partitioned and sorted on the ordering columns, tagged with their partition
and position inside it, and made stable with a reliable checkpoint. Per-partition row counts
(one row per partition) give each partition's offset; a row's position is its partition's
offset plus its position inside the partition. Only the small count table is ever ordered
as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.operators.scalars import with_scalars
from clinicflow.session import shared_dir


def assign_positions(df: DataFrame, order_by: list, name: str = "pos") -> DataFrame:
    """Add 1-based positions in the total order given by ``order_by``.

    ``order_by`` must be a total order (ties broken by a unique key) for the result not to
    depend on partitioning.
    """
    spark = df.sparkSession
    shared_dir(spark)  # makes sure a reliable checkpoint folder is set
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    tagged = (df.repartitionByRange(*cols).sortWithinPartitions(*cols)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (tagged.withColumn("_part", F.shiftright("_mid", 33))
              .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), 33)))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    out = tagged.join(F.broadcast(offsets), "_part", "inner")
    return out.withColumn(name, (F.col("_off") + F.col("_local") + 1).cast("long")).drop(
        "_mid", "_part", "_local", "_off")


def max_key(df: DataFrame, key: str, alias: str = "_base") -> DataFrame:
    """A one-row frame with the table's current maximum key (0 when empty)."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias(alias))


def assign_keys(df: DataFrame, order_by: list, existing: DataFrame | None, key: str,
                name: str | None = None) -> DataFrame:
    """Give rows rising ids after the current maximum ``key`` of ``existing``, in ``order_by`` order."""
    name = name or key
    pos = assign_positions(df, order_by, "_pos")
    if existing is None:
        return pos.withColumn(name, F.col("_pos")).drop("_pos")
    return (with_scalars(pos, max_key(existing, key))
            .withColumn(name, F.col("_base") + F.col("_pos")).drop("_pos", "_base"))


