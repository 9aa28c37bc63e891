"""Attaching global (one-row) aggregates to a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame, such as a global aggregate, to every row of ``df``.

    The one-row side is broadcast (its size is one row by construction) and matched on a
    constant key, so ``df`` is neither shuffled nor paired with more than one row.
    """
    right = F.broadcast(one_row.withColumn("_one", F.lit(1)))
    return df.withColumn("_one", F.lit(1)).join(right, "_one", "inner").drop("_one")
