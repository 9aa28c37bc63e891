"""Helpers shared by the corpus operators: text batches, ordered totals and hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.session import shared_dir, ship_package

#: Rows handed to Python at once. Whole texts travel, so batches are kept short.
TEXT_BATCH_ROWS = 2_000


def prepare(spark: SparkSession) -> None:
    """Make the package importable in tasks, set a reliable checkpoint folder, bound text batches."""
    ship_package(spark)
    shared_dir(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXT_BATCH_ROWS))


def text_bytes(text: str | Column) -> Column:
    """The text as UTF-8 bytes, a null text as no bytes."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(col.cast("binary"), F.lit(b""))


def word_count(text: str | Column) -> Column:
    """Words of a text: runs of characters other than ASCII white space; 0 for a null text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(col, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def crc_bucket(key: str, modulus: int) -> Column:
    """CRC-32 of the key written as text, modulo ``modulus``: a fold that never changes."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def spread_small(df: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """The frame, sent to every task if it has at most ``most_rows`` rows, so that what it joins stays in place."""
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def with_place(docs: DataFrame, name: str) -> DataFrame:
    """Documents read from Parquet files, with the place of each row: its file and number there.

    It tells rows apart whose ids are equal or missing, and stays when a task is redone.
    """
    place = F.concat_ws(":", F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index")
    return docs.select("*", place.alias(name))


def _ranged(df: DataFrame, order_by: list[Column]) -> DataFrame:
    """Rows dealt out by range of a total order and numbered in it, with gaps between ranges.

    A key that many rows share is spread over ranges when ``order_by`` ends in a tie-breaker. The
    checkpoint keeps the numbers when a task is redone.
    """
    shared_dir(df.sparkSession)
    placed = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).withColumn("_place", F.monotonically_increasing_id())
    return placed.checkpoint().withColumn("_range", F.shiftright("_place", 33))


def running_total(df: DataFrame, order_by: list[Column], value: str, out: str) -> DataFrame:
    """Add the inclusive running sum of ``value`` over the total order ``order_by``.

    Each range is summed on its own; only one subtotal per range is ever ordered as a whole.
    """
    ranged = _ranged(df, order_by)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_range").agg(F.sum(value).alias("_sum"))
               .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset")))
    inside = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    # One row per range: bounded by the number of partitions.
    return (ranged.withColumn(out, F.sum(value).over(inside)).join(F.broadcast(offsets), "_range")
            .withColumn(out, F.col(out) + F.col("_offset")).drop("_range", "_place", "_offset"))


def last_before(df: DataFrame, order_by: list[Column], value: Column, out: str) -> DataFrame:
    """Add the latest non-null ``value`` at or before each row in the total order ``order_by``.

    A sorted sweep per range; what is current at the end of a range is carried into the next.
    """
    ranged = _ranged(df.withColumn("_value", value), order_by)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    known = F.when(F.col("_value").isNotNull(), F.col("_place"))
    carried = (ranged.groupBy("_range").agg(F.max_by("_value", known).alias("_last"))
               .select("_range", F.last("_last", ignorenulls=True).over(before).alias("_carried")))
    inside = Window.partitionBy("_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    # One row per range: bounded by the number of partitions.
    return (ranged.withColumn(out, F.last("_value", ignorenulls=True).over(inside))
            .join(F.broadcast(carried), "_range")
            .withColumn(out, F.coalesce(out, "_carried")).drop("_range", "_place", "_carried", "_value"))
