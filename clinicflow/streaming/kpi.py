"""Running dashboard visit totals over visit facts arriving as a stream.

A visit delivered again in a later portion counts once: the stream de-duplicates on
``visit_id`` with keyed state, then keeps a global count and exact revenue sum. Each
micro-batch overwrites the one-row totals table, so a replayed batch rewrites the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.streaming.common import read_landing, run_available, use_rocksdb_state

MONEY = "decimal(20,2)"


def kpi_totals(visits: DataFrame) -> DataFrame:
    return (visits.select("visit_id", "total_cost").dropDuplicates(["visit_id"])
            .agg(F.count(F.lit(1)).alias("total_visits"), F.sum("total_cost").alias("revenue")))


def shape(totals: DataFrame) -> DataFrame:
    return totals.select(
        "total_visits", F.coalesce(F.col("revenue").cast(MONEY), F.lit(0).cast(MONEY)).alias("total_revenue"),
        F.when(F.col("total_visits") > 0, F.col("revenue").cast("double") / F.col("total_visits"))
         .otherwise(F.lit(0.0)).alias("avg_visit_cost"))


def run_kpi_stream(spark: SparkSession, landing: str, schema, checkpoint: str, sink: str,
                   available_now: bool = True, files_per_trigger: int = 1):
    use_rocksdb_state(spark)
    totals = kpi_totals(read_landing(spark, landing, schema, files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        shape(batch).write.mode("overwrite").parquet(sink)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return run_available(writer, checkpoint, available_now)
