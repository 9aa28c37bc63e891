"""Keeping the hospital-by-day statistics table current as visits arrive.

Each micro-batch:

1. drops visits already stored (de-duplicated on ``visit_id`` against earlier batches);
2. stores its new visits under ``visits/batch=<id>/`` (partitioned by month), overwriting
   that folder, so a replayed batch writes the same rows again;
3. recomputes the statistics of the (hospital, day) pairs it touched from the stored visits
   of those months (partition pruning reads only those months);
4. rewrites only the touched month partitions of the statistics table: rows of untouched
   (hospital, day) pairs in those months are carried over with their values unchanged, and
   untouched months are not rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators.reports import daily_stats_from_visits
from clinicflow.sources.ingest_store import exists
from clinicflow.streaming.common import read_landing, run_available

VISIT_COLUMNS = ["visit_id", "patient_id", "hospital_id", "visit_date_id", "visit_type", "total_cost"]


def _month(col: str):
    return (F.col(col) / 100).cast("int")


def refresh_batch(spark: SparkSession, batch: DataFrame, batch_id: int, hospitals: DataFrame,
                  state_dir: str, table: str) -> None:
    store = f"{state_dir}/visits"
    incoming = batch.select(*VISIT_COLUMNS).dropDuplicates(["visit_id"])
    if exists(spark, store):
        earlier = spark.read.parquet(store).where(F.col("batch") < batch_id).select("visit_id")
        incoming = incoming.join(earlier, "visit_id", "left_anti")
    incoming = incoming.checkpoint()
    (incoming.withColumn("month", _month("visit_date_id")).write.mode("overwrite")
     .partitionBy("month").parquet(f"{store}/batch={batch_id}"))
    touched = incoming.select("hospital_id", "visit_date_id").distinct()
    months = touched.select(_month("visit_date_id").alias("month")).distinct()
    stored = (spark.read.parquet(store).where(F.col("batch") <= batch_id)
              .join(F.broadcast(months), "month", "left_semi"))
    fresh = daily_stats_from_visits(stored.join(touched, ["hospital_id", "visit_date_id"], "left_semi"), hospitals)
    if exists(spark, table):
        current = spark.read.parquet(table).join(F.broadcast(months), "month", "left_semi")
        kept = current.join(touched.withColumnRenamed("visit_date_id", "date_id"), ["hospital_id", "date_id"], "left_anti")
        merged = kept.select(*fresh.columns).unionByName(fresh)
    else:
        merged = fresh
    merged = merged.checkpoint()  # materialised before its source partitions are replaced
    (merged.withColumn("month", _month("date_id")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table))


def read_statistics(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("month")


def run_statistics_stream(spark: SparkSession, landing: str, schema, hospitals: DataFrame, state_dir: str,
                          table: str, checkpoint: str, available_now: bool = True, files_per_trigger: int = 1):
    visits = read_landing(spark, landing, schema, files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        refresh_batch(spark, batch, batch_id, hospitals, state_dir, table)

    return run_available(visits.writeStream.foreachBatch(each), checkpoint, available_now)
