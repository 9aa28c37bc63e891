"""Continuous ingestion: each upload file that lands becomes one ingestion job.

A file's path under the landing folder tells uploads apart. The stream takes them oldest first
(a gigabyte per micro-batch, however many files that is), parses them inside tasks and runs the batch
ingestion on their rows against the warehouse plus every committed run. Inside a micro-batch the
uploads still become one job each, in order, exactly as if they had come one at a time. The k-th
upload of a file name is its copy k, counted from the committed jobs of that name. Uploads whose
job is committed are skipped, so a replayed micro-batch changes nothing; refused files are
recorded with their reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.plans.ingestion import run_ingestion
from clinicflow.sources import ingest_store as S
from clinicflow.sources.upload_files import file_status, parse_upload_files, stream_upload_files
from clinicflow.sources.uploads import UPLOAD_COLUMNS
from clinicflow.streaming.common import run_available


def number_uploads(uploads: DataFrame, committed: DataFrame | None) -> DataFrame:
    """Add ``copy`` to new uploads: committed uploads of the same name, plus the rank among the new."""
    ranked = uploads.withColumn("_k", F.row_number().over(Window.partitionBy("source_file").orderBy("upload")))
    if committed is None:
        return ranked.withColumnRenamed("_k", "copy")
    before = committed.groupBy("source_file").agg(F.max("copy").alias("_prev"))
    return (ranked.join(before, "source_file", "left")
            .select("upload", "source_file", (F.coalesce("_prev", F.lit(0)) + F.col("_k")).cast("int").alias("copy")))


def ingest_batch(spark: SparkSession, files: DataFrame, landing: str, base_warehouse, root: str, batch_id: int = 0) -> None:
    """Ingest one listing of files; refused ones go to ``<root>/refused``."""
    status = file_status(files, landing).checkpoint()
    status.where("not accepted").write.mode("overwrite").parquet(f"{root}/refused/batch_id={batch_id}")
    committed = S.committed_jobs(spark, root)
    uploads = status.where("accepted").select("upload", "source_file")
    if committed is not None:
        uploads = uploads.join(committed.select("upload"), "upload", "left_anti")
    uploads = number_uploads(uploads, committed).checkpoint()
    rows = parse_upload_files(files, landing).join(uploads.select("upload", "copy"), "upload").checkpoint()
    run_ingestion(spark, base_warehouse, rows.select("source_file", "line_no", "copy", *UPLOAD_COLUMNS),
                  root, upload_ids=uploads)


def run_ingest_stream(spark: SparkSession, landing: str, base_warehouse, root: str, checkpoint: str,
                      available_now: bool = True, files_per_trigger: int | None = None):
    files = stream_upload_files(spark, landing, files_per_trigger=files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, landing, base_warehouse, root, batch_id)

    return run_available(files.writeStream.foreachBatch(each), checkpoint, available_now)
