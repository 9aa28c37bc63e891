"""Upload cleaning and ingestion jobs over the ``visit_uploads`` input table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.dates import parse_upload_date
from clinicflow.functions.text import canonicalize, normalize_text
from clinicflow.operators import ingest as I
from clinicflow.operators.keys import assign_keys
from clinicflow.operators.receipts import check_files, parse_files, receipts
from clinicflow.operators.reports import hospital_growth
from clinicflow.operators.validation import coerce_and_default, validate_rows
from clinicflow.session import new_work_dir
from clinicflow.sources import ingest_store as S
from clinicflow.sources.uploads import ROW_KEY, UPLOAD_COLUMNS, UPLOAD_KEY, read_upload_table, upload_contract
from clinicflow.sources.warehouse import Warehouse, conform


def run_ingestion(spark: SparkSession, wh: Warehouse, uploads: DataFrame, root: str,
                  upload_ids: DataFrame | None = None) -> DataFrame:
    """Ingest upload rows into the warehouse root and commit; returns this run's job rows.

    Uploads that already have a committed job under ``root`` are skipped, and rows of
    committed runs count as existing, so running again after a stop neither loses nor
    doubles a job. ``upload_ids`` (source_file, copy, upload) lists the landed uploads, those
    without rows among them; each gets a job that names it.
    """
    done = S.committed_jobs(spark, root)
    if done is not None:
        known = done.select("source_file", "copy")
        uploads = uploads.join(known, ["source_file", "copy"], "left_anti")
        if upload_ids is not None:
            upload_ids = upload_ids.join(known, ["source_file", "copy"], "left_anti")
        wh = S.with_committed(wh, root)
    result = I.ingest(wh, uploads, existing_jobs=done, files=upload_ids)
    first = result.jobs.agg(F.min("job_id")).first()[0]
    if first is None:
        return result.summary
    return S.write_run(result, root, f"r{first:012d}", upload_ids)


def _inputs(spark, root):
    return Warehouse.from_inputs(spark, root), read_upload_table(spark, root)


def ingest_visit_uploads(spark: SparkSession, root: str) -> DataFrame:
    """Load every upload into a fresh warehouse folder and report one row per job."""
    wh, uploads = _inputs(spark, root)
    out = new_work_dir(spark, "warehouse")
    run_ingestion(spark, wh, uploads, out)
    return (spark.read.option("recursiveFileLookup", "true").parquet(f"{out}/jobs")
            .select("job_id", "source_file", F.col("copy").cast("int"), "total_records", "success_count",
                    "failure_count", "status")
            .orderBy("job_id"))


def _resolved(spark: SparkSession, root: str, *wanted: str) -> DataFrame:
    """Valid upload rows with the ids asked for, and no others."""
    wh, uploads = _inputs(spark, root)
    return I.resolve_all(I.valid_in_order(I.checked_rows(uploads).checkpoint()), wh, wanted)


def _append(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append new rows to a warehouse table in a folder of this run."""
    conform(df, table).write.mode("append").parquet(f"{new_work_dir(spark, 'appended')}/{table}")


def resolve_patients(spark: SparkSession, root: str) -> DataFrame:
    """Each valid row's patient; those created are appended to the patient table."""
    rows = _resolved(spark, root, "patient")
    _append(spark, I.new_patients(rows), "patient_registry")
    return rows.select(*ROW_KEY, "patient_id", F.col("patient_created").alias("created"))


def resolve_hospitals(spark: SparkSession, root: str) -> DataFrame:
    """Each valid row's hospital; those created are appended to the hospital table."""
    rows = _resolved(spark, root, "hospital")
    _append(spark, I.new_hospitals(rows), "hospital_registry")
    return rows.select(*ROW_KEY, "hospital_id", F.col("hospital_created").alias("created"))


def resolve_doctors(spark: SparkSession, root: str) -> DataFrame:
    """Each valid row's doctor; those created are appended to the doctor table."""
    rows = _resolved(spark, root, "hospital", "doctor")
    _append(spark, I.new_doctors(rows), "doctor_registry")
    return rows.select(*ROW_KEY, "doctor_id", F.col("doctor_created").alias("created"))


def resolve_diseases(spark: SparkSession, root: str) -> DataFrame:
    """Each valid row's disease; those created are appended to the catalog."""
    rows = _resolved(spark, root, "disease")
    _append(spark, I.new_diseases(rows), "disease_catalog")
    return rows.select(*ROW_KEY, "disease_id", F.col("disease_created").alias("created"))


def ensure_dates(spark: SparkSession, root: str) -> DataFrame:
    """Append the days of valid visits that the calendar lacks, and return them."""
    wh, uploads = _inputs(spark, root)
    valid = I.checked_rows(uploads).where(F.col("error_message").isNull())
    days = I.new_calendar_days(valid, wh.calendar)
    _append(spark, days, "date_dimension")
    return days


def stage_rows(spark: SparkSession, root: str) -> DataFrame:
    _, _, staged = I.stage_jobs(read_upload_table(spark, root))
    return staged.select("source_file", "line_no", "copy", "job_id", "raw_payload", "status", "error_message",
                         "inserted_at", "processed_at")


def load_visit_facts(spark: SparkSession, root: str) -> DataFrame:
    """Each valid row's visit fact, appended to the fact table."""
    wh, uploads = _inputs(spark, root)
    facts = I.ingest(wh, uploads).facts
    _append(spark, facts, "visit_facts")
    return facts.drop("created_at")


def job_summary(spark: SparkSession, root: str) -> DataFrame:
    _, jobs, staged = I.stage_jobs(read_upload_table(spark, root))
    return I.summarize_jobs(staged, jobs).orderBy("job_id")


def job_errors(spark: SparkSession, root: str) -> DataFrame:
    _, _, staged = I.stage_jobs(read_upload_table(spark, root))
    return I.job_errors(staged)


def recent_jobs(spark: SparkSession, root: str) -> DataFrame:
    _, jobs, staged = I.stage_jobs(read_upload_table(spark, root))
    return I.recent_jobs(I.job_records(I.summarize_jobs(staged, jobs)))


def validate_upload_rows(spark: SparkSession, root: str) -> DataFrame:
    uploads = read_upload_table(spark, root)
    return validate_rows(uploads).select(*ROW_KEY, "error_message")


def normalize_upload_text(spark: SparkSession, root: str) -> DataFrame:
    return normalize_text(read_upload_table(spark, root), UPLOAD_COLUMNS)


def canonical_enums(spark: SparkSession, root: str) -> DataFrame:
    uploads = read_upload_table(spark, root).select(*ROW_KEY, "gender", "visit_type", "payment_method")
    return canonicalize(uploads)


def parse_visit_dates(spark: SparkSession, root: str) -> DataFrame:
    uploads = read_upload_table(spark, root)
    return uploads.select(*ROW_KEY, parse_upload_date(F.col("visit_date")).alias("visit_date"))


def coerce_upload_numbers(spark: SparkSession, root: str) -> DataFrame:
    return coerce_and_default(read_upload_table(spark, root))


def check_upload_contract(spark: SparkSession, root: str) -> DataFrame:
    return upload_contract(read_upload_table(spark, root))


def upload_row_keys(spark: SparkSession, root: str) -> DataFrame:
    """New visit ids for every upload row, in job order, after the current maximum."""
    wh, uploads = _inputs(spark, root)
    return assign_keys(uploads.select(*ROW_KEY), UPLOAD_KEY, wh.visits_raw, "visit_id", "new_id")


def upload_receipts(spark: SparkSession, root: str) -> DataFrame:
    """Answer every landed file. Refusals and failed rows are kept in a table of their own."""
    files = spark.read.parquet(f"{root}/landed_files.parquet")
    path = new_work_dir(spark, "receipts") + "/checked"
    check_files(files).write.parquet(path)
    answers = receipts(spark.read.parquet(path))
    return files.select("file_id", "file_name").join(answers, "file_id")


def landing_path() -> Column:
    """``<day>/<time>/<file_id>/<name>``, so that paths in order are files as they landed; undated ones come last."""
    landed = F.date_format(F.to_utc_timestamp("landed_at", F.current_timezone()), "yyyy-MM-dd/HHmmss.SSSSSS")
    return F.concat_ws("/", F.coalesce(landed, F.lit("undated")), F.lpad(F.col("file_id").cast("string"), 19, "0"), "file_name")


def load_files(spark: SparkSession, files: DataFrame, wh: Warehouse, store: str) -> None:
    """Ingest every acceptable file of a ``landed_files`` table into ``store``, one job each, in landing order.

    Refused files are kept in ``<store>/refused`` with their reason. Files that ``store`` has already
    loaded or refused are left alone, so a rerun changes nothing.
    """
    parsed = parse_files(files).checkpoint()
    named = files.select("file_id", "file_name", "landed_at", landing_path().alias("source_file"), F.lit(1).alias("copy"))
    answered = parsed.where("line_no is null").select("file_id", "refusal").join(named, "file_id")
    refused = answered.where("refusal is not null").select("file_id", "file_name", "landed_at", F.col("refusal").alias("message"))
    if S.exists(spark, f"{store}/refused/_SUCCESS"):
        refused = refused.join(spark.read.parquet(f"{store}/refused"), "file_id", "left_anti")
    refused.write.mode("append").parquet(f"{store}/refused")
    accepted = answered.where("refusal is null").select("file_id", "source_file", "copy").checkpoint()
    rows = parsed.where("line_no is not null").join(accepted, "file_id").select("source_file", "line_no", "copy", *UPLOAD_COLUMNS)
    run_ingestion(spark, wh, rows, store, upload_ids=accepted.select("source_file", "copy", F.col("source_file").alias("upload")))


def load_landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed files into a fresh warehouse folder, and report its hospitals over old and new visits."""
    store = new_work_dir(spark, "landed-warehouse")
    wh = Warehouse.from_inputs(spark, root)
    load_files(spark, spark.read.parquet(f"{root}/landed_files.parquet"), wh, store)
    return hospital_growth(wh, S.committed_table(spark, store, "visit_facts"), S.committed_table(spark, store, "hospital_registry"))
