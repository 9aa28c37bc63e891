"""Batch ingestion of upload rows into the warehouse.

The whole batch is one set-based pipeline instead of a loop over rows:

1. keep rows of accepted files, trim them and tag each with its first failing rule;
2. number jobs (one per file upload) and valid rows in upload order (checkpointed);
3. resolve hospitals, then doctors, diseases and patients (find or create);
4. derive the new dimension rows, missing calendar days and one visit fact per valid row;
5. stage every row as JSON with its final status, and summarise each job.

Failed rows create nothing. Rows are processed in job order (file name, then upload copy,
then line), and rows of earlier jobs count as existing for later ones, so the result equals
loading the jobs one after another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.calendar import calendar_columns
from clinicflow.functions.dates import key_from_date, parse_upload_date
from clinicflow.functions.text import GENDERS, PAYMENT_METHODS, VISIT_TYPES, canonical, clean, empty_to_null
from clinicflow.operators import resolve as RS
from clinicflow.operators.keys import assign_keys, assign_positions
from clinicflow.operators.scalars import with_scalars
from clinicflow.operators.validation import (DEFAULT_DISEASE_CATEGORY, DEFAULT_ESTABLISHED_YEAR,
                                             DEFAULT_EXPERIENCE_YEARS, DEFAULT_QUALIFICATION,
                                             DEFAULT_SEVERITY, coerced_columns, validate_rows)
from clinicflow.sources.uploads import ROW_KEY, UPLOAD_COLUMNS, UPLOAD_KEY, accepted_file

JOB_TYPE = "PATIENT_VISITS"
JOB_ERRORS_LIMIT = 200
JOB_COLUMNS = ["job_id", "job_type", "source_file", "total_records", "success_count", "failure_count",
               "status", "started_at", "completed_at", "error_message"]


def _nz(c: str):
    return empty_to_null(clean(F.col(c)))


def checked_rows(uploads: DataFrame) -> DataFrame:
    """Rows of accepted files, trimmed, with ``error_message`` (null when valid)."""
    accepted = uploads.where(accepted_file("source_file"))
    return validate_rows(accepted)


def number_jobs(uploads: DataFrame, existing_jobs: DataFrame | None = None) -> DataFrame:
    """One job per accepted file upload, numbered in (source_file, copy) order."""
    jobs = uploads.where(accepted_file("source_file")).select("source_file", "copy").distinct()
    return assign_keys(jobs, ["source_file", "copy"], existing_jobs, "job_id")


def valid_in_order(checked: DataFrame) -> DataFrame:
    """Valid rows with ``ord``, their 1-based position in upload order."""
    valid = checked.where(F.col("error_message").isNull()).drop("error_message")
    return assign_positions(valid, UPLOAD_KEY, "ord")


def resolve_all(valid: DataFrame, wh, wanted: tuple[str, ...] = ("hospital", "doctor", "disease", "patient")) -> DataFrame:
    """Resolve the ids of ordered valid rows, in the order given; doctors need hospitals first.

    Adds ``<name>_id`` and ``<name>_created`` for each. Each step is checkpointed to keep the plan short.
    """
    steps = {"hospital": (RS.resolve_hospitals, wh.hospitals), "doctor": (RS.resolve_doctors, wh.doctors),
             "disease": (RS.resolve_diseases, wh.diseases), "patient": (RS.resolve_patients, wh.patients)}
    cur = valid.withColumn("hospital_type", coerced_columns()["hospital_type"])
    for name in wanted:
        find, table = steps[name]
        cur = find(cur, table).withColumnRenamed("created", f"{name}_created").checkpoint()
    return cur


def new_hospitals(resolved: DataFrame) -> DataFrame:
    c = coerced_columns()
    return resolved.where("hospital_created").select(
        "hospital_id", clean(F.col("hospital_name")).alias("hospital_name"),
        "hospital_type", _nz("address").alias("address"), _nz("city").alias("city"),
        c["hospital_state"].alias("state"), _nz("pincode").alias("pincode"),
        F.lit(None).cast("string").alias("phone"), F.lit(None).cast("string").alias("email"),
        c["beds_count"].alias("beds_count"), F.lit(DEFAULT_ESTABLISHED_YEAR).alias("established_year"),
        F.current_timestamp().alias("created_at"))


def new_doctors(resolved: DataFrame) -> DataFrame:
    c = coerced_columns()
    return resolved.where("doctor_created").select(
        "doctor_id", clean(F.col("doctor_name")).alias("doctor_name"),
        c["specialization"].alias("specialization"), F.lit(DEFAULT_QUALIFICATION).alias("qualification"),
        F.lit(DEFAULT_EXPERIENCE_YEARS).alias("experience_years"), "hospital_id",
        F.lit(None).cast("string").alias("phone"), F.lit(None).cast("string").alias("email"),
        c["consultation_fee"].alias("consultation_fee"), F.current_timestamp().alias("created_at"))


def new_diseases(resolved: DataFrame) -> DataFrame:
    name = clean(F.col("disease_name"))
    return resolved.where("disease_created").select(
        "disease_id", name.alias("disease_name"), F.lit(DEFAULT_DISEASE_CATEGORY).alias("disease_category"),
        F.lit(DEFAULT_SEVERITY).alias("severity_level"),
        F.concat(F.lit("Auto-created during ingestion for "), name).alias("description"))


def patient_fields(rows: DataFrame) -> list:
    """The nine patient fields of a trimmed upload row, typed (empty optional text as null)."""
    c = coerced_columns()
    return [clean(F.col("patient_name")).alias("patient_name"), c["age"].alias("age"),
            canonical(F.col("gender"), GENDERS).alias("gender"), _nz("phone").alias("phone"),
            _nz("email").alias("email"), _nz("address").alias("address"), _nz("city").alias("city"),
            _nz("state").alias("state"), _nz("pincode").alias("pincode")]


def new_patients(resolved: DataFrame) -> DataFrame:
    return resolved.where("patient_created").select(
        "patient_id", *patient_fields(resolved), F.current_timestamp().alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"))


def new_calendar_days(valid: DataFrame, calendar: DataFrame) -> DataFrame:
    """Calendar rows for parsed visit dates of valid rows that the calendar lacks."""
    days = (valid.select(parse_upload_date(F.col("visit_date")).alias("full_date")).distinct()
            .withColumn("date_id", key_from_date(F.col("full_date")))
            .join(calendar.select("date_id"), "date_id", "left_anti"))
    return calendar_columns(days, "full_date")


def build_facts(resolved: DataFrame, visits: DataFrame) -> DataFrame:
    """One visit fact per valid row; visit ids continue after the current maximum in upload order."""
    c = coerced_columns()
    base = visits.agg(F.coalesce(F.max("visit_id"), F.lit(0)).cast("long").alias("_base"))
    return with_scalars(resolved, base).select(
        *ROW_KEY,
        (F.col("_base") + F.col("ord")).alias("visit_id"), "patient_id", "doctor_id", "hospital_id",
        "disease_id", key_from_date(parse_upload_date(F.col("visit_date"))).alias("visit_date_id"),
        canonical(F.col("visit_type"), VISIT_TYPES).alias("visit_type"), _nz("diagnosis").alias("diagnosis"),
        F.lit(None).cast("long").alias("treatment_id"), F.lit(None).cast("long").alias("medication_id"),
        F.lit(None).cast("int").alias("medication_quantity"), c["total_cost"].alias("total_cost"),
        canonical(F.col("payment_method"), PAYMENT_METHODS).alias("payment_method"),
        c["visit_duration_minutes"].alias("visit_duration_minutes"), F.lit("Completed").alias("status"),
        F.current_timestamp().alias("created_at"))


def stage_rows(checked: DataFrame, jobs: DataFrame) -> DataFrame:
    """Every accepted row as a JSON payload with its job, final status and error."""
    payload = F.to_json(F.struct(*[_nz(c).alias(c) for c in UPLOAD_COLUMNS]),
                        {"ignoreNullFields": "false"})
    return checked.join(jobs.select("source_file", "copy", "job_id"), ["source_file", "copy"], "inner").select(
        "source_file", "line_no", "copy", "job_id", payload.alias("raw_payload"),
        F.when(F.col("error_message").isNull(), F.lit("PROCESSED")).otherwise(F.lit("FAILED")).alias("status"),
        "error_message", F.current_timestamp().alias("inserted_at"),
        F.current_timestamp().alias("processed_at"))


def final_status() -> Column:
    """FAILED when rows failed and none succeeded, else COMPLETED."""
    return (F.when((F.col("failure_count") > 0) & (F.col("success_count") == 0), F.lit("FAILED"))
            .otherwise(F.lit("COMPLETED")))


def summarize_jobs(staged: DataFrame, jobs: DataFrame) -> DataFrame:
    """Counts and final status per job; jobs without staged rows are COMPLETED with zeros."""
    counts = staged.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count(F.when(F.col("status") == "PROCESSED", 1)).alias("success_count"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("failure_count"))
    out = jobs.join(counts, "job_id", "left").select(
        "job_id", "source_file", "copy",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c)
          for c in ("total_records", "success_count", "failure_count")])
    return out.withColumn("status", final_status())


def job_records(summary: DataFrame, started_at=None) -> DataFrame:
    """Rows of the ingestion job table."""
    start = started_at if started_at is not None else F.current_timestamp()
    return summary.select(
        "job_id", F.lit(JOB_TYPE).alias("job_type"), "source_file", "total_records", "success_count",
        "failure_count", "status", F.lit(start).cast("timestamp").alias("started_at"),
        F.current_timestamp().alias("completed_at"), F.lit(None).cast("string").alias("error_message"))


def job_errors(staged: DataFrame, jobs: DataFrame | None = None, limit: int = JOB_ERRORS_LIMIT) -> DataFrame:
    """Each job's failed rows, newest line first, at most ``limit`` per job, payload parsed."""
    failed = staged.where(F.col("status") == "FAILED")
    w = Window.partitionBy("job_id").orderBy(F.desc("line_no"))
    return (failed.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit)
            .select("job_id", "source_file", "copy", "line_no", "error_message",
                    F.from_json("raw_payload", "map<string,string>").alias("payload"))
            .orderBy("job_id", F.desc("line_no")))


def recent_jobs(job_table: DataFrame, limit: int = 20) -> DataFrame:
    return job_table.select(*JOB_COLUMNS).orderBy(F.desc("job_id")).limit(limit)


@dataclass
class IngestResult:
    checked: DataFrame
    jobs: DataFrame
    resolved: DataFrame
    staged: DataFrame
    facts: DataFrame
    patients: DataFrame
    hospitals: DataFrame
    doctors: DataFrame
    diseases: DataFrame
    calendar_days: DataFrame
    summary: DataFrame


def stage_jobs(uploads: DataFrame, existing_jobs: DataFrame | None = None,
               files: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Checked rows, jobs and staged rows of an ingestion; no dimension is resolved for them.

    ``files`` (source_file, copy) lists the uploads when some may hold no rows; each is a job.
    """
    checked = checked_rows(uploads).checkpoint()
    jobs = number_jobs(uploads if files is None else files, existing_jobs)
    return checked, jobs, stage_rows(checked, jobs)


def ingest(wh, uploads: DataFrame, existing_jobs: DataFrame | None = None,
           files: DataFrame | None = None) -> IngestResult:
    """Plan a batch ingestion of upload rows against a warehouse (nothing is written)."""
    checked, jobs, staged = stage_jobs(uploads, existing_jobs, files)
    valid = valid_in_order(checked)
    resolved = resolve_all(valid, wh)
    return IngestResult(
        checked=checked, jobs=jobs, resolved=resolved, staged=staged,
        facts=build_facts(resolved, wh.visits_raw),
        patients=new_patients(resolved), hospitals=new_hospitals(resolved),
        doctors=new_doctors(resolved), diseases=new_diseases(resolved),
        calendar_days=new_calendar_days(valid, wh.calendar),
        summary=summarize_jobs(staged, jobs))
