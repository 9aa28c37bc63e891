"""Upload rows: the column contract, file acceptance and per-upload numbering.

An upload row carries ``source_file`` (the uploaded file's name), ``line_no`` (its line in
the file; the header is line 1), ``copy`` (the k-th upload of a file with that name) and the
upload columns as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The upload columns, in file order.
UPLOAD_COLUMNS = [
    "patient_name", "age", "gender", "phone", "email", "address", "city", "state", "pincode",
    "doctor_name", "specialization", "hospital_name", "hospital_type", "hospital_state",
    "visit_type", "visit_date", "total_cost", "payment_method", "diagnosis", "disease_name",
    "visit_duration_minutes", "consultation_fee", "beds_count",
]

# Columns an upload must have, in the order the refusal message lists them.
REQUIRED_COLUMNS = [
    "patient_name", "age", "gender", "city", "state", "doctor_name", "specialization",
    "hospital_name", "hospital_type", "hospital_state", "visit_type", "visit_date", "total_cost",
    "payment_method",
]

# File extensions accepted for upload (compared ignoring case).
ACCEPTED_EXTENSIONS = [".csv", ".xlsx"]

# Upload order (file, then upload copy, then line) and the column order of row outputs.
UPLOAD_KEY = ["source_file", "copy", "line_no"]
ROW_KEY = ["source_file", "line_no", "copy"]


class UploadRefused(ValueError):
    """An upload that cannot be ingested at all (bad extension, missing columns, empty file)."""


def missing_columns(columns) -> list[str]:
    have = set(columns)
    return [c for c in REQUIRED_COLUMNS if c not in have]


def contract_message(columns) -> str | None:
    missing = missing_columns(columns)
    return f"Missing required columns: {', '.join(missing)}" if missing else None


def accepted_file(source_file) -> "F.Column":
    """True when a file name ends in an accepted extension, ignoring case."""
    name = F.lower(F.col(source_file) if isinstance(source_file, str) else source_file)
    out = F.lit(False)
    for ext in ACCEPTED_EXTENSIONS:
        out = out | name.endswith(ext)
    return out


def number_copies(raw: DataFrame) -> DataFrame:
    """Number repeated uploads of a file: the k-th occurrence of a (file, line) is copy k.

    Occurrences are ordered by their physical position in the input (file, then row index
    within the Parquet file), which is the order the uploads arrived in. The window is
    partitioned by (file, line): groups hold one row per upload of that file. A table that lacks
    a required column is refused; absent optional columns read as nulls.
    """
    message = contract_message(raw.columns)
    if message:
        raise UploadRefused(message)
    pos = raw.select("*", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.row_index").alias("_r"))
    w = Window.partitionBy("source_file", "line_no").orderBy("_f", "_r")
    pos = pos.withColumns({c: F.lit(None).cast("string") for c in UPLOAD_COLUMNS if c not in raw.columns})
    return (pos.withColumn("copy", F.row_number().over(w).cast("int"))
            .select("source_file", "line_no", "copy", *UPLOAD_COLUMNS))


def read_upload_table(spark, root: str) -> DataFrame:
    """Upload rows from the ``visit_uploads`` input table, with copies numbered."""
    return number_copies(spark.read.parquet(f"{root}/visit_uploads.parquet"))


def upload_contract(uploads: DataFrame) -> DataFrame:
    """One row per file upload: accepted or refused with the contract message."""
    message = contract_message(uploads.columns)
    return (uploads.select("source_file", "copy").distinct()
            .select("source_file", "copy",
                    F.lit(message is None).alias("accepted"),
                    F.lit(message).cast("string").alias("message")))
