"""Receipts for uploaded CSV files: refused with a reason, or checked row by row and counted.

Files arrive as rows of a table with their whole text. Each is parsed in one task; the checks on its
rows are column expressions, and only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.ingest import final_status
from clinicflow.operators.validation import validate_rows
from clinicflow.session import ship_package
from clinicflow.sources.upload_files import csv_records
from clinicflow.sources.uploads import UPLOAD_COLUMNS, contract_message

EMPTY = "Uploaded file is empty"
UNSUPPORTED = "Unsupported file format. Use CSV or Excel (xlsx)"
PROCESSED = "File processed successfully"

#: Parsed rows handed back to Spark at once.
CHUNK_ROWS = 5_000

_PARSED = "file_id long, line_no long, refusal string, " + ", ".join(f"{c} string" for c in UPLOAD_COLUMNS)


def _parse_file(file_id: int, name: str | None, content: str | None) -> Iterator[tuple]:
    """A first row for the file itself, without a line, then its data rows."""
    blank = [None] * len(UPLOAD_COLUMNS)
    if not content:
        yield file_id, None, EMPTY, *blank
        return
    if not (name or "").lower().endswith(".csv"):
        yield file_id, None, UNSUPPORTED, *blank
        return
    records = csv_records(content.removeprefix("\ufeff"))
    _, header = next(records, (0, []))
    refusal = contract_message(header)
    yield file_id, None, refusal, *blank
    if refusal is None:
        places = [header.index(c) if c in header else len(header) for c in UPLOAD_COLUMNS]
        for line, record in records:
            yield file_id, line, None, *(record[i] if i < min(len(record), len(header)) else None for i in places)


def _parse_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_id", "line_no", "refusal", *UPLOAD_COLUMNS]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=columns, dtype=object)
        return out.astype({"file_id": "Int64", "line_no": "Int64"})

    for pdf in batches:
        rows: list[tuple] = []
        for file in zip(pdf["file_id"], pdf["file_name"], pdf["content"], strict=True):
            for row in _parse_file(*file):
                rows.append(row)
                if len(rows) == CHUNK_ROWS:
                    yield frame(rows)
                    rows = []
        yield frame(rows)


def parse_files(files: DataFrame) -> DataFrame:
    """``(file_id, line_no, refusal, <upload columns>)``: a row without a line for each file, then its data rows."""
    ship_package(files.sparkSession)
    return files.select("file_id", "file_name", "content").mapInPandas(_parse_files, _PARSED)


def check_files(files: DataFrame) -> DataFrame:
    """``(file_id, line_no, refusal, error_message, raw_payload)`` for each file and each of its data rows.

    The row of a file has no ``line_no``; its ``refusal`` is null when the file was accepted. A data
    row that fails validation keeps its first error and its cells as JSON.
    """
    rows = validate_rows(parse_files(files))
    error = F.when(F.col("line_no").isNotNull(), F.col("error_message"))
    return rows.select("file_id", "line_no", "refusal", error.alias("error_message"),
                       F.when(error.isNotNull(), F.to_json(F.struct(*UPLOAD_COLUMNS))).alias("raw_payload"))


def receipts(checked: DataFrame) -> DataFrame:
    """One answer per file from :func:`check_files`; a refused file has no counts and no status."""
    counts = checked.groupBy("file_id").agg(
        F.max("refusal").alias("refusal"), F.count("line_no").cast("int").alias("total_records"),
        F.count("error_message").cast("int").alias("failure_count"))
    accepted = F.col("refusal").isNull()
    counts = counts.withColumn("success_count", F.col("total_records") - F.col("failure_count"))
    return counts.select("file_id", accepted.alias("accepted"), F.coalesce("refusal", F.lit(PROCESSED)).alias("message"),
                         *(F.when(accepted, F.col(c)).alias(c) for c in ("total_records", "success_count", "failure_count")),
                         F.when(accepted, final_status()).alias("status"))
