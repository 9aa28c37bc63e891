"""Report sinks: CSV with display headers and JSON records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Display headers of each report's CSV export, in column order.
REPORT_HEADERS = {
    "diseases": ["Disease Name", "Category", "Severity", "Occurrences", "Average Cost"],
    "hospitals": ["Hospital ID", "Hospital Name", "Type", "City", "State", "Patients", "Visits",
                  "Total Revenue", "Average Visit Cost"],
    "cities": ["City", "State", "Unique Patients", "Visits", "Total Revenue"],
    "states": ["State", "Unique Patients", "Visits", "Total Revenue"],
    "quarters": ["Year", "Quarter", "Visits", "Revenue"],
    "months": ["Year", "Month", "Month Name", "Visits", "Revenue"],
    "specializations": ["Specialization", "Doctor Count", "Visit Count", "Average Cost", "Total Revenue"],
    "patients": ["Patient ID", "Patient Name", "Age", "Gender", "City", "State", "Phone", "Email"],
    "visits": ["Visit ID", "Patient", "Doctor", "Hospital", "Disease", "Visit Type", "Visit Date",
               "Total Cost", "Payment Method", "Status", "Specialization", "Hospital State"],
}

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write rows as CSV part files with a header; a sorted frame keeps its order across parts."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def write_report_csv(df: DataFrame, report: str | None, path: str, mode: str = "overwrite") -> str:
    """Write a report with its display headers (``report`` names the header set)."""
    if report:
        headers = REPORT_HEADERS[report]
        df = df.select([F.col(c).alias(h) for c, h in zip(df.columns, headers)])
    return write_csv(df, path, mode)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def read_csv_in_order(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows of a folder that ``write_csv`` wrote from a sorted frame, in their order without sorting them again.

    Part files are numbered in the order of the rows, and each is read by one task, since its
    quoted cells may hold line breaks. Read together, files would be dealt to tasks by size.
    """
    names = sorted(file.rpartition("/")[2] for file in read_csv(spark, path, schema).inputFiles())
    frames = [read_csv(spark, f"{path}/{name}", schema) for name in names]
    while len(frames) > 1:  # neighbours are joined, so the plan stays shallow
        frames = [reduce(DataFrame.union, frames[i : i + 2]) for i in range(0, len(frames), 2)]
    return frames[0]


def read_report_cells(spark: SparkSession, report: str, path: str, schema: StructType) -> DataFrame:
    """Cells of a report's single CSV file: ``report, row_no, column_no, header, text_value, number_value``.

    ``schema`` is the report's own. Empty text reads as null. The file is read by one task, since
    its quoted cells may hold line breaks, so rows are numbered in their order.
    """
    rows = read_csv(spark, path, schema).withColumn("_n", F.monotonically_increasing_id() + 1)
    cells = []
    for i, (f, header) in enumerate(zip(schema.fields, REPORT_HEADERS[report], strict=True), 1):
        is_text = isinstance(f.dataType, StringType)
        text = F.nullif(F.col(f.name), F.lit("")) if is_text else F.lit(None).cast("string")
        number = F.lit(None).cast("double") if is_text else F.col(f.name).cast("double")
        cells.append(F.struct(F.lit(i).alias("column_no"), F.lit(header).alias("header"), text.alias("text_value"),
                              number.alias("number_value")))
    return (rows.select(F.col("_n").cast("int").alias("row_no"), F.explode(F.array(*cells)).alias("cell"))
            .select(F.lit(report).alias("report"), "row_no", "cell.*"))


def write_report_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write report rows as JSON objects, one per line; money as numbers, nulls kept as null."""
    money = [f.name for f in df.schema.fields if f.dataType.typeName() == "decimal"]
    out = df.select([F.col(c).cast("double").alias(c) if c in money else F.col(c) for c in df.columns])
    out.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path)
