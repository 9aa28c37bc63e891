"""The visit warehouse: typed dimension and fact tables held as DataFrames.

A :class:`Warehouse` is loaded from a folder of ``<table>.parquet`` inputs, or from a
warehouse root written by :meth:`Warehouse.save`. Visit facts are de-duplicated on
``visit_id`` when loaded: the source may deliver a visit twice as identical rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.calendar import build_calendar
from clinicflow.functions.dates import date_from_key

# Warehouse types of every table, in column order.
SCHEMAS: dict[str, str] = {
    "patient_registry": (
        "patient_id long, patient_name string, age int, gender string, phone string, email string, "
        "address string, city string, state string, pincode string, created_at timestamp, "
        "updated_at timestamp"),
    "hospital_registry": (
        "hospital_id long, hospital_name string, hospital_type string, address string, city string, "
        "state string, pincode string, phone string, email string, beds_count int, "
        "established_year int, created_at timestamp"),
    "doctor_registry": (
        "doctor_id long, doctor_name string, specialization string, qualification string, "
        "experience_years int, hospital_id long, phone string, email string, "
        "consultation_fee decimal(10,2), created_at timestamp"),
    "disease_catalog": (
        "disease_id long, disease_name string, disease_category string, severity_level string, "
        "description string"),
    "treatment_catalog": (
        "treatment_id long, treatment_name string, treatment_type string, description string, "
        "average_cost decimal(10,2)"),
    "medication_catalog": (
        "medication_id long, medication_name string, manufacturer string, category string, "
        "unit_price decimal(10,2)"),
    "visit_facts": (
        "visit_id long, patient_id long, doctor_id long, hospital_id long, disease_id long, "
        "visit_date_id int, visit_type string, diagnosis string, treatment_id long, "
        "medication_id long, medication_quantity int, total_cost decimal(10,2), "
        "payment_method string, visit_duration_minutes int, status string, created_at timestamp"),
    "date_dimension": (
        "date_id int, full_date date, day int, month int, year int, quarter int, month_name string, "
        "day_name string, is_weekend boolean, is_holiday boolean, holiday_name string"),
}

DIMENSIONS = ["patient_registry", "hospital_registry", "doctor_registry", "disease_catalog",
              "treatment_catalog", "medication_catalog"]


def schema_of(name: str) -> T.StructType:
    return T.StructType.fromDDL(SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select a table's columns in warehouse order and types; missing columns read as null."""
    schema = schema_of(name)
    have = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def distinct_visits(visits_raw: DataFrame, *columns: str) -> DataFrame:
    """One row per ``visit_id``, with the given columns or all.

    Repeated deliveries of a visit are identical rows, so any row of a ``visit_id`` will do. With
    named columns the rows are grouped by all of them, which hashes even text; without, a text
    column that is used later makes Spark sort.
    """
    if columns:
        return visits_raw.select("visit_id", *columns).distinct()
    return visits_raw.dropDuplicates(["visit_id"])


@dataclass
class Warehouse:
    """Named DataFrames of the star schema. ``visits`` is already de-duplicated."""

    spark: SparkSession
    patients: DataFrame
    hospitals: DataFrame
    doctors: DataFrame
    diseases: DataFrame
    treatments: DataFrame
    medications: DataFrame
    visits: DataFrame
    visits_raw: DataFrame
    _calendar: DataFrame | None = field(default=None, repr=False)

    @property
    def calendar(self) -> DataFrame:
        if self._calendar is None:
            self._calendar = build_calendar(self.spark)
        return self._calendar

    @classmethod
    def from_inputs(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Load the warehouse from a folder of ``<table>.parquet`` inputs."""
        raw = read_input(spark, root, "visit_facts")
        return cls(
            spark=spark,
            patients=read_input(spark, root, "patient_registry"),
            hospitals=read_input(spark, root, "hospital_registry"),
            doctors=read_input(spark, root, "doctor_registry"),
            diseases=read_input(spark, root, "disease_catalog"),
            treatments=read_input(spark, root, "treatment_catalog"),
            medications=read_input(spark, root, "medication_catalog"),
            visits=distinct_visits(raw),
            visits_raw=raw,
        )

    def filtered_visits(self, f=None, *columns: str) -> DataFrame:
        """Distinct visits passing a filter, with the given columns or all.

        The filter runs on the stored rows *before* de-duplication: repeats of a visit are
        identical, so the result is the same, and row conditions (date ranges) reach the
        Parquet scan while dimension conditions become semi joins ahead of the shuffle.
        """
        if f is None:
            return distinct_visits(self.visits_raw, *columns)
        return distinct_visits(f.apply(self.visits_raw, self), *columns)

    def tables(self) -> dict[str, DataFrame]:
        """The stored tables under their warehouse names (raw visits, repeats kept)."""
        return {
            "patient_registry": self.patients,
            "hospital_registry": self.hospitals,
            "doctor_registry": self.doctors,
            "disease_catalog": self.diseases,
            "treatment_catalog": self.treatments,
            "medication_catalog": self.medications,
            "visit_facts": self.visits_raw,
            "date_dimension": self.calendar,
        }

    def save(self, root: str, mode: str = "errorifexists") -> dict[str, str]:
        """Write every table with warehouse types under ``root``.

        Visit facts are partitioned by the year of their date key, so year-bounded reports
        prune whole folders, and dealt to tasks by ranges of (date, hospital) so that many tasks
        write a year and Parquet min/max statistics skip files for date and hospital predicates.
        """
        paths = {}
        for name, df in self.tables().items():
            path = f"{root}/{name}"
            typed = conform(df, name)
            writer = typed
            if name == "visit_facts":
                writer = (typed.withColumn("visit_year", (F.col("visit_date_id") / 10000).cast("int"))
                          .repartitionByRange("visit_date_id", "hospital_id", "visit_id")
                          .sortWithinPartitions("visit_year", "visit_date_id", "hospital_id")
                          .write.partitionBy("visit_year"))
            else:
                writer = typed.write
            writer.mode(mode).parquet(path)
            paths[name] = path
        return paths

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Load a warehouse written by :meth:`save`, refusing a schema mismatch."""
        tables = {}
        for name in SCHEMAS:
            path = f"{root}/{name}"
            df = spark.read.parquet(path)
            expected = schema_of(name)
            got = df.drop("visit_year") if name == "visit_facts" else df
            got_types = [(f.name, f.dataType) for f in got.schema.fields]
            want_types = [(f.name, f.dataType) for f in expected.fields]
            if got_types != want_types:
                raise ValueError(f"schema mismatch in {name}: {got.schema.simpleString()}")
            tables[name] = df
        raw = tables["visit_facts"]
        return cls(
            spark=spark,
            patients=tables["patient_registry"],
            hospitals=tables["hospital_registry"],
            doctors=tables["doctor_registry"],
            diseases=tables["disease_catalog"],
            treatments=tables["treatment_catalog"],
            medications=tables["medication_catalog"],
            visits=distinct_visits(raw),
            visits_raw=raw,
            _calendar=tables["date_dimension"],
        )


def visit_date(df: DataFrame) -> DataFrame:
    """Add ``visit_date`` (null when the key is not a real date)."""
    return df.withColumn("visit_date", date_from_key(F.col("visit_date_id")))
