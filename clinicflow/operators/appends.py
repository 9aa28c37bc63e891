"""Appending records with new keys: patients, visits that already hold their ids, catalog entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.calendar import calendar_columns
from clinicflow.functions.dates import key_from_date
from clinicflow.functions.text import PAYMENT_METHODS, VISIT_STATUSES, VISIT_TYPES, clean, normalize_text
from clinicflow.operators.ingest import patient_fields
from clinicflow.operators.keys import assign_keys
from clinicflow.operators.validation import DEFAULT_DISEASE_CATEGORY, DEFAULT_SEVERITY, MAX_LENGTHS

PATIENT_FIELDS = ["patient_name", "age", "gender", "phone", "email", "address", "city", "state", "pincode"]


def patient_forms(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Typed patient forms with an ``accepted`` flag.

    A form is refused when the name is empty, the age does not convert, the gender has no
    canonical spelling or a text is longer than its column allows.
    """
    rows = normalize_text(rows, [c for c in PATIENT_FIELDS if c in rows.columns])
    typed = rows.select(*keys, *patient_fields(rows))
    too_long = F.lit(False)
    for c in ("patient_name", "phone", "email", "address", "city", "state", "pincode"):
        too_long = too_long | (F.coalesce(F.length(c), F.lit(0)) > MAX_LENGTHS[c])
    ok = ((F.col("patient_name") != "") & F.col("age").isNotNull() & F.col("gender").isNotNull() & ~too_long)
    return typed.withColumn("accepted", ok)


def append_patients(rows: DataFrame, patients: DataFrame, order_by: list[str],
                    keys: list[str] | None = None) -> DataFrame:
    """Accepted forms with new patient ids in ``order_by`` order, with no de-duplication.

    ``keys`` (default ``order_by``) are the identifying columns kept in the output, in order.
    """
    keys = keys or order_by
    forms = patient_forms(rows, keys).where("accepted").drop("accepted")
    return assign_keys(forms, order_by, patients, "patient_id").select(*keys, "patient_id", *PATIENT_FIELDS)


VISIT_FORM_IDS = ["patient_id", "doctor_id", "hospital_id", "disease_id", "treatment_id", "medication_id"]
_DIMENSION_OF = {"patient_id": "patients", "doctor_id": "doctors", "hospital_id": "hospitals",
                 "disease_id": "diseases", "treatment_id": "treatments", "medication_id": "medications"}


def append_visits(forms: DataFrame, wh) -> tuple[DataFrame, DataFrame]:
    """Accept visit forms holding dimension ids; returns (new visit rows, missing calendar days).

    A form is refused when a non-null id has no dimension row, an enum is not canonical or the
    ``visit_date`` text (``yyyy-MM-dd``) does not parse. Accepted forms get visit ids after the
    current maximum in ``form_id`` order and status Completed unless given.
    """
    checked = forms.withColumn("_date", F.when(clean(F.col("visit_date")).rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
                                               F.try_to_date(clean(F.col("visit_date")), "yyyy-M-d")))
    ok = F.col("_date").isNotNull() & F.col("visit_type").isin(VISIT_TYPES) & F.col("payment_method").isin(PAYMENT_METHODS)
    if "status" in forms.columns:
        ok = ok & (F.col("status").isNull() | F.col("status").isin(VISIT_STATUSES))
    checked = checked.where(ok)
    for c in VISIT_FORM_IDS:
        dim = (getattr(wh, _DIMENSION_OF[c]).select(F.col(c)).distinct()
               .withColumn(f"_has_{c}", F.lit(True)))
        checked = checked.join(dim, c, "left").where(F.col(c).isNull() | F.col(f"_has_{c}").isNotNull()) \
                         .drop(f"_has_{c}")
    status = F.coalesce(F.col("status"), F.lit("Completed")) if "status" in forms.columns else F.lit("Completed")
    accepted = checked.withColumn("status", status).withColumn("visit_date_id", key_from_date(F.col("_date")))
    visits = assign_keys(accepted, ["form_id"], wh.visits_raw, "visit_id")
    days = (accepted.select(F.col("_date").alias("full_date")).distinct()
            .withColumn("date_id", key_from_date(F.col("full_date")))
            .join(wh.calendar.select("date_id"), "date_id", "left_anti"))
    return visits.drop("_date"), calendar_columns(days, "full_date")


def merge_catalog(existing: DataFrame, incoming: DataFrame, order_col: str) -> DataFrame:
    """Insert incoming disease names absent from the catalog (ignoring case); keep existing rows.

    ``incoming`` holds ``disease_name`` and an ordering column; each distinct name (trimmed,
    ignoring case) is spelled as its first occurrence. Returns the merged catalog with an
    ``added`` flag; new entries get ids after the current maximum in first-occurrence order.
    """
    named = incoming.select(clean(F.col("disease_name")).alias("name"), F.col(order_col).alias("_o")) \
                    .where(F.col("name") != "").withColumn("_k", F.lower("name"))
    first = named.groupBy("_k").agg(F.min_by("name", "_o").alias("disease_name"), F.min("_o").alias("_o"))
    have = existing.select(F.lower(clean(F.col("disease_name"))).alias("_k")).distinct()
    absent = first.join(have, "_k", "left_anti")
    added = assign_keys(absent, ["_o"], existing, "disease_id").select(
        "disease_id", "disease_name", F.lit(DEFAULT_DISEASE_CATEGORY).alias("disease_category"),
        F.lit(DEFAULT_SEVERITY).alias("severity_level"), F.lit(True).alias("added"))
    kept = existing.select("disease_id", "disease_name", "disease_category", "severity_level", F.lit(False).alias("added"))
    return kept.unionByName(added)


def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Added and skipped counts of a catalog merge (distinct names, ignoring case)."""
    names = (incoming.select(F.lower(clean(F.col("disease_name"))).alias("_k")).where(F.col("_k") != "").distinct())
    have = existing.select(F.lower(clean(F.col("disease_name"))).alias("_k")).distinct().withColumn("_in", F.lit(True))
    return (names.join(have, "_k", "left")
            .agg(F.count(F.when(F.col("_in").isNull(), 1)).alias("added"),
                 F.count(F.when(F.col("_in"), 1)).alias("skipped")))

