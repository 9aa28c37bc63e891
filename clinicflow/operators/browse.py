"""Browsing: patient search, paged lists, dimension lists, the visit star join and the flat extract.

Paged lists take the top ``page * per_page`` rows on the narrow key columns first and join
display attributes only to those rows, so a page never widens or shuffles the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import date_from_key
from clinicflow.operators.filters import VisitFilter

PATIENT_COLUMNS = ["patient_id", "patient_name", "age", "gender", "city", "state", "phone", "email"]
PATIENTS_CSV_LIMIT = 1000
VISITS_CSV_LIMIT = 5000


def _check_page(page: int, per_page: int) -> None:
    if per_page < 1:
        raise ValueError("per_page must be at least 1")
    if page < 1:
        raise ValueError("page must be at least 1")


def search_patients(wh, state: str | None = None, city: str | None = None,
                    search: str | None = None) -> DataFrame:
    """Patients by state and city (equal ignoring case) and a name fragment.

    ``%`` and ``_`` in ``search`` stay wildcards, as in SQL ``LIKE``; accents count.
    """
    df = wh.patients
    if state and state.strip():
        df = df.where(F.lower("state") == F.lit(state.strip().lower()))
    if city and city.strip():
        df = df.where(F.lower("city") == F.lit(city.strip().lower()))
    if search:
        df = df.where(F.col("patient_name").ilike(f"%{search}%"))
    return df.select(*PATIENT_COLUMNS)


def list_patients(wh, state=None, city=None, search=None, page: int = 1, per_page: int = 20,
                  csv: bool = False) -> DataFrame:
    """A page of the patient search, newest id first; CSV mode takes the first 1000."""
    found = search_patients(wh, state, city, search).orderBy(F.desc("patient_id"))
    if csv:
        return found.limit(PATIENTS_CSV_LIMIT)
    _check_page(page, per_page)
    return found.offset((page - 1) * per_page).limit(per_page)


def visit_star(wh, f: VisitFilter | None = None,
               dims=("patient", "doctor", "hospital", "disease")) -> DataFrame:
    """Each visit with its patient, doctor, hospital, disease and date attributes.

    Left joins keep every visit; a missing dimension row gives null attributes. Only the
    dimensions asked for are joined.
    """
    return _decorate(wh.filtered_visits(f), wh, dims)


def _decorate(v: DataFrame, wh, dims) -> DataFrame:
    cols = [F.col("v.visit_id"), date_from_key(F.col("v.visit_date_id")).alias("visit_date")]
    out = v.alias("v")
    if "patient" in dims:
        out = out.join(wh.patients.select("patient_id", "patient_name", F.col("state").alias("patient_state"))
                       .alias("p"), F.col("v.patient_id") == F.col("p.patient_id"), "left")
        cols += [F.col("p.patient_name"), F.col("p.patient_state")]
    if "doctor" in dims:
        out = out.join(wh.doctors.select("doctor_id", "doctor_name", "specialization").alias("d"),
                       F.col("v.doctor_id") == F.col("d.doctor_id"), "left")
        cols += [F.col("d.doctor_name"), F.col("d.specialization")]
    if "hospital" in dims:
        out = out.join(wh.hospitals.select("hospital_id", "hospital_name",
                                           F.col("state").alias("hospital_state")).alias("h"),
                       F.col("v.hospital_id") == F.col("h.hospital_id"), "left")
        cols += [F.col("h.hospital_name"), F.col("h.hospital_state")]
    if "disease" in dims:
        out = out.join(wh.diseases.select("disease_id", "disease_name", "disease_category").alias("s"),
                       F.col("v.disease_id") == F.col("s.disease_id"), "left")
        cols += [F.col("s.disease_name"), F.col("s.disease_category")]
    cols += [F.col("v.visit_type"), F.col("v.total_cost"), F.col("v.payment_method"), F.col("v.status")]
    return out.select(*cols)


def list_visits(wh, f: VisitFilter | None = None, page: int = 1, per_page: int = 20,
                order: str = "desc", csv: bool = False) -> DataFrame:
    """A page of filtered visits by (date, visit_id), both descending unless ``order='asc'``.

    Null dates sort last. CSV mode takes the first 5000 rows instead of a page.
    """
    if not csv:
        _check_page(page, per_page)
    keyed = wh.filtered_visits(f).withColumn("_d", date_from_key(F.col("visit_date_id")))
    if order == "asc":
        sort = [F.asc_nulls_last("_d"), F.asc("visit_id")]
    else:
        sort = [F.desc_nulls_last("_d"), F.desc("visit_id")]
    ordered = keyed.orderBy(*sort)
    top = ordered.limit(VISITS_CSV_LIMIT) if csv else ordered.offset((page - 1) * per_page).limit(per_page)
    star = _decorate(top.drop("_d"), wh, ("patient", "doctor", "hospital", "disease"))
    out = star.select(
        "visit_id", "patient_name", "doctor_name", "hospital_name", "disease_name", "visit_type",
        F.date_format("visit_date", "yyyy-MM-dd").alias("visit_date"), "total_cost",
        "payment_method", "status", "specialization", "hospital_state",
        F.col("visit_date").alias("_d"))
    # The page is small; re-establish its order after the joins.
    resort = ([F.asc_nulls_last("_d"), F.asc("visit_id")] if order == "asc"
              else [F.desc_nulls_last("_d"), F.desc("visit_id")])
    return out.orderBy(*resort).drop("_d")


def page_info(df: DataFrame, list_name: str, per_page: int = 20) -> DataFrame:
    """Row total of a list and its number of pages (``ceil(total / per_page)``)."""
    if per_page < 1:
        raise ValueError("per_page must be at least 1")
    return df.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit(list_name).alias("list_name"), "total", F.lit(per_page).cast("int").alias("per_page"),
        ((F.col("total") + per_page - 1) / per_page).cast("long").alias("pages"))


def list_hospitals(wh) -> DataFrame:
    return (wh.hospitals.select("hospital_id", "hospital_name", "hospital_type", "city", "state", "beds_count")
            .orderBy("hospital_name", "hospital_id"))


def list_doctors(wh) -> DataFrame:
    return (wh.doctors.select("doctor_id", "doctor_name", "specialization", "hospital_id", "consultation_fee")
            .orderBy("doctor_name", "doctor_id"))


def list_diseases(wh) -> DataFrame:
    return (wh.diseases.select("disease_id", "disease_name", "disease_category", "severity_level")
            .orderBy("disease_name", "disease_id"))


EXTRACT_COLUMNS = ["visit_id", "patient_name", "age", "gender", "city", "state", "doctor_name",
                   "specialization", "hospital_name", "hospital_type", "hospital_state", "visit_type",
                   "visit_date", "total_cost", "payment_method", "diagnosis"]


def export_visits(wh, f: VisitFilter | None = None, all_rows: bool = False) -> DataFrame:
    """The flat 16-column extract in visit order, with no row limit.

    Visits need a patient, doctor and hospital row and a real date; the disease is optional.
    Its ``diagnosis`` column holds the disease name. ``all_rows`` ignores the filter.
    """
    v = wh.visits_raw if all_rows or f is None else f.apply(wh.visits_raw, wh)
    v = v.withColumn("visit_date", date_from_key(F.col("visit_date_id"))).where(F.col("visit_date").isNotNull())
    # Copies of a visit name one patient, so visits dealt out by patient lose their copies and meet their patients in place.
    v = v.repartition("patient_id").dropDuplicates(["patient_id", "visit_id"])
    p = wh.patients.select("patient_id", "patient_name", "age", "gender", "city", "state")
    d = wh.doctors.select("doctor_id", "doctor_name", "specialization")
    h = wh.hospitals.select("hospital_id", "hospital_name", "hospital_type",
                            F.col("state").alias("hospital_state"))
    s = wh.diseases.select("disease_id", F.col("disease_name").alias("diagnosis_name"))
    out = (v.drop("diagnosis").join(p, "patient_id", "inner").join(d, "doctor_id", "inner")
           .join(h, "hospital_id", "inner").join(s, "disease_id", "left")
           .withColumnRenamed("diagnosis_name", "diagnosis"))
    return out.select(*EXTRACT_COLUMNS).orderBy("visit_id")
