"""Browsing, listing, export and catalog jobs, with SQL statements of the same results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.operators import browse as B
from clinicflow.operators import catalog as C
from clinicflow.operators import reports as R
from clinicflow.plans.reports import EXAMPLE_FILTER, DISTINCT_VISITS_CTE
from clinicflow.session import new_work_dir
from clinicflow.sources import exports
from clinicflow.sources.warehouse import Warehouse

# Example patient search: one state (any case) and a name fragment.
EXAMPLE_SEARCH = {"state": "nilamba", "search": "ka"}


def _wh(spark, root):
    return Warehouse.from_inputs(spark, root)


def search_patients(spark: SparkSession, root: str) -> DataFrame:
    return B.search_patients(_wh(spark, root), **EXAMPLE_SEARCH)


def patients_page(spark: SparkSession, root: str) -> DataFrame:
    return B.list_patients(_wh(spark, root), **EXAMPLE_SEARCH, page=2, per_page=20)


def visits_page(spark: SparkSession, root: str) -> DataFrame:
    return B.list_visits(_wh(spark, root), None, page=3, per_page=20, order="desc")


def page_totals(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    patients = B.page_info(B.search_patients(wh, **EXAMPLE_SEARCH), "patients", 20)
    visits = B.page_info(wh.filtered_visits(EXAMPLE_FILTER), "visits", 20)
    return patients.unionByName(visits)


def list_hospitals(spark: SparkSession, root: str) -> DataFrame:
    return B.list_hospitals(_wh(spark, root))


def list_doctors(spark: SparkSession, root: str) -> DataFrame:
    return B.list_doctors(_wh(spark, root))


def list_diseases(spark: SparkSession, root: str) -> DataFrame:
    return B.list_diseases(_wh(spark, root))


def visit_star(spark: SparkSession, root: str) -> DataFrame:
    return B.visit_star(_wh(spark, root))


def export_visits(spark: SparkSession, root: str) -> DataFrame:
    """Write the flat extract as CSV in visit order and read the written files back."""
    extract = B.export_visits(_wh(spark, root))
    path = exports.write_csv(extract, new_work_dir(spark, "visit-extract") + "/csv")
    return exports.read_csv_in_order(spark, path, extract.schema)


def export_disease_json(spark: SparkSession, root: str) -> DataFrame:
    """Write the disease report as JSON records and read the written file back."""
    report = R.disease_analytics(_wh(spark, root))
    path = exports.write_report_json(report, new_work_dir(spark, "disease-report") + "/json")
    back = exports.read_json(spark, path, report.schema)
    return back.orderBy(back["occurrence_count"].desc(), "disease_name")


def sample_patients(spark: SparkSession, root: str) -> DataFrame:
    return C.sample_n(_wh(spark, root).patients, "patient_id", 100, 42).select("patient_id")


def oncology_cohort(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return C.specialty_cohort(wh.doctors, wh.treatments, "Oncology")


def priced_visits(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return C.price_visits(wh.visits, wh.doctors, wh.treatments, wh.medications)


def catalog_attributes(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return C.catalog_attributes(wh.visits, wh.treatments, wh.diseases)


def hospital_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the hospital statistics table, then read it back."""
    stats = R.hospital_daily_stats(_wh(spark, root))
    path = new_work_dir(spark, "hospital-statistics") + "/hospital_statistics"
    stats.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect).

SEARCH_PATIENTS_SQL = """
SELECT patient_id, patient_name, age, gender, city, state, phone, email FROM patient_registry
WHERE lower(state) = 'nilamba' AND patient_name ILIKE '%ka%'
"""

PATIENTS_PAGE_SQL = SEARCH_PATIENTS_SQL + " ORDER BY patient_id DESC LIMIT 20 OFFSET 20"

VISIT_STAR_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT v.visit_id, CAST(TRY_STRPTIME(CAST(v.visit_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS visit_date,
       p.patient_name, p.state AS patient_state, d.doctor_name, d.specialization,
       h.hospital_name, h.state AS hospital_state, s.disease_name, s.disease_category,
       v.visit_type, v.total_cost, v.payment_method, v.status
FROM visits v
LEFT JOIN patient_registry p ON v.patient_id = p.patient_id
LEFT JOIN doctor_registry d ON v.doctor_id = d.doctor_id
LEFT JOIN hospital_registry h ON v.hospital_id = h.hospital_id
LEFT JOIN disease_catalog s ON v.disease_id = s.disease_id
"""

VISITS_PAGE_SQL = f"""
WITH star AS ({VISIT_STAR_SQL})
SELECT visit_id, patient_name, doctor_name, hospital_name, disease_name, visit_type,
       strftime(visit_date, '%Y-%m-%d') AS visit_date, total_cost, payment_method, status,
       specialization, hospital_state
FROM star ORDER BY star.visit_date DESC NULLS LAST, visit_id DESC LIMIT 20 OFFSET 40
"""

PAGE_TOTALS_SQL = f"""
WITH {DISTINCT_VISITS_CTE},
p AS (SELECT COUNT(*) AS total FROM ({SEARCH_PATIENTS_SQL})),
f AS (SELECT COUNT(*) AS total FROM visits v JOIN hospital_registry h ON v.hospital_id = h.hospital_id
      WHERE TRY_STRPTIME(CAST(v.visit_date_id AS VARCHAR), '%Y%m%d') >= DATE '2023-01-01'
        AND lower(h.state) = 'nilamba' AND lower(v.visit_type) = 'opd')
SELECT 'patients' AS list_name, total, 20 AS per_page, CAST(ceil(total / 20.0) AS BIGINT) AS pages FROM p
UNION ALL
SELECT 'visits', total, 20, CAST(ceil(total / 20.0) AS BIGINT) FROM f
"""

LIST_HOSPITALS_SQL = """
SELECT hospital_id, hospital_name, hospital_type, city, state, beds_count FROM hospital_registry
ORDER BY hospital_name, hospital_id
"""

LIST_DOCTORS_SQL = """
SELECT doctor_id, doctor_name, specialization, hospital_id, consultation_fee FROM doctor_registry
ORDER BY doctor_name, doctor_id
"""

LIST_DISEASES_SQL = """
SELECT disease_id, disease_name, disease_category, severity_level FROM disease_catalog
ORDER BY disease_name, disease_id
"""

EXPORT_VISITS_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT v.visit_id, p.patient_name, p.age, p.gender, p.city, p.state, d.doctor_name, d.specialization,
       h.hospital_name, h.hospital_type, h.state AS hospital_state, v.visit_type,
       CAST(TRY_STRPTIME(CAST(v.visit_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS visit_date,
       v.total_cost, v.payment_method, s.disease_name AS diagnosis
FROM visits v
JOIN patient_registry p ON v.patient_id = p.patient_id
JOIN doctor_registry d ON v.doctor_id = d.doctor_id
JOIN hospital_registry h ON v.hospital_id = h.hospital_id
LEFT JOIN disease_catalog s ON v.disease_id = s.disease_id
WHERE TRY_STRPTIME(CAST(v.visit_date_id AS VARCHAR), '%Y%m%d') IS NOT NULL
ORDER BY v.visit_id
"""

PRICED_VISITS_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT v.visit_id, CAST(
    COALESCE(d.consultation_fee, 0) + COALESCE(t.average_cost, 0)
    + COALESCE(m.unit_price * v.medication_quantity, 0)
    + CASE v.visit_type WHEN 'Emergency' THEN 3000.00 WHEN 'IPD' THEN 12500.00 ELSE 0 END
  AS DECIMAL(20,2)) AS price
FROM visits v
LEFT JOIN doctor_registry d ON v.doctor_id = d.doctor_id
LEFT JOIN treatment_catalog t ON v.treatment_id = t.treatment_id
LEFT JOIN medication_catalog m ON v.medication_id = m.medication_id
"""

ONCOLOGY_COHORT_SQL = """
WITH doc AS (SELECT doctor_id AS id FROM doctor_registry WHERE lower(specialization) LIKE '%oncology%'),
trt AS (SELECT treatment_id AS id FROM treatment_catalog
        WHERE lower(treatment_type) = 'oncology' OR lower(treatment_name) LIKE '%cancer%'
           OR lower(treatment_name) LIKE '%chemotherapy%'),
trt_fb AS (SELECT treatment_id AS id FROM treatment_catalog
           WHERE treatment_name IN ('Chemotherapy', 'Radiation Therapy', 'Cancer Surgery'))
SELECT 'doctor' AS cohort, id FROM doc
UNION ALL SELECT 'treatment', id FROM trt
UNION ALL SELECT 'treatment', id FROM trt_fb WHERE NOT EXISTS (SELECT 1 FROM trt)
"""
