"""Report jobs over the warehouse inputs, with SQL statements of the same results."""

from __future__ import annotations

import datetime as _dt

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators import reports as R
from clinicflow.operators.filters import VisitFilter
from clinicflow.session import new_work_dir
from clinicflow.sources import exports
from clinicflow.sources.warehouse import Warehouse

REPORT_TODAY = _dt.date(2024, 12, 31)


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse.from_inputs(spark, root)


def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    return R.dashboard_kpis(_wh(spark, root))


def visits_by_type(spark: SparkSession, root: str) -> DataFrame:
    return R.visits_by_type(_wh(spark, root))


def revenue_by_payment(spark: SparkSession, root: str) -> DataFrame:
    return R.revenue_by_payment(_wh(spark, root))


def disease_report(spark: SparkSession, root: str) -> DataFrame:
    return R.disease_analytics(_wh(spark, root))


def top_oncology(spark: SparkSession, root: str) -> DataFrame:
    return R.disease_analytics(_wh(spark, root), category="Oncology", limit=10)


def disease_report_by_state(spark: SparkSession, root: str) -> DataFrame:
    return R.disease_analytics_by_state(_wh(spark, root))


def hospital_report(spark: SparkSession, root: str) -> DataFrame:
    return R.hospital_analytics(_wh(spark, root))


def hospitals_ranked(spark: SparkSession, root: str) -> DataFrame:
    return R.hospitals_ranked(_wh(spark, root))


def geo_by_state(spark: SparkSession, root: str) -> DataFrame:
    return R.geo_by_state(_wh(spark, root))


def geo_by_city(spark: SparkSession, root: str) -> DataFrame:
    return R.geo_by_city(_wh(spark, root))


def monthly_trend(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_trend(_wh(spark, root))


def monthly_trend_by_hospital(spark: SparkSession, root: str) -> DataFrame:
    return R.monthly_trend_by_hospital(_wh(spark, root))


def quarterly_trend(spark: SparkSession, root: str) -> DataFrame:
    return R.quarterly_trend(_wh(spark, root))


def specialization_report(spark: SparkSession, root: str) -> DataFrame:
    return R.specialization_analytics(_wh(spark, root))


def visit_type_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return R.visit_type_heatmap(_wh(spark, root))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return R.filter_options(_wh(spark, root))


def date_presets(spark: SparkSession, root: str) -> DataFrame:
    return R.date_preset_summary(_wh(spark, root), REPORT_TODAY)


def approx_hospital_patients(spark: SparkSession, root: str) -> DataFrame:
    return R.approx_hospital_patients(_wh(spark, root))


# Example filter used by the filtered-visit listing: from 1 January 2023 (day-first text),
# an end bound in an unaccepted layout (so ignored), one hospital state and one visit type.
EXAMPLE_FILTER = VisitFilter(start_date="01-01-2023", end_date="2023/12/31",
                             hospital_state="nilamba", visit_type="opd")


def filtered_visits(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return wh.filtered_visits(EXAMPLE_FILTER).select(
        "visit_id", "patient_id", "doctor_id", "hospital_id", "visit_date_id", "visit_type", "total_cost")


# ---------------------------------------------------------------------------------------
# SQL statements of the same results (DuckDB dialect), over tables named as the inputs.

DISTINCT_VISITS_CTE = "visits AS (SELECT DISTINCT ON (visit_id) * FROM visit_facts)"

DASHBOARD_KPIS_SQL = f"""
WITH {DISTINCT_VISITS_CTE},
agg AS (SELECT COUNT(*) AS n, SUM(total_cost) AS rev FROM visits)
SELECT (SELECT COUNT(*) FROM patient_registry) AS total_patients,
       (SELECT COUNT(*) FROM hospital_registry) AS total_hospitals,
       (SELECT COUNT(*) FROM doctor_registry) AS total_doctors,
       n AS total_visits,
       CAST(COALESCE(rev, 0) AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN n > 0 THEN CAST(rev AS DOUBLE) / n ELSE 0.0 END AS avg_visit_cost
FROM agg
"""

VISITS_BY_TYPE_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT visit_type, COUNT(*) AS visit_count FROM visits GROUP BY visit_type
ORDER BY visit_count DESC, visit_type
"""

REVENUE_BY_PAYMENT_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT payment_method, CAST(SUM(total_cost) AS DECIMAL(20,2)) AS revenue FROM visits
GROUP BY payment_method ORDER BY revenue DESC, payment_method
"""

DISEASE_REPORT_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT d.disease_name, d.disease_category, d.severity_level, COUNT(*) AS occurrence_count,
       CAST(SUM(v.total_cost) AS DOUBLE) / COUNT(*) AS avg_cost
FROM visits v JOIN disease_catalog d ON v.disease_id = d.disease_id
GROUP BY d.disease_id, d.disease_name, d.disease_category, d.severity_level
ORDER BY occurrence_count DESC, d.disease_name LIMIT 50
"""

TOP_ONCOLOGY_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT d.disease_name, d.disease_category, d.severity_level, COUNT(*) AS occurrence_count,
       CAST(SUM(v.total_cost) AS DOUBLE) / COUNT(*) AS avg_cost
FROM visits v JOIN disease_catalog d ON v.disease_id = d.disease_id
WHERE lower(d.disease_category) = 'oncology'
GROUP BY d.disease_id, d.disease_name, d.disease_category, d.severity_level
ORDER BY occurrence_count DESC, d.disease_name LIMIT 3
"""

DISEASE_REPORT_BY_STATE_SQL = f"""
WITH {DISTINCT_VISITS_CTE},
per AS (
  SELECT h.state AS hospital_state, d.disease_name, d.disease_category, d.severity_level,
         COUNT(*) AS occurrence_count, CAST(SUM(v.total_cost) AS DOUBLE) / COUNT(*) AS avg_cost
  FROM visits v JOIN hospital_registry h ON v.hospital_id = h.hospital_id
  JOIN disease_catalog d ON v.disease_id = d.disease_id
  WHERE h.state IS NOT NULL
  GROUP BY h.state, d.disease_id, d.disease_name, d.disease_category, d.severity_level),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY hospital_state
                 ORDER BY occurrence_count DESC, disease_name) AS INTEGER) AS rank FROM per)
SELECT hospital_state, rank, disease_name, disease_category, severity_level, occurrence_count, avg_cost
FROM ranked WHERE rank <= 5 ORDER BY hospital_state, rank
"""

HOSPITAL_TOTALS_CTE = f"""{DISTINCT_VISITS_CTE},
totals AS (
  SELECT h.hospital_id, h.hospital_name, h.hospital_type, h.city, h.state,
         COUNT(DISTINCT v.patient_id) AS patient_count, COUNT(*) AS visit_count,
         CAST(SUM(v.total_cost) AS DECIMAL(20,2)) AS total_revenue,
         CAST(SUM(v.total_cost) AS DOUBLE) / COUNT(*) AS avg_visit_cost
  FROM visits v JOIN hospital_registry h ON v.hospital_id = h.hospital_id
  GROUP BY h.hospital_id, h.hospital_name, h.hospital_type, h.city, h.state)"""

HOSPITAL_REPORT_SQL = f"""
WITH {HOSPITAL_TOTALS_CTE}
SELECT * FROM totals ORDER BY total_revenue DESC, hospital_id LIMIT 20
"""

HOSPITALS_RANKED_SQL = f"""
WITH {HOSPITAL_TOTALS_CTE},
ranked AS (
  SELECT 'revenue' AS sort_key, CAST(row_number() OVER (ORDER BY total_revenue DESC, hospital_id) AS INTEGER) AS rank, * FROM totals
  UNION ALL
  SELECT 'visits', CAST(row_number() OVER (ORDER BY visit_count DESC, hospital_id) AS INTEGER), * FROM totals
  UNION ALL
  SELECT 'patients', CAST(row_number() OVER (ORDER BY patient_count DESC, hospital_id) AS INTEGER), * FROM totals
  UNION ALL
  SELECT 'avg_cost', CAST(row_number() OVER (ORDER BY avg_visit_cost DESC, hospital_id) AS INTEGER), * FROM totals)
SELECT * FROM ranked WHERE rank <= 20 ORDER BY sort_key, rank
"""

GEO_BY_STATE_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT p.state, COUNT(DISTINCT v.patient_id) AS patient_count, COUNT(*) AS visit_count,
       CAST(SUM(v.total_cost) AS DECIMAL(20,2)) AS total_revenue
FROM visits v JOIN patient_registry p ON v.patient_id = p.patient_id
GROUP BY p.state ORDER BY visit_count DESC, p.state NULLS FIRST
"""

GEO_BY_CITY_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT p.city, p.state, COUNT(DISTINCT v.patient_id) AS patient_count, COUNT(*) AS visit_count,
       CAST(SUM(v.total_cost) AS DECIMAL(20,2)) AS total_revenue
FROM visits v JOIN patient_registry p ON v.patient_id = p.patient_id
GROUP BY p.city, p.state
ORDER BY visit_count DESC, p.city NULLS FIRST, p.state NULLS FIRST LIMIT 20
"""

CALENDAR_VISITS_CTE = f"""{DISTINCT_VISITS_CTE},
dated AS (
  SELECT *, CAST(TRY_STRPTIME(CAST(visit_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM visits
  WHERE visit_date_id BETWEEN 20200101 AND 20241231)"""

MONTHLY_TREND_SQL = f"""
WITH {CALENDAR_VISITS_CTE}
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name, COUNT(*) AS visit_count,
       CAST(SUM(total_cost) AS DECIMAL(20,2)) AS revenue
FROM dated WHERE d IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2
"""

MONTHLY_TREND_BY_HOSPITAL_SQL = f"""
WITH {CALENDAR_VISITS_CTE}
SELECT hospital_id, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name, COUNT(*) AS visit_count,
       CAST(SUM(total_cost) AS DECIMAL(20,2)) AS revenue
FROM dated WHERE d IS NOT NULL GROUP BY 1, 2, 3, 4 ORDER BY 1, 2, 3
"""

QUARTERLY_TREND_SQL = f"""
WITH {CALENDAR_VISITS_CTE}
SELECT CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter, COUNT(*) AS visit_count,
       CAST(SUM(total_cost) AS DECIMAL(20,2)) AS revenue
FROM dated WHERE d IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
"""

SPECIALIZATION_REPORT_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT doc.specialization, COUNT(DISTINCT v.doctor_id) AS doctor_count, COUNT(*) AS visit_count,
       CAST(SUM(v.total_cost) AS DOUBLE) / COUNT(*) AS avg_cost,
       CAST(SUM(v.total_cost) AS DECIMAL(20,2)) AS total_revenue
FROM visits v JOIN doctor_registry doc ON v.doctor_id = doc.doctor_id
GROUP BY doc.specialization ORDER BY visit_count DESC, doc.specialization
"""

VISIT_TYPE_HEATMAP_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT doc.specialization,
       COUNT(*) FILTER (WHERE v.visit_type = 'OPD') AS opd,
       COUNT(*) FILTER (WHERE v.visit_type = 'Emergency') AS emergency,
       COUNT(*) FILTER (WHERE v.visit_type = 'IPD') AS ipd,
       COUNT(*) FILTER (WHERE v.visit_type = 'Follow-up') AS follow_up
FROM visits v JOIN doctor_registry doc ON v.doctor_id = doc.doctor_id
GROUP BY doc.specialization ORDER BY doc.specialization
"""

FILTER_OPTIONS_SQL = """
SELECT facet, value, id, city, state FROM (
  SELECT DISTINCT 'patient_state' AS facet, state AS value, CAST(NULL AS BIGINT) AS id,
         CAST(NULL AS VARCHAR) AS city, CAST(NULL AS VARCHAR) AS state, 0 AS r
  FROM patient_registry WHERE state IS NOT NULL AND state <> ''
  UNION ALL
  SELECT DISTINCT 'hospital_state', state, NULL, NULL, NULL, 1
  FROM hospital_registry WHERE state IS NOT NULL AND state <> ''
  UNION ALL
  SELECT 'disease', disease_name, NULL, NULL, NULL, 2 FROM disease_catalog
  UNION ALL
  SELECT DISTINCT 'specialization', specialization, NULL, NULL, NULL, 3 FROM doctor_registry
  UNION ALL
  SELECT 'hospital', hospital_name, hospital_id, city, state, 4 FROM hospital_registry)
ORDER BY r, value, id
"""

DATE_PRESETS_SQL = f"""
WITH {DISTINCT_VISITS_CTE},
dated AS (SELECT *, CAST(TRY_STRPTIME(CAST(visit_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS d FROM visits),
presets(preset, start_date, end_date, ord) AS (VALUES
  ('today', DATE '2024-12-31', DATE '2024-12-31', 0),
  ('last_7_days', DATE '2024-12-25', DATE '2024-12-31', 1),
  ('last_30_days', DATE '2024-12-02', DATE '2024-12-31', 2),
  ('last_90_days', DATE '2024-10-03', DATE '2024-12-31', 3),
  ('this_month', DATE '2024-12-01', DATE '2024-12-31', 4),
  ('last_month', DATE '2024-11-01', DATE '2024-11-30', 5),
  ('this_year', DATE '2024-01-01', DATE '2024-12-31', 6),
  ('all_time', NULL, NULL, 7))
SELECT p.preset, p.start_date, p.end_date,
       COUNT(v.visit_id) AS visit_count,
       CAST(COALESCE(SUM(v.total_cost), 0) AS DECIMAL(20,2)) AS revenue
FROM presets p LEFT JOIN dated v
  ON p.start_date IS NULL OR (v.d BETWEEN p.start_date AND p.end_date)
GROUP BY p.preset, p.start_date, p.end_date, p.ord ORDER BY p.ord
"""

FILTERED_VISITS_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT v.visit_id, v.patient_id, v.doctor_id, v.hospital_id, v.visit_date_id, v.visit_type, v.total_cost
FROM visits v JOIN hospital_registry h ON v.hospital_id = h.hospital_id
WHERE TRY_STRPTIME(CAST(v.visit_date_id AS VARCHAR), '%Y%m%d') >= DATE '2023-01-01'
  AND lower(h.state) = 'nilamba' AND lower(v.visit_type) = 'opd'
"""

HOSPITAL_DAILY_STATS_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT v.hospital_id, v.visit_date_id AS date_id,
       CAST(COUNT(DISTINCT v.patient_id) AS INTEGER) AS total_patients,
       CAST(SUM(v.total_cost) AS DECIMAL(12,2)) AS total_revenue,
       CAST(COUNT(*) FILTER (WHERE v.visit_type = 'OPD') AS INTEGER) AS opd_count,
       CAST(COUNT(*) FILTER (WHERE v.visit_type = 'Emergency') AS INTEGER) AS emergency_count,
       CAST(COUNT(*) FILTER (WHERE v.visit_type = 'IPD') AS INTEGER) AS ipd_count,
       CASE WHEN max(h.beds_count) <> 0 THEN
            COUNT(*) FILTER (WHERE v.visit_type = 'IPD') * 100.0 / max(h.beds_count) END AS avg_occupancy_rate
FROM visits v LEFT JOIN hospital_registry h ON v.hospital_id = h.hospital_id
GROUP BY v.hospital_id, v.visit_date_id
"""

APPROX_HOSPITAL_VISITS_SQL = f"""
WITH {DISTINCT_VISITS_CTE}
SELECT hospital_id, COUNT(*) AS visit_count, COUNT(DISTINCT patient_id) AS exact_patients
FROM visits GROUP BY hospital_id
"""


def second_loads(spark: SparkSession, root: str) -> DataFrame:
    return R.second_loads(_wh(spark, root))


SECOND_LOADS_SQL = f"""
WITH {DISTINCT_VISITS_CTE},
g AS (SELECT patient_id, doctor_id, hospital_id, visit_date_id, visit_type, total_cost, payment_method,
             COUNT(*) AS n FROM visits GROUP BY ALL)
SELECT hospital_id, CAST(visit_date_id // 10000 AS INTEGER) AS year, CAST((visit_date_id // 100) % 100 AS INTEGER) AS month,
       SUM(n) AS visit_count, COUNT(*) FILTER (WHERE n > 1) AS repeated_groups, SUM(n - 1) AS extra_loads,
       CAST(SUM((n - 1) * total_cost) AS DECIMAL(20,2)) AS extra_revenue
FROM g GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
"""


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return R.late_arrivals(_wh(spark, root).visits_raw)


LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT hospital_id, try_strptime(CAST(visit_date_id AS VARCHAR), '%Y%m%d')::DATE AS day, created_at::DATE AS loaded
  FROM (SELECT DISTINCT visit_id, hospital_id, visit_date_id, created_at FROM visit_facts)),
g AS (SELECT hospital_id, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
             CASE WHEN loaded - day >= 30 THEN loaded - day END AS late FROM d WHERE day IS NOT NULL)
SELECT hospital_id, year, month, COUNT(*) AS visit_count, COUNT(late) AS late_count, MIN(late) AS min_delay_days,
       quantile_cont(late, 0.5) AS median_delay_days, quantile_disc(late, 0.9) AS p90_delay_days, MAX(late) AS max_delay_days
FROM g GROUP BY ALL HAVING COUNT(late) > 0
"""


def readmissions(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return R.readmissions(wh.visits_raw, wh.hospitals)


READMISSIONS_SQL = """
WITH a AS (
  SELECT DISTINCT patient_id, hospital_id, try_strptime(CAST(visit_date_id AS VARCHAR), '%Y%m%d')::DATE AS day
  FROM visit_facts WHERE visit_type = 'IPD'),
r AS (SELECT *, EXISTS (SELECT 1 FROM a b WHERE b.patient_id = a.patient_id AND b.day - a.day BETWEEN 1 AND 30) AS again
      FROM a WHERE day IS NOT NULL)
SELECT hospital_id, hospital_name, COUNT(*) AS admission_count, COUNT(*) FILTER (WHERE again) AS readmitted_count,
       COUNT(*) FILTER (WHERE again) / COUNT(*) AS readmission_rate
FROM r LEFT JOIN hospital_registry USING (hospital_id) GROUP BY ALL
"""


def hospital_statistics_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Write monthly hospital statistics, and beside them the months that the daily ones contradict."""
    wh = _wh(spark, root)
    path = new_work_dir(spark, "hospital-months")
    R.hospital_monthly_stats(wh.visits_raw, wh.hospitals).write.parquet(f"{path}/statistics")
    monthly = spark.read.parquet(f"{path}/statistics")
    R.monthly_disagreements(monthly, R.hospital_daily_stats(wh)).write.parquet(f"{path}/disagreements")
    return monthly


HOSPITAL_STATISTICS_BY_MONTH_SQL = """
WITH v AS (
  SELECT *, try_strptime(CAST(visit_date_id AS VARCHAR), '%Y%m%d')::DATE AS day
  FROM (SELECT DISTINCT visit_id, hospital_id, patient_id, visit_date_id, visit_type, total_cost FROM visit_facts)),
m AS (SELECT hospital_id, date_trunc('month', day) AS first_day, COUNT(DISTINCT patient_id) AS total_patients,
             CAST(SUM(total_cost) AS DECIMAL(20,2)) AS total_revenue, COUNT(*) FILTER (WHERE visit_type = 'OPD') AS opd_count,
             COUNT(*) FILTER (WHERE visit_type = 'Emergency') AS emergency_count,
             COUNT(*) FILTER (WHERE visit_type = 'IPD') AS ipd_count
      FROM v WHERE day IS NOT NULL GROUP BY ALL)
SELECT hospital_id, CAST(year(first_day) AS INTEGER) AS year, CAST(month(first_day) AS INTEGER) AS month, total_patients,
       total_revenue, opd_count, emergency_count, ipd_count,
       100.0 * ipd_count / (nullif(beds_count, 0) * day(last_day(first_day))) AS avg_occupancy_rate
FROM m LEFT JOIN hospital_registry USING (hospital_id)
"""

#: Reports that are exported as CSV files, each with the order of its rows.
CSV_REPORTS = {
    "diseases": (R.disease_analytics, ["-occurrence_count", "disease_name"]),
    "hospitals": (R.hospital_analytics, ["-total_revenue", "hospital_id"]),
    "cities": (R.geo_by_city, ["-visit_count", "city", "state"]),
    "states": (R.geo_by_state, ["-visit_count", "state"]),
    "quarters": (R.quarterly_trend, ["year", "quarter"]),
    "months": (R.monthly_trend, ["year", "month"]),
    "specializations": (R.specialization_analytics, ["-visit_count", "specialization"]),
}


def export_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write each analytics report as one CSV file with display headers; return the cells read back."""
    wh = _wh(spark, root)
    path = new_work_dir(spark, "report-csv")
    cells = []
    for name, (report, order) in CSV_REPORTS.items():
        rows = report(wh)
        by = [F.desc(c[1:]) if c[0] == "-" else F.asc(c) for c in order]
        # A report holds one row per month, state or the like, or a top list: one file suits it.
        exports.write_report_csv(rows.repartition(1).sortWithinPartitions(*by), name, f"{path}/{name}")
        cells.append(exports.read_report_cells(spark, name, f"{path}/{name}", rows.schema))
    return reduce(DataFrame.unionByName, cells)
