"""Epidemiology reports over the visit tables, each beside a SQL statement of its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.operators import epidemiology as E
from clinicflow.sources.warehouse import read_input


def comorbidities(spark: SparkSession, root: str) -> DataFrame:
    return E.comorbidities(read_input(spark, root, "visit_facts"), read_input(spark, root, "disease_catalog"))


COMORBIDITIES_SQL = """
WITH had AS (SELECT DISTINCT patient_id, disease_id, disease_name
             FROM visit_facts JOIN disease_catalog USING (disease_id) WHERE patient_id IS NOT NULL),
one AS (SELECT disease_id, COUNT(*) AS patients FROM had GROUP BY 1),
both_of AS (SELECT a.disease_id AS a, b.disease_id AS b, a.disease_name AS name_a, b.disease_name AS name_b, COUNT(*) AS n
            FROM had a JOIN had b ON a.patient_id = b.patient_id AND a.disease_id < b.disease_id GROUP BY ALL)
SELECT a, b, name_a, name_b, x.patients AS patients_a, y.patients AS patients_b, n AS patients_both,
       n * (SELECT COUNT(DISTINCT patient_id) FROM had)::DOUBLE / (x.patients * y.patients) AS lift
FROM both_of JOIN one x ON x.disease_id = a JOIN one y ON y.disease_id = b
"""


def disease_outbreaks(spark: SparkSession, root: str) -> DataFrame:
    return E.disease_outbreaks(*(read_input(spark, root, t) for t in ("visit_facts", "patient_registry", "disease_catalog")))


DISEASE_OUTBREAKS_SQL = """
WITH v AS (SELECT patient_id, disease_id, try_strptime(CAST(visit_date_id AS VARCHAR), '%Y%m%d')::DATE AS day FROM visit_facts),
c AS (SELECT state, disease_id, disease_name, date_trunc('week', day)::DATE AS week, COUNT(DISTINCT patient_id) AS n
      FROM v JOIN patient_registry USING (patient_id) JOIN disease_catalog USING (disease_id)
      WHERE day IS NOT NULL AND state IS NOT NULL GROUP BY ALL),
b AS (SELECT c.*, (SELECT MIN(day) FROM v) <= week - 56 AS known, COALESCE(SUM(p.n), 0) AS s, COALESCE(SUM(p.n * p.n), 0) AS q
      FROM c LEFT JOIN (SELECT state, disease_id, week AS earlier, n FROM c) p
        ON p.state = c.state AND p.disease_id = c.disease_id AND earlier BETWEEN week - 56 AND week - 7 GROUP BY ALL)
SELECT state, disease_id, disease_name, week, n AS case_count, CASE WHEN known THEN s / 8 END AS baseline_mean,
       known AND n >= 3 AND 8 * n > s AND (8 * n - s) * (8 * n - s) > 9 * (8 * q - s * s) AS alert
FROM b
"""
