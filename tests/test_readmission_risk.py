"""The readmission model: which admissions it scores, what it may know, and how well it ranks them."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicflow.operators import readmission_risk as R
from clinicflow.plans.forecasts import readmission_risk
from tests.compare import duck, rows_of_spark, rows_of_sql

START = dt.date(2024, 1, 1)
VISITS = "patient_id long, hospital_id long, visit_date_id int, visit_type string"

OUTCOMES_SQL = """
WITH v AS (SELECT *, try_strptime(CAST(visit_date_id AS VARCHAR), '%Y%m%d')::DATE AS day FROM visit_facts),
a AS (SELECT DISTINCT patient_id, hospital_id, visit_date_id, day FROM v
      WHERE visit_type = 'IPD' AND day IS NOT NULL AND patient_id IS NOT NULL)
SELECT patient_id, hospital_id, visit_date_id, CASE WHEN (SELECT MAX(day) FROM v) - day >= 30 THEN
       EXISTS (SELECT 1 FROM a b WHERE b.patient_id = a.patient_id AND b.day - a.day BETWEEN 1 AND 30) END AS readmitted
FROM a WHERE day >= '2024-01-01'
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_admission_has_its_outcome(spark, request, folder):
    root = request.getfixturevalue(folder)
    scored = readmission_risk(spark, root).checkpoint()
    assert rows_of_spark(scored.drop("probability")) == rows_of_sql(duck(root), OUTCOMES_SQL)
    chances = {again: [r.probability for r in scored.where(F.col("readmitted") == again).collect()] for again in (True, False)}
    assert all(0 <= p <= 1 for some in chances.values() for p in some)
    if min(map(len, chances.values())) >= 100:
        pairs = [(yes > no) + (yes == no) / 2 for yes in chances[True] for no in chances[False]]
        assert sum(pairs) / len(pairs) >= 0.85


def _histories(spark, extra=()):
    """Made-up patients: ten admitted every 20 days and ten every 150, from 2022 to March 2024."""
    rows = [(p, 1, int((dt.date(2022, 1, 1) + dt.timedelta(days=p + n)).strftime("%Y%m%d")), "IPD")
            for p in range(20) for n in range(0, 800, 20 if p < 10 else 150)]
    return spark.createDataFrame([*rows, *extra], VISITS)


def _chances(spark, visits):
    patients = spark.createDataFrame([(1, 50), (2, None)], "patient_id long, age int")
    rows = R.admissions(visits, patients).checkpoint()
    return {(r.patient_id, r.visit_date_id): r.probability for r in R.score(R.fit(rows, START), rows, START).collect()}


def test_later_and_repeated_visits_change_no_score(spark):
    plain = _histories(spark)
    before = _chances(spark, plain)
    later = [(3, 2, 20240601, "IPD"), (3, 2, 20240602, "OPD"), (None, 1, 20230101, "IPD"), (4, 1, 20230230, "IPD"), (4, 1, None, "IPD")]
    after = _chances(spark, _histories(spark, later).unionByName(plain))
    assert len(before) == 40 and {k: after[k] for k in before} == pytest.approx(before)
    assert min(p for (who, _), p in before.items() if who < 10) > max(p for (who, _), p in before.items() if who >= 10)


def test_nothing_to_learn_from(spark):
    assert _chances(spark, spark.createDataFrame([(1, 1, 20240105, "IPD")], VISITS)) == {(1, 20240105): 0.5}
    assert _chances(spark, spark.createDataFrame([], VISITS)) == {}
