"""Epidemiology reports against their SQL statements and small cases worked out by hand."""

import datetime as dt

import pytest

from clinicflow.operators import epidemiology as E
from clinicflow.plans import epidemiology as P
from tests.compare import assert_same, duck


@pytest.mark.parametrize("job,sql", [(P.comorbidities, P.COMORBIDITIES_SQL), (P.disease_outbreaks, P.DISEASE_OUTBREAKS_SQL)],
                         ids=["comorbidities", "disease_outbreaks"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_lift_of_shared_diseases(spark):
    # Four patients: two with both diseases, one with the first alone, one with the third alone.
    rows = [(1, 1), (1, 2), (1, 2), (2, 1), (2, 2), (3, 1), (4, 3), (4, None), (None, 3), (5, 99)]
    visits = spark.createDataFrame(rows, "patient_id long, disease_id long")
    diseases = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "disease_id long, disease_name string")
    assert [tuple(r) for r in E.comorbidities(visits, diseases).collect()] == [(1, 2, "a", "b", 3, 2, 2, 2 * 4 / (3 * 2))]


def _outbreaks(spark, weekly_cases):
    """Alerts by week, for made-up case counts in the weeks from 1 January 2024, a Monday."""
    first, rows, patient = dt.date(2024, 1, 1), [], 0
    for week, n in enumerate(weekly_cases):
        for _ in range(n):
            patient += 1
            rows += [(patient, 1, int((first + dt.timedelta(days=7 * week + d)).strftime("%Y%m%d"))) for d in (0, 6)]
    visits = spark.createDataFrame([*rows, (1, 1, 20240230), (1, 1, None)], "patient_id long, disease_id long, visit_date_id int")
    patients = spark.createDataFrame([(p + 1, "North") for p in range(patient)], "patient_id long, state string")
    diseases = spark.createDataFrame([(1, "flu")], "disease_id long, disease_name string")
    out = E.disease_outbreaks(visits, patients, diseases).orderBy("week").collect()
    return [(r.case_count, r.baseline_mean, r.alert) for r in out]


def test_an_alert_must_exceed_three_deviations(spark):
    # Mean 2 and deviation 2: eight cases equal the limit, nine exceed it.
    quiet = [4, 0, 4, 0, 4, 0, 4, 0]
    assert _outbreaks(spark, [*quiet, 8])[-1] == (8, 2.0, False)
    assert _outbreaks(spark, [*quiet, 9])[-1] == (9, 2.0, True)


def test_weeks_without_a_whole_baseline_raise_no_alert(spark):
    assert _outbreaks(spark, [1, 50]) == [(1, None, False), (50, None, False)]


def test_no_visits(spark):
    visits = spark.createDataFrame([], "patient_id long, disease_id long, visit_date_id int")
    patients = spark.createDataFrame([], "patient_id long, state string")
    diseases = spark.createDataFrame([], "disease_id long, disease_name string")
    assert E.comorbidities(visits, diseases).count() == E.disease_outbreaks(visits, patients, diseases).count() == 0
