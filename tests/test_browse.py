"""Browsing, lists, exports and catalog jobs against SQL statements and properties."""

import pytest
from pyspark.sql import functions as F

from clinicflow.operators import browse as B
from clinicflow.operators import catalog as C
from clinicflow.plans import browse as P
from clinicflow.plans import reports as PR
from clinicflow.sources.warehouse import Warehouse
from tests.compare import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (P.search_patients, P.SEARCH_PATIENTS_SQL),
    (P.patients_page, P.PATIENTS_PAGE_SQL),
    (P.visits_page, P.VISITS_PAGE_SQL),
    (P.page_totals, P.PAGE_TOTALS_SQL),
    (P.list_hospitals, P.LIST_HOSPITALS_SQL),
    (P.list_doctors, P.LIST_DOCTORS_SQL),
    (P.list_diseases, P.LIST_DISEASES_SQL),
    (P.visit_star, P.VISIT_STAR_SQL),
    (P.export_visits, P.EXPORT_VISITS_SQL),
    (P.export_disease_json, PR.DISEASE_REPORT_SQL),
    (P.priced_visits, P.PRICED_VISITS_SQL),
    (P.oncology_cohort, P.ONCOLOGY_COHORT_SQL),
    (P.hospital_daily_stats, PR.HOSPITAL_DAILY_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_visits_page_keeps_order(spark, sf001):
    rows = P.visits_page(spark, sf001).collect()
    want = rows_of_sql(duck(sf001), P.VISITS_PAGE_SQL)
    assert len(rows) == 20
    keys = [(r.visit_date, r.visit_id) for r in rows]
    assert keys == sorted(keys, reverse=True)
    assert sorted(r.visit_id for r in rows) == sorted(w[0] for w in want)


def _shuffles(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count(" Exchange ")


def test_extract_is_read_back_in_order_without_a_sort(spark, sf001):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        back = P.export_visits(spark, sf001)
        assert len(back.inputFiles()) == 8
        ids = [r.visit_id for r in back.collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(ids) > 1000 and ids == sorted(ids)
    assert _shuffles(back) == 0


def test_extract_drops_copies_where_patients_are_joined(spark, sf001):
    tables = Warehouse.from_inputs(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Both sides of four joins, and the sort: none more to drop copies of visits.
        assert _shuffles(B.export_visits(tables)) == 9
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_page_arguments_checked(spark, sf001):
    wh = Warehouse.from_inputs(spark, sf001)
    with pytest.raises(ValueError):
        B.list_patients(wh, page=0)
    with pytest.raises(ValueError):
        B.list_visits(wh, per_page=0)


def test_sample_repeats_and_is_distinct(spark, sf001):
    wh = Warehouse.from_inputs(spark, sf001)
    a = [r.patient_id for r in C.sample_n(wh.patients, "patient_id", 100, 42).collect()]
    b = [r.patient_id for r in C.sample_n(wh.patients.repartition(7), "patient_id", 100, 42).collect()]
    c = [r.patient_id for r in C.sample_n(wh.patients, "patient_id", 100, 7).collect()]
    assert sorted(a) == sorted(b)
    assert len(set(a)) == 100
    assert set(a) != set(c)
    small = C.sample_n(wh.patients.limit(10), "patient_id", 100, 42).count()
    assert small == 10


def test_cohort_falls_back_when_nothing_matches(spark):
    doctors = spark.createDataFrame([(1, "Cardiology"), (2, "Neurology")], "doctor_id long, specialization string")
    treatments = spark.createDataFrame(
        [(1, "Chemotherapy", "General"), (2, "Cast", "Ortho")],
        "treatment_id long, treatment_name string, treatment_type string")
    got = {(r.cohort, r.id) for r in C.specialty_cohort(doctors, treatments).collect()}
    # No oncology doctor: every doctor is sampled (fewer than 50); treatment 1 matches by name.
    assert got == {("doctor", 1), ("doctor", 2), ("treatment", 1)}
    none = spark.createDataFrame([(3, "Cast", "Ortho")], "treatment_id long, treatment_name string, treatment_type string")
    fb = spark.createDataFrame([(4, "Radiation Therapy", "Other"), (5, "Cast", "Ortho")],
                               "treatment_id long, treatment_name string, treatment_type string")
    assert {(r.cohort, r.id) for r in C.specialty_cohort(doctors, none).where(F.col("cohort") == "treatment").collect()} == set()
    assert {(r.cohort, r.id) for r in C.specialty_cohort(doctors, fb).where(F.col("cohort") == "treatment").collect()} == {("treatment", 4)}


def test_catalog_midpoint_and_prevalence(spark):
    visits = spark.createDataFrame(
        [(1, 10, 1, "100.00"), (2, 10, 1, "301.00"), (3, None, None, "50.00"), (4, 11, 2, "7.00")],
        "visit_id long, treatment_id long, disease_id long, total_cost string"
    ).withColumn("total_cost", F.col("total_cost").cast("decimal(10,2)"))
    treatments = spark.createDataFrame([(10, "A"), (11, "B"), (12, "C")], "treatment_id long, treatment_name string")
    diseases = spark.createDataFrame([(1, "X"), (2, "Y"), (3, "Z")], "disease_id long, disease_name string")
    got = {(r.catalog, r.id): r for r in C.catalog_attributes(visits, treatments, diseases).collect()}
    assert got[("treatment", 10)].midpoint_cost == 200
    assert got[("treatment", 12)].midpoint_cost is None
    assert got[("disease", 1)].prevalence_pct == "50.0%"
    assert got[("disease", 3)].prevalence_pct == "0.0%"
