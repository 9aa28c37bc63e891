"""Patients hidden in groups: the groups' laws by brute force, and what the release may show."""

from collections import defaultdict

import pytest

from clinicflow.operators.anonymity import hide_patients, release_visits
from clinicflow.plans.protection import anonymize_visits

PATIENTS = "patient_id long, age int, gender string, state string"


def _check(hidden, patients, least=5):
    """Every patient once, in a group that shows what it should and that no cut could divide."""
    traits = {p: (-1 if age is None else age, gender or "Unknown", state or "Unknown") for p, age, gender, state in patients}
    assert sorted(r.patient_id for r in hidden) == sorted(traits)
    groups = defaultdict(list)
    for r in hidden:
        groups[tuple(r)[1:]].append(traits[r.patient_id])
    for (low, high, gender, state, size), members in groups.items():
        ages = [a for a, _, _ in members if a >= 0]
        assert (low, high) == (min(ages, default=None), max(ages, default=None)) and len(members) == size >= least
        for at, shown in ((1, gender), (2, state)):
            values = {m[at] for m in members}
            assert shown == (values.pop() if len(values) == 1 else None)
        cuts = [sum(m[0] <= limit for m in members) for limit in {m[0] for m in members}]
        cuts += [sum(m[at] == v for m in members) for at in (1, 2) for v in {m[at] for m in members}]
        assert all(min(n, size - n) < least for n in cuts)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_no_group_is_small_or_divisible(spark, request, folder):
    root = request.getfixturevalue(folder)
    seen = spark.read.parquet(f"{root}/visit_facts.parquet").select("patient_id")
    patients = spark.read.parquet(f"{root}/patient_registry.parquet").join(seen, "patient_id", "left_semi")
    _check(anonymize_visits(spark, root).collect(), patients.select("patient_id", "age", "gender", "state").distinct().collect())


def test_missing_traits(spark):
    rows = [(i, [None, 30, 70][i % 3], [None, "F"][i % 2], [None, "Unknown", "North"][i // 20]) for i in range(60)]
    _check(hide_patients(spark.createDataFrame(rows, PATIENTS)).collect(), rows)


def test_too_few_patients(spark):
    four = spark.createDataFrame([(i, 30, "F", "North") for i in range(4)], PATIENTS)
    assert hide_patients(four).isEmpty() and hide_patients(four.limit(0)).isEmpty()


def test_release_shows_each_visit_once_and_no_ids(spark):
    hidden = hide_patients(spark.createDataFrame([(i, 30 + i, "F", "North") for i in range(5)], PATIENTS))
    visits = spark.createDataFrame([(1, 0, 7, "OPD", 5, 20240131), (1, 0, 7, "OPD", 5, 20240131), (2, 99, 7, "OPD", 5, 20240131)],
                                   "visit_id long, patient_id long, disease_id long, visit_type string, total_cost int, visit_date_id int")
    [row] = release_visits(visits, hidden).collect()
    assert {k: str(v) for k, v in row.asDict().items()} == {
        "age_from": "30", "age_to": "34", "gender": "F", "state": "North", "disease_id": "7", "visit_type": "OPD", "total_cost": "5", "month": "2024-01-01"}
