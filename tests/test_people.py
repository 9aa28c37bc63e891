"""Merging patient records against a plain union of records that share a phone or an e-mail."""

import random

from clinicflow.operators.people import merged_people, surviving_records, with_survivors
from clinicflow.plans import warehouse as P


def plain_masters(rows):
    parent = {r[0]: r[0] for r in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    seen = {}
    for i, phone, email in rows:
        for kind, value in (("phone", phone), ("email", email)):
            if value and value.strip():
                a, b = sorted((root(i), root(seen.setdefault((kind, value.strip().lower()), i))))
                parent[b] = a
    return {i: root(i) for i in parent}


def test_records_of_one_person(spark):
    # Phones and e-mails are made up for the test.
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "", " ", f"{rng.randrange(150)}", f" {rng.randrange(150)} "]),
             rng.choice([None, "", f"M{rng.randrange(150)}@x", f"m{rng.randrange(150)}@X "])) for i in range(1, 200)]
    rows += [(i, str(1000 + i), f"chain{i // 2 if i % 2 else i // 2 - 1}@x") for i in range(300, 310)]
    rows += [(i, "555", None) for i in range(400, 460)]
    patients = spark.createDataFrame(rows, "patient_id long, phone string, email string")
    visits = spark.createDataFrame([(v, rng.choice(rows)[0]) for v in range(300)] + [(7, 99_999)] * 2 + [(1000, None)],
                                   "visit_id long, patient_id long")
    want = plain_masters(rows)
    survivors = surviving_records(patients).checkpoint()
    assert {r.patient_id: r.master_id for r in survivors.collect()} == want
    got = merged_people(patients, visits, survivors).collect()
    distinct = {(r.visit_id, r.patient_id) for r in visits.collect()}
    for r in got:
        person = {i for i, m in want.items() if m == r.master_id}
        assert r.record_count == len(person)
        assert r.visit_count == sum(p in person for _, p in distinct)
    moved = with_survivors(visits, survivors)
    assert moved.count() == visits.count()
    assert {r.patient_id for r in moved.collect()} <= set(want.values()) | {99_999, None}


def test_merge_keeps_every_record(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(P, "new_work_dir", lambda spark, name: str(tmp_path))
    got = P.merge_duplicate_patients(spark, odd)
    assert got.count() == spark.read.parquet(f"{odd}/patient_registry.parquet").count()
    assert got.where("master_id > patient_id").isEmpty()
    people = {r.master_id for r in got.collect()}
    written = spark.read.parquet(f"{tmp_path}/visit_facts").select("visit_id", "patient_id").collect()
    before = {r.visit_id for r in spark.read.parquet(f"{odd}/visit_facts.parquet").collect()}
    assert len(written) == len(before) and {r.visit_id for r in written} == before
    assert sorted(r.patient_id for r in spark.read.parquet(f"{tmp_path}/patient_registry").collect()) == sorted(people)
