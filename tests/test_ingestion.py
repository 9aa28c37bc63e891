"""Upload cleaning, validation and ingestion."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinicflow.functions.dates import parse_upload_date
from clinicflow.functions.text import canonicalize, normalize_text
from clinicflow.operators import ingest as I
from clinicflow.operators.validation import coerce_and_default, validate_rows
from clinicflow.plans import ingestion as P
from clinicflow.sources.uploads import UPLOAD_COLUMNS, UPLOAD_KEY, read_upload_table
from clinicflow.sources.warehouse import Warehouse
from tests.ingest_model import resolve_in_order

UPLOAD_SCHEMA = "source_file string, line_no long, copy int, " + ", ".join(f"{c} string" for c in UPLOAD_COLUMNS)

# A made-up valid upload row for the tests; each case overrides some of its values.
GOOD = dict(patient_name="Asha Rao", age="45", gender="Female", phone="+91-0123456789", email="a@example.test",
            address="1 Lane", city="Town", state="Statea", pincode="123456", doctor_name="Dr. A B",
            specialization="Cardiology", hospital_name="City Hospital", hospital_type="Private",
            hospital_state="Statea", visit_type="OPD", visit_date="2024-05-15", total_cost="2500",
            payment_method="Cash", diagnosis="Fever", disease_name="", visit_duration_minutes="",
            consultation_fee="", beds_count="")


def frame(spark, rows):
    data = []
    for i, r in enumerate(rows):
        full = {**GOOD, **r}
        data.append(tuple([full.get("source_file", "f.csv"), full.get("line_no", i + 2), full.get("copy", 1)]
                          + [full[c] for c in UPLOAD_COLUMNS]))
    return spark.createDataFrame(data, UPLOAD_SCHEMA)


def test_dates(spark):
    cases = {"2024-5-3": dt.date(2024, 5, 3), "5/3/2024": dt.date(2024, 3, 5), " 15-05-2024\t": dt.date(2024, 5, 15),
             "2024/05/15": dt.date(2024, 5, 15), "31-02-2024": None, "05/15/2024": None, "15-05-24": None,
             "20240515": None, "0000-01-01": None, "2024-05-15 00:00:00": None, "": None, "N/A": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_upload_date(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_normalize_and_enums(spark):
    df = spark.createDataFrame([(" follow-UP ", "upi", "\tmale "), (None, "Cheque", "M")],
                               "visit_type string, payment_method string, gender string")
    n = normalize_text(df, df.columns).collect()
    assert n[1].visit_type == "" and n[0].gender == "male"
    c = canonicalize(df).collect()
    assert (c[0].visit_type, c[0].payment_method, c[0].gender) == ("Follow-up", "UPI", "Male")
    assert (c[1].visit_type, c[1].payment_method, c[1].gender) == (None, None, None)
    twice = normalize_text(normalize_text(df, df.columns), df.columns).collect()
    assert twice == n


def test_coercion(spark):
    df = frame(spark, [
        dict(age="45.7", total_cost="12.345", consultation_fee="0", beds_count="", visit_duration_minutes="0"),
        dict(age="-3", total_cost="-5", hospital_type="", hospital_state="", specialization=""),
        dict(age="abc", total_cost="2,500", hospital_type="govt", consultation_fee="750.5", beds_count="20.9"),
        dict(total_cost="123456789"), dict(total_cost="1e3"), dict(total_cost="NaN"),
    ])
    rows = coerce_and_default(df).orderBy("line_no").collect()
    assert (rows[0].age, rows[0].total_cost, rows[0].consultation_fee, rows[0].beds_count,
            rows[0].visit_duration_minutes) == (45, Decimal("12.35"), Decimal("500.00"), 100, None)
    assert (rows[1].age, rows[1].total_cost, rows[1].hospital_type, rows[1].hospital_state,
            rows[1].specialization) == (-3, Decimal("-5.00"), "Private", "Statea", "General Medicine")
    assert (rows[2].age, rows[2].total_cost, rows[2].hospital_type, rows[2].consultation_fee,
            rows[2].beds_count) == (None, None, None, Decimal("750.50"), 20)
    assert rows[3].total_cost is None and rows[4].total_cost is None and rows[5].total_cost is None


def test_validation_order(spark):
    df = frame(spark, [
        dict(gender="x", visit_date="bad"),
        dict(visit_type="Follow up"),
        dict(payment_method="Cheque"),
        dict(total_cost="  "),
        dict(total_cost="abc"),
        dict(visit_date="31-02-2024"),
        dict(age="4x", phone="1" * 30),
        dict(phone="1" * 30),
        dict(hospital_type="Clinic"),
        dict(beds_count="many"),
        dict(total_cost="-5", age="-3"),
        dict(gender=" female ", visit_type=" follow-UP ", payment_method="upi"),
    ])
    got = [r.error_message for r in validate_rows(df).orderBy("line_no").collect()]
    assert got == [
        "Invalid gender; must be Male, Female, or Other",
        "Invalid visit_type; must be OPD/Emergency/IPD/Follow-up",
        "Invalid payment_method; must be Cash/Insurance/Card/UPI",
        "total_cost is required",
        "Invalid total_cost: abc",
        "Invalid visit_date: 31-02-2024",
        "Invalid age: 4x",
        "Invalid phone: " + "1" * 30,
        "Invalid hospital_type: Clinic",
        "Invalid beds_count: many",
        None,
        None,
    ]


def test_created_rows_are_appended(spark, sf001, tmp_path, monkeypatch):
    """What the jobs write is read back: one row for each new id, and facts for all valid rows."""
    monkeypatch.setattr(P, "new_work_dir", lambda spark, name: str(tmp_path))
    for job, table, key in ((P.resolve_patients, "patient_registry", "patient_id"), (P.resolve_hospitals, "hospital_registry", "hospital_id"),
                            (P.resolve_doctors, "doctor_registry", "doctor_id"), (P.resolve_diseases, "disease_catalog", "disease_id")):
        created = [r[key] for r in job(spark, sf001).where("created").select(key).collect()]
        written = [r[key] for r in spark.read.parquet(f"{tmp_path}/{table}").select(key).collect()]
        assert created and sorted(created) == sorted(written), table
    facts = P.load_visit_facts(spark, sf001).select("visit_id", "patient_id", "total_cost").collect()
    assert sorted(facts) == sorted(spark.read.parquet(f"{tmp_path}/visit_facts").select("visit_id", "patient_id", "total_cost").collect())
    days = P.ensure_dates(spark, sf001).select("date_id").collect()
    assert sorted(days) == sorted(spark.read.parquet(f"{tmp_path}/date_dimension").select("date_id").collect())


def test_jobs_status(spark):
    df = frame(spark, [dict(source_file="a.csv", gender="x"), dict(source_file="a.csv", gender="y"),
                       dict(source_file="b.CSV"), dict(source_file="b.CSV", gender="z"),
                       dict(source_file="c.txt")])
    jobs = I.number_jobs(df)
    staged = I.stage_rows(I.checked_rows(df), jobs)
    extra = spark.createDataFrame([(9, "empty.csv", 1)], "job_id long, source_file string, copy int")
    got = {r.source_file: (r.job_id, r.total_records, r.status)
           for r in I.summarize_jobs(staged, jobs.unionByName(extra)).collect()}
    assert got == {"a.csv": (1, 2, "FAILED"), "b.CSV": (2, 2, "COMPLETED"), "empty.csv": (9, 0, "COMPLETED")}


def test_payload_keeps_nulls(spark):
    df = frame(spark, [dict(diagnosis="  ", disease_name=None)])
    staged = I.stage_rows(I.checked_rows(df), I.number_jobs(df)).first()
    import json
    payload = json.loads(staged.raw_payload)
    assert set(payload) == set(UPLOAD_COLUMNS)
    assert payload["diagnosis"] is None and payload["disease_name"] is None and payload["age"] == "45"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_resolution_matches_row_model(spark, request, folder):
    root = request.getfixturevalue(folder)
    wh = Warehouse.from_inputs(spark, root)
    uploads = read_upload_table(spark, root)
    result = I.ingest(wh, uploads)
    got = {(r.source_file, r.line_no, r.copy): (r.patient_id, r.patient_created, r.hospital_id, r.hospital_created,
                                                 r.doctor_id, r.doctor_created, r.disease_id, r.disease_created)
           for r in result.resolved.collect()}
    valid = (I.checked_rows(uploads).where(F.col("error_message").isNull())
             .orderBy(*UPLOAD_KEY).collect())
    want = resolve_in_order(
        [r.asDict() for r in valid],
        [r.asDict() for r in wh.patients.select("patient_id", "phone", "email").collect()],
        [r.asDict() for r in wh.hospitals.select("hospital_id", "hospital_name", "state").collect()],
        [r.asDict() for r in wh.doctors.select("doctor_id", "doctor_name", "hospital_id").collect()],
        [r.asDict() for r in wh.diseases.select("disease_id", "disease_name").collect()])
    assert got == want
    facts = result.facts.orderBy("visit_id").collect()
    base = wh.visits_raw.agg(F.max("visit_id")).first()[0]
    assert [f.visit_id for f in facts] == list(range(base + 1, base + 1 + len(valid)))
    summary = result.summary.collect()
    assert sum(s.success_count for s in summary) == len(facts)
    assert all(s.success_count + s.failure_count == s.total_records for s in summary)
