"""Request quotas and personal-data encryption."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from clinicflow.functions import crypto as C
from clinicflow.operators import quota as Q
from clinicflow.plans import protection as P
from tests.compare import assert_same, duck

LOG_SCHEMA = "event_id long, ts timestamp, user_id long, ip_address string, endpoint string"


@pytest.mark.parametrize("job,sql", [(P.classify_requests, P.CLASSIFY_REQUESTS_SQL),
                                     (P.quota_audit, P.QUOTA_AUDIT_SQL),
                                     (P.quota_user_summary, P.QUOTA_USER_SUMMARY_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quota_matches_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_window_opens_at_first_request(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, t0 + dt.timedelta(minutes=m), 1, "10.0.0.1", "/api/auth/login") for i, m in
            enumerate([0, 1, 2, 3, 4, 5, 15, 16, 40], start=1)]
    rows.append((99, t0, None, None, "/api/auth/login"))
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    got = {r.event_id: (r.allowed, r.remaining) for r in Q.audit_quota(log).collect()}
    # 5 per 15 minutes: the window [0, 15] includes minute 15; minute 16 opens a new one.
    assert got == {1: (True, 4), 2: (True, 3), 3: (True, 2), 4: (True, 1), 5: (True, 0), 6: (False, 0),
                   7: (False, 0), 8: (True, 4), 9: (True, 4), 99: (True, 4)}


def test_client_that_never_pauses(spark):
    """Hundreds of windows in a row, with equal times, against going through the requests in order."""
    rng = random.Random(4)
    t0, rows = dt.datetime(2024, 1, 1), []
    for user, step in ((1, 300), (2, 900), (3, 2000)):
        t = 0
        for _ in range(2000):
            t += rng.choice([0, 1, step, rng.randrange(step)])
            rows.append((len(rows) * 7919 % 6007, t0 + dt.timedelta(seconds=t), user, None, "/api/auth/login"))
    want, open_ = {}, {}
    for event, ts, user, *_ in sorted(rows, key=lambda r: (r[1], r[0])):
        start, used = open_.get(user, (None, 0))
        if start is None or ts > start + dt.timedelta(minutes=15):
            start, used = ts, 0
        want[event] = (used < 5, max(4 - used, 0))
        open_[user] = start, used + 1
    got = Q.audit_quota(spark.createDataFrame(rows, LOG_SCHEMA).repartition(5))
    assert {r.event_id: (r.allowed, r.remaining) for r in got.collect()} == want
    assert Q.audit_quota(spark.createDataFrame([], LOG_SCHEMA)).count() == 0


def test_classification_is_case_sensitive(spark):
    log = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), 1, None, "/API/AUTH/login"),
                                 (2, dt.datetime(2024, 1, 1), 1, None, "/api/analytics/hospitals/export")], LOG_SCHEMA)
    got = {r.event_id: (r.rule, r.quota_limit, r.window_minutes) for r in Q.classify_requests(log).collect()}
    assert got == {1: ("default", 100, 15), 2: ("export", 10, 60)}


def test_encryption_roundtrip(spark, tmp_path):
    key_path = C.write_key_file(spark, str(tmp_path / "key"))
    other_path = C.write_key_file(spark, str(tmp_path / "other"))
    # Made-up personal data for the test.
    df = spark.createDataFrame([(1, "Ämma Rao", "+91-0123456789", None, "x" * 100), (2, None, "", "a@b.test", "ठाणे")],
                               "patient_id long, patient_name string, phone string, email string, address string")
    enc = C.encrypt_columns(df, C.PII_COLUMNS, C.read_key(spark, key_path))
    enc_rows = enc.collect()
    assert enc_rows[0].email is None and all("\n" not in r.address for r in enc_rows)
    again = C.encrypt_columns(df, C.PII_COLUMNS, C.read_key(spark, key_path)).collect()
    assert enc_rows[0].patient_name != again[0].patient_name
    back = C.decrypt_columns(enc, C.PII_COLUMNS, C.read_key(spark, key_path)).orderBy("patient_id").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in df.orderBy("patient_id").collect()]
    wrong = C.decrypt_columns(enc, C.PII_COLUMNS, C.read_key(spark, other_path)).collect()
    assert all(r.patient_name is None and r.address is None for r in wrong)
    plan = enc._jdf.queryExecution().toString()
    raw = open(key_path).read()
    assert raw not in plan


@pytest.mark.parametrize("text", ["", "\n \n", "c2hvcnQ=", "not base64 at all!"])
def test_key_file_must_hold_a_key(spark, tmp_path, text):
    (tmp_path / "key").write_text(text)
    with pytest.raises(ValueError, match="32 bytes"):
        C.read_key(spark, str(tmp_path / "key"))


def test_encrypt_job_writes_table(spark, sf001, tmp_path):
    out = P.encrypt_patients(spark, sf001, C.write_key_file(spark, str(tmp_path / "key")))
    src = spark.read.parquet(os.path.join(sf001, "patient_registry.parquet"))
    assert out.count() == src.count()
    same = out.alias("e").join(src.alias("s"), "patient_id").where(F.col("e.phone") == F.col("s.phone"))
    assert same.count() == 0
    assert out.where(F.col("phone").isNotNull() & ~F.col("phone").rlike("^[A-Za-z0-9+/]+=*$")).count() == 0
