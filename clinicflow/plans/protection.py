"""Data-protection jobs: request quota audits, personal-data encryption and anonymous releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.functions import crypto as C
from clinicflow.operators import quota as Q
from clinicflow.operators.anonymity import hide_patients, release_visits
from clinicflow.session import new_work_dir
from clinicflow.sources.warehouse import read_input


def _log(spark, root):
    return read_input(spark, root, "request_log")


def classify_requests(spark: SparkSession, root: str) -> DataFrame:
    return Q.classify_requests(Q.distinct_events(_log(spark, root))).select(
        "event_id", "rule", "quota_limit", "window_minutes")


def quota_audit(spark: SparkSession, root: str) -> DataFrame:
    return Q.audit_quota(_log(spark, root))


def quota_user_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.quota_summary(_log(spark, root))


def encrypt_patients(spark: SparkSession, root: str, key_path: str) -> DataFrame:
    """Encrypt the patients' personal columns and write the encrypted table.

    The key file is the caller's and stays apart from the encrypted table.
    """
    out = new_work_dir(spark, "patients-encrypted")
    patients = read_input(spark, root, "patient_registry").select("patient_id", *C.PII_COLUMNS)
    encrypted = C.encrypt_columns(patients, C.PII_COLUMNS, C.read_key(spark, key_path))
    encrypted.write.parquet(f"{out}/patient_registry")
    return spark.read.parquet(f"{out}/patient_registry")


def anonymize_visits(spark: SparkSession, root: str) -> DataFrame:
    """Write the visits for research, every patient hidden among at least five, and return the internal groups.

    The groups still hold patient ids, so they are kept apart from the release.
    """
    out = new_work_dir(spark, "anonymous-visits")
    visits = read_input(spark, root, "visit_facts")
    seen = read_input(spark, root, "patient_registry").join(visits.select("patient_id"), "patient_id", "left_semi")
    hidden = hide_patients(seen).checkpoint()
    release_visits(visits, hidden).write.parquet(f"{out}/release")
    return hidden


CLASSIFY_REQUESTS_SQL = """
SELECT DISTINCT event_id,
  CASE WHEN contains(endpoint, '/api/auth/') THEN 'auth' WHEN contains(endpoint, 'export') THEN 'export'
       WHEN contains(endpoint, '/api/ml/') THEN 'ml'
       WHEN contains(endpoint, '/upload') OR contains(endpoint, 'ingestion') THEN 'upload' ELSE 'default' END AS rule,
  CASE WHEN contains(endpoint, '/api/auth/') THEN 5 WHEN contains(endpoint, 'export') THEN 10
       WHEN contains(endpoint, '/api/ml/') THEN 20
       WHEN contains(endpoint, '/upload') OR contains(endpoint, 'ingestion') THEN 5 ELSE 100 END AS quota_limit,
  CASE WHEN contains(endpoint, '/api/auth/') THEN 15 WHEN contains(endpoint, 'export') THEN 60
       WHEN contains(endpoint, '/api/ml/') THEN 60
       WHEN contains(endpoint, '/upload') OR contains(endpoint, 'ingestion') THEN 60 ELSE 15 END AS window_minutes
FROM request_log
"""

# Quota decisions by a recursive walk over each client-endpoint's requests in time order.
QUOTA_AUDIT_SQL = f"""
WITH RECURSIVE e AS (
  SELECT c.*, COALESCE(CAST(r.user_id AS VARCHAR), r.ip_address) AS client, r.endpoint, epoch_us(r.ts) AS t
  FROM ({CLASSIFY_REQUESTS_SQL}) c JOIN (SELECT DISTINCT ON (event_id) * FROM request_log) r USING (event_id)),
o AS (SELECT *, row_number() OVER (PARTITION BY client, endpoint ORDER BY t, event_id) AS i FROM e WHERE client IS NOT NULL),
walk AS (
  SELECT client, endpoint, i, event_id, t AS ws, 1 AS used, true AS allowed, quota_limit - 1 AS remaining,
         quota_limit, window_minutes
  FROM o WHERE i = 1
  UNION ALL
  SELECT o.client, o.endpoint, o.i, o.event_id,
         CASE WHEN o.t > w.ws + CAST(o.window_minutes AS BIGINT) * 60000000 THEN o.t ELSE w.ws END,
         CASE WHEN o.t > w.ws + CAST(o.window_minutes AS BIGINT) * 60000000 THEN 1
              WHEN w.used < o.quota_limit THEN w.used + 1 ELSE w.used END,
         o.t > w.ws + CAST(o.window_minutes AS BIGINT) * 60000000 OR w.used < o.quota_limit,
         CASE WHEN o.t > w.ws + CAST(o.window_minutes AS BIGINT) * 60000000 THEN o.quota_limit - 1
              WHEN w.used < o.quota_limit THEN o.quota_limit - w.used - 1 ELSE 0 END,
         o.quota_limit, o.window_minutes
  FROM walk w JOIN o ON o.client = w.client AND o.endpoint = w.endpoint AND o.i = w.i + 1)
SELECT event_id, client, endpoint, allowed, CAST(remaining AS INTEGER) AS remaining FROM walk
UNION ALL
SELECT event_id, client, endpoint, true, CAST(quota_limit - 1 AS INTEGER) FROM e WHERE client IS NULL
"""

QUOTA_USER_SUMMARY_SQL = f"""
WITH a AS ({QUOTA_AUDIT_SQL}),
e AS (SELECT DISTINCT ON (event_id) event_id, ts FROM request_log),
c AS ({CLASSIFY_REQUESTS_SQL})
SELECT a.client, a.endpoint, any_value(c.rule) AS rule, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE a.allowed) AS allowed_count, COUNT(*) FILTER (WHERE NOT a.allowed) AS denied_count,
       min(e.ts) AS first_ts, max(e.ts) AS last_ts
FROM a JOIN e USING (event_id) JOIN c USING (event_id) GROUP BY a.client, a.endpoint
"""
