"""Warehouse maintenance jobs: storage round trip, schema checks, appends and catalog merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators import appends as A
from clinicflow.operators import quality as Q
from clinicflow.operators.keys import assign_positions
from clinicflow.operators.people import merged_people, surviving_records, with_survivors
from clinicflow.session import new_work_dir
from clinicflow.sources.uploads import ROW_KEY, UPLOAD_KEY, read_upload_table
from clinicflow.sources.warehouse import SCHEMAS, Warehouse, conform


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames hold the same rows, each equally often. Every row is shuffled once."""
    signed = a.withColumn("_n", F.lit(1)).unionByName(b.withColumn("_n", F.lit(-1)))
    return signed.groupBy(*a.columns).agg(F.sum("_n").alias("_n")).where("_n != 0").isEmpty()


def warehouse_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write the warehouse with its types, load it back and compare every table as a multiset."""
    wh = Warehouse.from_inputs(spark, root)
    out = new_work_dir(spark, "warehouse-roundtrip")
    wh.save(out)
    loaded = Warehouse.load(spark, out)
    written = {n: conform(df, n) for n, df in wh.tables().items()}
    back = loaded.tables()
    rows = []
    for name in SCHEMAS:
        a = written[name]
        b = back[name].drop("visit_year") if name == "visit_facts" else back[name]
        same_schema = a.schema.simpleString() == b.schema.simpleString()
        rows.append((name, a.count(), same_schema and same_rows(a, b)))
    return spark.createDataFrame(rows, "table_name string, row_count long, matches boolean")


def _tables(spark, root):
    wh = Warehouse.from_inputs(spark, root)
    return {n: df for n, df in wh.tables().items() if n != "date_dimension"}


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_constraints(_tables(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphans(_tables(spark, root))


def append_upload_patients(spark: SparkSession, root: str) -> DataFrame:
    """Add every upload row's patient form as a new patient, write them, return the added rows."""
    wh = Warehouse.from_inputs(spark, root)
    added = A.append_patients(read_upload_table(spark, root), wh.patients, UPLOAD_KEY, ROW_KEY)
    path = new_work_dir(spark, "patients-appended") + "/patient_registry"
    conform(added.withColumn("created_at", F.current_timestamp()), "patient_registry").write.parquet(path)
    return added


def merge_upload_diseases(spark: SparkSession, root: str) -> DataFrame:
    """Merge the disease names of all uploads into the catalog.

    The merged catalog is written, and beside it how many names were added and skipped.
    """
    wh = Warehouse.from_inputs(spark, root)
    uploads = assign_positions(read_upload_table(spark, root).select(*UPLOAD_KEY, "disease_name"),
                               UPLOAD_KEY, "ord")
    path = new_work_dir(spark, "catalog-merged")
    A.merge_catalog(wh.diseases, uploads, "ord").write.parquet(f"{path}/disease_catalog")
    A.merge_counts(wh.diseases, uploads).write.parquet(f"{path}/counts")
    return spark.read.parquet(f"{path}/disease_catalog")


def merge_duplicate_patients(spark: SparkSession, root: str) -> DataFrame:
    """Merge patient records that share a phone or an e-mail.

    Writes the registry with one record per person and each visit once, under the surviving record.
    """
    wh = Warehouse.from_inputs(spark, root)
    path = new_work_dir(spark, "patients-merged")
    survivors = surviving_records(wh.patients).checkpoint()
    wh.patients.join(survivors.where("patient_id = master_id"), "patient_id", "left_semi").write.parquet(f"{path}/patient_registry")
    with_survivors(wh.visits, survivors).write.parquet(f"{path}/visit_facts")
    return merged_people(wh.patients, wh.visits_raw, survivors)


CHECK_FOREIGN_KEYS_SQL = """
WITH v AS (SELECT DISTINCT visit_id, patient_id, doctor_id, hospital_id, disease_id, treatment_id,
                  medication_id, visit_date_id FROM visit_facts)
SELECT DISTINCT * FROM (
  SELECT 'visit_facts' AS table_name, visit_id AS id, 'patient_id' AS column_name, patient_id AS missing_value
  FROM v WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patient_registry)
  UNION ALL SELECT 'visit_facts', visit_id, 'doctor_id', doctor_id FROM v
  WHERE doctor_id IS NOT NULL AND doctor_id NOT IN (SELECT doctor_id FROM doctor_registry)
  UNION ALL SELECT 'visit_facts', visit_id, 'hospital_id', hospital_id FROM v
  WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM hospital_registry)
  UNION ALL SELECT 'visit_facts', visit_id, 'disease_id', disease_id FROM v
  WHERE disease_id IS NOT NULL AND disease_id NOT IN (SELECT disease_id FROM disease_catalog)
  UNION ALL SELECT 'visit_facts', visit_id, 'treatment_id', treatment_id FROM v
  WHERE treatment_id IS NOT NULL AND treatment_id NOT IN (SELECT treatment_id FROM treatment_catalog)
  UNION ALL SELECT 'visit_facts', visit_id, 'medication_id', medication_id FROM v
  WHERE medication_id IS NOT NULL AND medication_id NOT IN (SELECT medication_id FROM medication_catalog)
  UNION ALL SELECT 'visit_facts', visit_id, 'visit_date_id', visit_date_id FROM v
  WHERE visit_date_id IS NOT NULL AND (visit_date_id NOT BETWEEN 20200101 AND 20241231
        OR TRY_STRPTIME(CAST(visit_date_id AS VARCHAR), '%Y%m%d') IS NULL)
  UNION ALL SELECT 'doctor_registry', doctor_id, 'hospital_id', hospital_id FROM doctor_registry
  WHERE hospital_id IS NOT NULL AND hospital_id NOT IN (SELECT hospital_id FROM hospital_registry))
"""

CHECK_CONSTRAINTS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'patient_registry' AS table_name, patient_id AS id, c AS column_name, r AS rule FROM (
    SELECT patient_id, unnest([
      CASE WHEN patient_name IS NULL THEN {'c': 'patient_name', 'r': 'not_null'} END,
      CASE WHEN age IS NULL THEN {'c': 'age', 'r': 'not_null'} END,
      CASE WHEN gender IS NULL THEN {'c': 'gender', 'r': 'not_null'} END,
      CASE WHEN gender NOT IN ('Male', 'Female', 'Other') THEN {'c': 'gender', 'r': 'enum'} END,
      CASE WHEN length(patient_name) > 255 THEN {'c': 'patient_name', 'r': 'length'} END,
      CASE WHEN length(phone) > 20 THEN {'c': 'phone', 'r': 'length'} END,
      CASE WHEN length(email) > 255 THEN {'c': 'email', 'r': 'length'} END,
      CASE WHEN length(address) > 500 THEN {'c': 'address', 'r': 'length'} END,
      CASE WHEN length(city) > 100 THEN {'c': 'city', 'r': 'length'} END,
      CASE WHEN length(state) > 100 THEN {'c': 'state', 'r': 'length'} END,
      CASE WHEN length(pincode) > 10 THEN {'c': 'pincode', 'r': 'length'} END], recursive := true)
    FROM patient_registry) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'hospital_registry', hospital_id, c, r FROM (
    SELECT hospital_id, unnest([
      CASE WHEN hospital_name IS NULL THEN {'c': 'hospital_name', 'r': 'not_null'} END,
      CASE WHEN hospital_type IS NULL THEN {'c': 'hospital_type', 'r': 'not_null'} END,
      CASE WHEN hospital_type NOT IN ('Government', 'Private', 'Charity') THEN {'c': 'hospital_type', 'r': 'enum'} END,
      CASE WHEN length(hospital_name) > 255 THEN {'c': 'hospital_name', 'r': 'length'} END,
      CASE WHEN length(address) > 500 THEN {'c': 'address', 'r': 'length'} END,
      CASE WHEN length(city) > 100 THEN {'c': 'city', 'r': 'length'} END,
      CASE WHEN length(state) > 100 THEN {'c': 'state', 'r': 'length'} END,
      CASE WHEN length(pincode) > 10 THEN {'c': 'pincode', 'r': 'length'} END,
      CASE WHEN length(phone) > 20 THEN {'c': 'phone', 'r': 'length'} END,
      CASE WHEN length(email) > 255 THEN {'c': 'email', 'r': 'length'} END], recursive := true)
    FROM hospital_registry) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'doctor_registry', doctor_id, c, r FROM (
    SELECT doctor_id, unnest([
      CASE WHEN doctor_name IS NULL THEN {'c': 'doctor_name', 'r': 'not_null'} END,
      CASE WHEN specialization IS NULL THEN {'c': 'specialization', 'r': 'not_null'} END,
      CASE WHEN length(doctor_name) > 255 THEN {'c': 'doctor_name', 'r': 'length'} END,
      CASE WHEN length(specialization) > 255 THEN {'c': 'specialization', 'r': 'length'} END,
      CASE WHEN length(qualification) > 255 THEN {'c': 'qualification', 'r': 'length'} END,
      CASE WHEN length(phone) > 20 THEN {'c': 'phone', 'r': 'length'} END,
      CASE WHEN length(email) > 255 THEN {'c': 'email', 'r': 'length'} END], recursive := true)
    FROM doctor_registry) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'disease_catalog', disease_id, c, r FROM (
    SELECT disease_id, unnest([
      CASE WHEN disease_name IS NULL THEN {'c': 'disease_name', 'r': 'not_null'} END,
      CASE WHEN severity_level NOT IN ('Low', 'Medium', 'High', 'Critical') THEN {'c': 'severity_level', 'r': 'enum'} END,
      CASE WHEN length(disease_name) > 255 THEN {'c': 'disease_name', 'r': 'length'} END,
      CASE WHEN length(disease_category) > 100 THEN {'c': 'disease_category', 'r': 'length'} END], recursive := true)
    FROM disease_catalog) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'treatment_catalog', treatment_id, c, r FROM (
    SELECT treatment_id, unnest([
      CASE WHEN treatment_name IS NULL THEN {'c': 'treatment_name', 'r': 'not_null'} END,
      CASE WHEN length(treatment_name) > 255 THEN {'c': 'treatment_name', 'r': 'length'} END,
      CASE WHEN length(treatment_type) > 100 THEN {'c': 'treatment_type', 'r': 'length'} END], recursive := true)
    FROM treatment_catalog) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'medication_catalog', medication_id, c, r FROM (
    SELECT medication_id, unnest([
      CASE WHEN medication_name IS NULL THEN {'c': 'medication_name', 'r': 'not_null'} END,
      CASE WHEN length(medication_name) > 255 THEN {'c': 'medication_name', 'r': 'length'} END,
      CASE WHEN length(manufacturer) > 255 THEN {'c': 'manufacturer', 'r': 'length'} END,
      CASE WHEN length(category) > 100 THEN {'c': 'category', 'r': 'length'} END], recursive := true)
    FROM medication_catalog) WHERE c IS NOT NULL
  UNION ALL
  SELECT 'visit_facts', visit_id, c, r FROM (
    SELECT visit_id, unnest([
      CASE WHEN patient_id IS NULL THEN {'c': 'patient_id', 'r': 'not_null'} END,
      CASE WHEN doctor_id IS NULL THEN {'c': 'doctor_id', 'r': 'not_null'} END,
      CASE WHEN hospital_id IS NULL THEN {'c': 'hospital_id', 'r': 'not_null'} END,
      CASE WHEN visit_date_id IS NULL THEN {'c': 'visit_date_id', 'r': 'not_null'} END,
      CASE WHEN visit_type IS NULL THEN {'c': 'visit_type', 'r': 'not_null'} END,
      CASE WHEN total_cost IS NULL THEN {'c': 'total_cost', 'r': 'not_null'} END,
      CASE WHEN payment_method IS NULL THEN {'c': 'payment_method', 'r': 'not_null'} END,
      CASE WHEN visit_type NOT IN ('OPD', 'Emergency', 'IPD', 'Follow-up') THEN {'c': 'visit_type', 'r': 'enum'} END,
      CASE WHEN payment_method NOT IN ('Cash', 'Insurance', 'Card', 'UPI') THEN {'c': 'payment_method', 'r': 'enum'} END,
      CASE WHEN status NOT IN ('Completed', 'Cancelled', 'Pending') THEN {'c': 'status', 'r': 'enum'} END], recursive := true)
    FROM visit_facts) WHERE c IS NOT NULL
  UNION ALL SELECT 'patient_registry', patient_id, 'patient_id', 'unique' FROM patient_registry GROUP BY 2 HAVING COUNT(*) > 1
  UNION ALL SELECT 'hospital_registry', hospital_id, 'hospital_id', 'unique' FROM hospital_registry GROUP BY 2 HAVING COUNT(*) > 1
  UNION ALL SELECT 'doctor_registry', doctor_id, 'doctor_id', 'unique' FROM doctor_registry GROUP BY 2 HAVING COUNT(*) > 1
  UNION ALL SELECT 'disease_catalog', disease_id, 'disease_id', 'unique' FROM disease_catalog GROUP BY 2 HAVING COUNT(*) > 1
  UNION ALL SELECT 'treatment_catalog', treatment_id, 'treatment_id', 'unique' FROM treatment_catalog GROUP BY 2 HAVING COUNT(*) > 1
  UNION ALL SELECT 'medication_catalog', medication_id, 'medication_id', 'unique' FROM medication_catalog GROUP BY 2 HAVING COUNT(*) > 1
  UNION ALL SELECT 'visit_facts', visit_id, 'visit_id', 'unique' FROM visit_facts GROUP BY 2 HAVING COUNT(*) > 1
  UNION ALL SELECT 'disease_catalog', disease_id, 'disease_name', 'unique' FROM disease_catalog
  WHERE disease_name IN (SELECT disease_name FROM disease_catalog GROUP BY 1 HAVING COUNT(*) > 1))
"""
