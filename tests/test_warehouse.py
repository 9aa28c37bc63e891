"""Warehouse maintenance: schema checks, references, appends, catalog merge, storage round trip."""

import pytest
from pyspark.sql import functions as F

from clinicflow.operators import appends as A
from clinicflow.operators import quality as Q
from clinicflow.operators.keys import assign_keys, assign_positions
from clinicflow.plans import warehouse as P
from clinicflow.sources.warehouse import Warehouse
from tests.compare import assert_same, duck


@pytest.mark.parametrize("job,sql", [(P.check_foreign_keys, P.CHECK_FOREIGN_KEYS_SQL),
                                     (P.check_constraints, P.CHECK_CONSTRAINTS_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_checks_match_sql(spark, request, folder, job, sql):
    root = request.getfixturevalue(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_roundtrip_is_exact(spark, odd):
    rows = P.warehouse_roundtrip(spark, odd).collect()
    assert len(rows) == 8 and all(r.matches for r in rows)


def test_same_rows_counts_repeats(spark):
    rows = [(1, "a"), (1, "a"), (None, "b"), (2, None)]
    frames = [spark.createDataFrame(r, "x int, y string") for r in (rows, rows[::-1], rows[1:], rows[1:] + [(2, None)])]
    assert [P.same_rows(frames[0], f) for f in frames] == [True, True, False, False]
    assert not P.same_rows(frames[2], frames[0])


def test_load_refuses_schema_mismatch(spark, sf001, tmp_path):
    wh = Warehouse.from_inputs(spark, sf001)
    root = str(tmp_path / "wh")
    wh.save(root)
    wh.diseases.select(F.col("disease_id").cast("string").alias("disease_id"), "disease_name") \
        .write.mode("overwrite").parquet(f"{root}/disease_catalog")
    with pytest.raises(ValueError):
        Warehouse.load(spark, root)


def test_positions_ignore_partitioning(spark):
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") * 7919 % 5000).alias("k"))
    a = {r.id: r.pos for r in assign_positions(df, ["k"], "pos").collect()}
    b = {r.id: r.pos for r in assign_positions(df.repartition(13), ["k"], "pos").collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))
    ordered = sorted(a, key=lambda i: (i * 7919) % 5000)
    assert [a[i] for i in ordered] == list(range(1, 5001))
    existing = spark.createDataFrame([(41,), (7,)], "id long")
    keyed = assign_keys(df.limit(3).select("k"), ["k"], existing, "id")
    assert sorted(r.id for r in keyed.collect()) == [42, 43, 44]


def test_append_patients_rules(spark):
    cols = "source_file string, copy int, line_no long, patient_name string, age string, gender string, " \
           "phone string, email string, address string, city string, state string, pincode string"
    # Made-up patient details for the test.
    rows = spark.createDataFrame([
        ("f", 1, 2, "A", "30", "male", "1", None, None, "c", "s", None),
        ("f", 1, 3, "", "30", "Male", None, None, None, None, None, None),
        ("f", 1, 4, "B", "x", "Male", None, None, None, None, None, None),
        ("f", 1, 5, "C", "30", "M", None, None, None, None, None, None),
        ("f", 1, 6, "D", "30", "Female", "1" * 21, None, None, None, None, None),
        ("f", 1, 7, "A", "30.9", "Other", "1", None, None, "c", "s", None),
    ], cols)
    existing = spark.createDataFrame([(10,)], "patient_id long")
    got = [(r.line_no, r.patient_id, r.age, r.gender) for r in
           A.append_patients(rows, existing, ["source_file", "copy", "line_no"]).orderBy("line_no").collect()]
    assert got == [(2, 11, 30, "Male"), (7, 12, 30, "Other")]


def test_merge_catalog_counts(spark):
    existing = spark.createDataFrame([(1, "Flu", "Viral", "Low"), (5, "Cold", "Viral", "Low")],
                                     "disease_id long, disease_name string, disease_category string, severity_level string")
    incoming = spark.createDataFrame([(1, " flu "), (2, "Malaria"), (3, "MALARIA"), (4, ""), (5, "Typhoid")],
                                     "o long, disease_name string")
    merged = {r.disease_id: (r.disease_name, r.added) for r in A.merge_catalog(existing, incoming, "o").collect()}
    assert merged == {1: ("Flu", False), 5: ("Cold", False), 6: ("Malaria", True), 7: ("Typhoid", True)}
    counts = A.merge_counts(existing, incoming).first()
    assert (counts.added, counts.skipped) == (2, 1)


def test_rows_with_missing_references_stay_in_place(spark, odd, monkeypatch):
    """Visits share few diseases, so gathering them by value would put most into one task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = P.check_foreign_keys(spark, odd)
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(Q, "FEW_VALUES", 0)
        assert sorted(found.collect()) == sorted(P.check_foreign_keys(spark, odd).collect()) != []
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
