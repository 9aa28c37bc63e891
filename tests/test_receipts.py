"""Receipts of landed upload files."""

from clinicflow.operators.receipts import EMPTY, PROCESSED, UNSUPPORTED, check_files, receipts
from clinicflow.plans.ingestion import upload_receipts
from clinicflow.sources.upload_files import csv_records
from clinicflow.sources.uploads import REQUIRED_COLUMNS

# Made-up visit rows for these tests.
GOOD = {"patient_name": '"Rao, ""Ira""\nJunior"', "age": "40", "gender": "Female", "city": "Pune", "state": "Nilamba",
        "doctor_name": "Sen", "specialization": "ENT", "hospital_name": "Hill", "hospital_type": "Private",
        "hospital_state": "Nilamba", "visit_type": "OPD", "visit_date": "2024-01-05", "total_cost": "100", "payment_method": "Cash"}
BAD = GOOD | {"gender": "x"}


def _csv(*rows, columns=REQUIRED_COLUMNS, end="\n"):
    return end.join([",".join(columns), *(",".join(r.get(c, "?") for c in columns) for r in rows)]) + end


def test_every_file_gets_its_answer(spark):
    turned = [*reversed(REQUIRED_COLUMNS), "unknown"]
    files = [
        (1, "a.csv", None, (False, EMPTY, None, None, None, None)),
        (2, "a.txt", "", (False, EMPTY, None, None, None, None)),
        (3, "a.xlsx", "x", (False, UNSUPPORTED, None, None, None, None)),
        (4, None, "x", (False, UNSUPPORTED, None, None, None, None)),
        (5, "a.csv", _csv(GOOD, columns=["Age", *(c for c in REQUIRED_COLUMNS if c != "age")]),
         (False, "Missing required columns: age", None, None, None, None)),
        (6, "a.csv", _csv(), (True, PROCESSED, 0, 0, 0, "COMPLETED")),
        (7, "A.CSV", "\ufeff" + _csv(GOOD, BAD, end="\r\n\r\n"), (True, PROCESSED, 2, 1, 1, "COMPLETED")),
        (8, "a.csv", _csv(BAD, columns=turned), (True, PROCESSED, 1, 0, 1, "FAILED")),
        (10, "a.csv", _csv(GOOD | {"city": "Pune\rEast", "hospital_name": '"Hill\rTop"'}, GOOD, end="\r\n"), (True, PROCESSED, 2, 2, 0, "COMPLETED")),
        (9, "a.csv", _csv(GOOD | {"patient_name": "x" * 200_000}), (True, PROCESSED, 1, 0, 1, "FAILED")),
    ]
    checked = check_files(spark.createDataFrame([f[:3] for f in files], "file_id long, file_name string, content string"))
    assert {r["file_id"]: tuple(r)[1:] for r in receipts(checked).collect()} == {f[0]: f[3] for f in files}
    failed = checked.where("error_message is not null and file_id = 8").first()
    assert failed["error_message"].startswith("Invalid gender") and '"city":"Pune"' in failed["raw_payload"]


def test_one_answer_per_landed_file(spark, odd):
    answers = upload_receipts(spark, odd)
    assert answers.count() == spark.read.parquet(f"{odd}/landed_files.parquet").count()
    assert answers.where("accepted and success_count > 0").count() > 0


def test_only_line_feeds_end_lines():
    assert list(csv_records('a,b\r\n1\r2,"x\r\ny\rz"\n\n3,\r')) == [(1, ["a", "b"]), (2, ["1\r2", "x\r\ny\rz"]), (4, ["3", "\r"])]
