"""Number conversion, the column contract and line numbers of uploads."""

import decimal

import pytest
from pyspark.sql import functions as F

from clinicflow.functions.numbers import money, truncated_int
from clinicflow.sources.upload_files import parse_csv, stream_upload_files
from clinicflow.sources.uploads import REQUIRED_COLUMNS, UPLOAD_COLUMNS, UploadRefused, read_upload_table
from clinicflow.streaming import ingest
from clinicflow.streaming.common import run_available


def test_long_fractions_are_not_rounded_twice(spark):
    texts = ["45.99999999999", "1.00499999999999", "1.005", "-2.675", ".5", "45.", "-0.9", "+7", "abc", "1e3", "", None, "2,500"]
    got = (spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
           .select(truncated_int(F.col("t")).alias("n"), money(F.col("t")).alias("m")).collect())
    cents = [None if m is None else decimal.Decimal(m) for m in
             ["46.00", "1.00", "1.01", "-2.68", "0.50", "45.00", "-0.90", "7.00", None, None, None, None, None]]
    assert [r["n"] for r in got] == [45, 1, 1, -2, 0, 45, 0, 7, None, None, None, None, None]
    assert [r["m"] for r in got] == cents


def test_upload_table_lacking_columns(spark, tmp_path):
    def table(columns):
        path = tmp_path / str(len(columns))
        spark.createDataFrame([("f.csv", 2, *columns)], ["source_file", "line_no", *columns]).write.parquet(f"{path}/visit_uploads.parquet")
        return read_upload_table(spark, str(path))

    row = table(REQUIRED_COLUMNS).first()
    assert row["beds_count"] is None and row["city"] == "city" and row["copy"] == 1
    with pytest.raises(UploadRefused, match="^Missing required columns: patient_name, age$"):
        table([c for c in UPLOAD_COLUMNS if c not in ("age", "patient_name")])


def test_a_row_is_one_line_however_many_its_cells_span():
    _, rows, lines = parse_csv(b'a,b\n1,"x\ny"\n2,z\n\n3,w\n')
    assert [r[0] for r in rows] == ["1", "2", "3"] and lines == [2, 3, 5]


def test_stream_takes_small_files_together(spark, tmp_path, monkeypatch):
    for i in range(300):
        (tmp_path / "landing" / str(i)).mkdir(parents=True)
        (tmp_path / "landing" / str(i) / "a.csv").write_text("made up")
    batches = []
    monkeypatch.setattr(ingest, "ingest_batch", lambda spark, files, *_: batches.append(files.count()))
    ingest.run_ingest_stream(spark, str(tmp_path / "landing"), None, str(tmp_path), str(tmp_path / "all"))
    assert batches == [300]
    batches.clear()
    files = stream_upload_files(spark, str(tmp_path / "landing"), bytes_per_trigger=700)
    run_available(files.writeStream.foreachBatch(lambda b, _: batches.append(b.count())), str(tmp_path / "some"))
    assert batches == [100, 100, 100]
