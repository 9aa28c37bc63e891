"""Loading a table of landed files into a warehouse."""

from pyspark.sql import functions as F

from clinicflow.operators.reports import hospital_growth
from clinicflow.plans.ingestion import load_landed_files, upload_receipts
from clinicflow.sources.warehouse import Warehouse
from tests.compare import duck, rows_of_spark, rows_of_sql

OLD_FIGURES_SQL = """
SELECT hospital_id, COUNT(*) AS total_visits, COUNT(DISTINCT patient_id) AS patient_count, SUM(total_cost) AS total_revenue
FROM (SELECT DISTINCT ON (visit_id) * FROM visit_facts) GROUP BY 1
"""


def test_report_covers_old_and_new_visits(spark, odd):
    report = load_landed_files(spark, odd).checkpoint()
    receipts = upload_receipts(spark, odd).agg(F.sum("success_count")).first()[0]
    assert report.agg(F.sum("loaded_visits")).first()[0] == receipts > 0
    assert report.where("added and loaded_visits = 0").isEmpty() and not report.where("added").isEmpty()
    figures = ["hospital_id", "total_visits", "patient_count", "total_revenue"]
    unchanged = report.where("loaded_visits = 0 and total_visits > 0").select(*figures)
    assert set(rows_of_spark(unchanged)) <= set(rows_of_sql(duck(odd), OLD_FIGURES_SQL))


def test_nothing_loaded(spark, odd):
    assert hospital_growth(Warehouse.from_inputs(spark, odd), None, None).where("added or loaded_visits > 0").isEmpty()
